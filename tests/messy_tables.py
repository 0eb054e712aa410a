"""Generate small random input tables with frequent nulls, ties, duplicates and malformed payloads.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stumpline.schemas import (
    DATE,
    GEOGRAPHY,
    LONG,
    MATCHES,
    POLL,
    SCORES,
    TEXT,
    make_struct,
)
from tests.rows import make_arrow_table, july

SCHEMAS = {
    "feed_polls": POLL,
    "raw_snapshots": make_struct(feed_id=LONG, run_date=DATE, payload=TEXT),
    "cricket_matches": MATCHES.schema,
    "cricket_score": SCORES.schema,
    "staged_matches": make_struct(MATCHES.schema, run_date=DATE),
    "staged_scores": make_struct(SCORES.schema, run_date=DATE),
    "city_geo": GEOGRAPHY,
}

TEAMS = [
    "Ashby",
    "Brill",
    "Ashby",
    "Brill",
    " ASHBY ",
    "Brill ",
    "Counties",
    "St. Ives U19",
    "Élan",
    "",
    None,
]
STATUSES = [
    *(
        "{} won by 5 runs",
        "{} WON BY 1 run",
        "{} won by 3 wkts",
        " {} won by 10 wickets ",
        "{}won by 2 runs",
    ),
    *(
        "{} won by 40 runs (revised)",
        "{} won by an innings and 7 runs",
        "{} won by 9 runs\nReport follows",
    ),
    *(
        "{} won by 1234567890 runs",
        " won by 5 runs",
        "Won by default",
        "Match tied ({} won the Super Over)",
    ),
    *(
        "{} won the Super Over",
        "Match drawn",
        "No-result",
        "ABANDONED",
        "{} opt to bat",
        "{} Opt To Bowl",
    ),
    *("Day 2: Stumps", "Innings Break", "", None),
]
FORMATS = ["t20", "t20", "T20 ", "odi", "t10", "test", "", None]
VENUES = [
    "Mill Oval",
    "Mill Oval",
    "mill oval",
    "Mil Oval",
    "Mil Ova",
    "Park",
    "Pärk",
    "",
    None,
]
CITIES = ["Leeds", "Leeds", " LEEDS ", "York", "Nowhere", "", None]
MALFORMED_PAYLOADS = [
    *(
        "",
        "[]",
        "null",
        "<html>",
        '{"data": [{"id": "m1"',
        '{"data": []} trailing',
        '[{"data": []}]',
    ),
    *(
        '{"status": "failure", "reason": "quota"}',
        '{"error": "bad key", "reason": ""}',
        '{"status": "success"}',
    ),
    *('{"data": null}', '{"data": {"id": "m1"}}', '{"data": []}'),
]
GEOGRAPHY_ROWS = [
    ("leeds", "England", "gb", 53.8, -1.5, 125, 70, "oval", 130, 75),
    ("york", "Mercia", "xm", 54.0, -1.1, 128, 68, None, None, None),
]


class _MessyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def match_id(self, n_match_ids: int) -> str:
        return self.pick(
            "", "x" * 101, *(f"m{number}" for number in range(n_match_ids))
        )

    def start(self) -> datetime | None:
        day = self.pick(
            datetime(2025, 3, 8),
            datetime(2026, 3, 7),
            datetime(2026, 3, 8),
            datetime(2026, 7, 7),
        )
        return self.pick(
            None,
            *(
                day + timedelta(hours=hours)
                for hours in (16.5, 18.49, 18.5, 20.52, 21, 45)
            ),
        )

    def status(self, teams: list) -> str | None:
        template = self.pick(*STATUSES)
        return template and template.format(self.pick(*teams))

    def label(self) -> str | None:
        return self.pick(
            *TEAMS, "Ashby Inning 1", "brill inning 2", "y" * self.pick(100, 101)
        )

    def match(self, n_match_ids: int) -> dict:
        teams = [self.pick(*TEAMS), self.pick(*TEAMS)]
        start_time = self.start()
        row = (
            *(
                self.match_id(n_match_ids),
                *teams,
                self.pick("Final", "é" * 255, "😀" * 255, "é" * 256, "Final", None),
            ),
            *(
                self.pick(*FORMATS),
                self.status(teams),
                self.pick(july(1), None),
                self.pick(*VENUES),
            ),
            *(
                self.pick(*CITIES),
                start_time,
                self.pick(True, False, None),
                self.pick(True, False, None),
            ),
        )
        return dict(
            zip(MATCHES.columns, (*row, start_time and start_time.date()), strict=True)
        )

    def innings(self, n_match_ids: int) -> dict:
        runs_and_wickets = self.pick(None, -1, 0, 41, 99, 104, 250), self.pick(
            None, 0, 9, 10, 10
        )
        overs = self.pick(None, -1.0, 0.0, 1.0, 19.4, 19.4, 40.0)
        row = (
            self.match_id(n_match_ids),
            self.pick(1, 1, 2, 2, 3, 4, 5),
            self.label(),
            *runs_and_wickets,
            overs,
        )
        return dict(zip(SCORES.columns, row, strict=True))

    def entry(self) -> dict | None:
        score_entry = {
            "inning": self.label(),
            "r": self.pick(None, -1, "-", 12, 12.0, "12.7", 80, 80, "150"),
            "w": self.pick(None, "-", 0, 2, 2, "3", 10, 12),
            "o": self.pick(None, "n/a", -1, 4, 4, "9.5", 19.4),
        }
        return self.pick(None, 7, *[score_entry] * 12)

    def listing(self) -> dict | None:
        teams = [self.pick(*TEAMS), self.pick(*TEAMS)]
        start_time = self.start()
        match_record = {
            "id": self.pick(None, *[self.match_id(25)] * 9),
            "teams": self.pick(None, "TBC", teams[:1], *[teams] * 6),
            "matchType": self.pick(*FORMATS),
            "status": self.pick(self.status(teams), "Innings Break", None),
            "venue": self.pick(*VENUES),
            "city": self.pick(*CITIES),
            "date": self.pick("2026-07-07", "to be fixed", "2026-02-30"),
            "dateTimeGMT": (
                start_time.isoformat(self.pick("T", " "))
                + self.pick("", ".250Z", "+05:30")
                if start_time
                else "TBC"
            ),
            "matchStarted": self.pick(True, True, "true", False, None),
            "matchEnded": self.pick(True, False, "false", None, "soon"),
            "score": self.pick(
                None,
                {},
                *([self.entry() for _ in range(size)] for size in (0, 1, 2, 2, 2, 3)),
            ),
        }
        return self.pick(None, "postponed", *[match_record] * 20)

    def payload(self) -> str:
        envelope = self.pick(
            {"error": None},
            {"status": "failure"},
            {"status": "Failure"},
            *[{"status": "ok"}] * 9,
        )
        body = {**envelope, "data": [self.listing() for _ in range(self.pick(1, 3, 6))]}
        return self.pick(
            self.pick(*MALFORMED_PAYLOADS),
            *[json.dumps(body, indent=self.pick(None, 1))] * 3,
        )

    def poll(self, poll_id: int) -> dict:
        offset = timedelta(
            hours=self.random.randrange(30), seconds=self.pick(0, 0, 0.4, 1.2)
        )
        fetched_at = datetime(2026, 7, 9, 12, 30) + offset
        arrived_at = fetched_at + timedelta(seconds=self.pick(1, 1800, 1800.5, 170_000))
        payload = self.pick(None, *[self.payload()] * 20)
        return dict(
            zip(
                POLL.fieldNames(),
                (poll_id, self.pick(1, 1, 2, 3), fetched_at, arrived_at, payload),
            )
        )

    def on_some_days(self, rows: list[dict]) -> list[dict]:
        days = (1, 2, 7, 8, 9, 15)
        return [
            {**row, "run_date": july(self.pick(*days))}
            for row in rows
            for _ in range(self.pick(1, 1, 3))
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def tables(self) -> dict[str, list[dict]]:
        snapshot_keys = [
            (feed_id, july(day)) for feed_id in range(15) for day in (7, 8, 9)
        ]
        return {
            "feed_polls": self.with_repeats(
                [self.poll(poll_id) for poll_id in range(150)]
            ),
            "raw_snapshots": [
                {"feed_id": feed_id, "run_date": run_date, "payload": self.payload()}
                for feed_id, run_date in snapshot_keys
            ],
            "cricket_matches": self.with_repeats([self.match(250) for _ in range(500)]),
            "cricket_score": self.with_repeats(
                [self.innings(270) for _ in range(1800)]
            ),
            "staged_matches": self.on_some_days([self.match(60) for _ in range(150)]),
            "staged_scores": self.on_some_days([self.innings(90) for _ in range(200)]),
            "city_geo": [
                dict(zip(GEOGRAPHY.fieldNames(), row, strict=True))
                for row in GEOGRAPHY_ROWS
            ],
        }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to output_dir as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_messy_tables(output_dir: Path, seed: int) -> str:
    return write_tables(output_dir, _MessyTableGenerator(seed).tables())
