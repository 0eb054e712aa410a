"""Schemas for the feed log, raw documents, base tables and marts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()


def make_struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        struct_field for schema in base_schemas for struct_field in schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: schema, merge key and maximum string lengths in characters."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.columns if name not in self.key]


POLL = make_struct(
    poll_id=LONG,
    feed_id=LONG,
    fetched_at=UTC_TIMESTAMP,
    arrived_at=UTC_TIMESTAMP,
    payload=TEXT,
)

RAW_DOCUMENT = make_struct(
    feed_id=LONG, run_date=DATE, poll_id=LONG, fetched_at=UTC_TIMESTAMP, payload=TEXT
)
DOCUMENT_KEY = ["feed_id", "run_date"]

# Stored with every base-table row so that a late or replayed load cannot overwrite newer data.
PROVENANCE = make_struct(fetched_at=UTC_TIMESTAMP, poll_id=LONG)
# Columns that trace each cleaned row back to its source document.
LINEAGE_COLUMNS = (*DOCUMENT_KEY, *PROVENANCE.fieldNames())

MATCHES = TableSpec(
    name="cricket_matches",
    schema=make_struct(
        match_id=TEXT,
        team_1=TEXT,
        team_2=TEXT,
        match_name=TEXT,
        matchtype=TEXT,
        status=TEXT,
        match_date=DATE,
        venue_name=TEXT,
        city=TEXT,
        datetimegmt=UTC_TIMESTAMP,
        matchstarted=BOOLEAN,
        matchended=BOOLEAN,
        fetch_date=DATE,
    ),
    key=("match_id", "fetch_date"),
    text_limits={
        "match_id": 100,
        "team_1": 100,
        "team_2": 100,
        "match_name": 255,
        "matchtype": 50,
        "status": 255,
        "venue_name": 255,
        "city": 100,
    },
)

SCORES = TableSpec(
    name="cricket_score",
    schema=make_struct(
        match_id=TEXT,
        innings_order=INT,
        team_name=TEXT,
        runs=INT,
        wickets=INT,
        overs=DOUBLE,
    ),
    key=("match_id", "innings_order"),
    text_limits={"match_id": 100, "team_name": 100},
)

# In load order: matches are written before their innings.
BASE_TABLES = (MATCHES, SCORES)

MATCH_MART = TableSpec(
    name="mart_matches",
    schema=make_struct(
        match_id=TEXT,
        team_1=TEXT,
        team_2=TEXT,
        match_name=TEXT,
        matchtype=TEXT,
        status=TEXT,
        winner=TEXT,
        result_type=TEXT,
        win_margin=TEXT,
        match_date=DATE,
        match_time=TEXT,
        venue_name=TEXT,
        city=TEXT,
        matchstarted=BOOLEAN,
        matchended=BOOLEAN,
        fetch_date=DATE,
        team_1_score=TEXT,
        team_1_overs=DOUBLE,
        team_1_run_rate=DOUBLE,
        team_2_score=TEXT,
        team_2_overs=DOUBLE,
        team_2_run_rate=DOUBLE,
        current_overs=DOUBLE,
    ),
    key=("match_id",),
)

# One match's contribution to its venue's statistics. Stored with each match mart row and aggregated
# per venue, so that venue statistics can be updated incrementally without reading other matches.
VENUE_METRICS = make_struct(
    innings_1_runs=LONG,
    innings_1_count=LONG,
    innings_2_runs=LONG,
    innings_2_count=LONG,
    best_innings=make_struct(
        negated_runs=INT,
        no_overs=BOOLEAN,
        overs=DOUBLE,
        no_team=BOOLEAN,
        team_name=TEXT,
        score=TEXT,
    ),
)

VENUE_MART = TableSpec(
    name="mart_venue_stats",
    schema=make_struct(
        venue_name=TEXT,
        city=TEXT,
        matches_played=LONG,
        avg_innings_1_score=LONG,
        avg_innings_2_score=LONG,
        highest_score=TEXT,
        highest_scorer_team=TEXT,
        country=TEXT,
        flag_code=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        map_x=INT,
        map_y=INT,
    ),
    key=("venue_name", "city"),
)

DASHBOARD_MART = TableSpec(
    name="mart_dashboard_summary",
    schema=make_struct(
        total_matches=LONG,
        live_matches=LONG,
        completed_matches=LONG,
        abandoned_matches=LONG,
        no_result_matches=LONG,
        cities_ingested=LONG,
        venues_registered=LONG,
        match_formats=LONG,
    ),
    key=(),
)

# Match counts per value and measure, used to maintain the dashboard's distinct counts.
VALUE_COUNTS = TableSpec(
    "value_tallies",
    make_struct(value=TEXT, measure=TEXT, matches=LONG),
    key=("value", "measure"),
)

# Columns that must be non-null in staged matches, and the data test failure counts stored with the dashboard.
REQUIRED_COLUMNS = ("match_id", "team_1", "team_2", "match_date")
TEST_FAILURES = make_struct(
    repeated=LONG, **{f"null_{name}": LONG for name in REQUIRED_COLUMNS}
)

GEOGRAPHY = make_struct(
    city=TEXT,
    country=TEXT,
    flag_code=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    map_x=INT,
    map_y=INT,
    venue_word=TEXT,
    word_map_x=INT,
    word_map_y=INT,
)
