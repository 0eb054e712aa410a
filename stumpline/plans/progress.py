"""Mart checkpoints, persisted in the warehouse so that any later run can resume from the last processed load."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import TypedDict

from pyspark.sql import DataFrame

from stumpline.schemas import BASE_TABLES, TEXT, TableSpec, make_struct
from stumpline.sources import files
from stumpline.sources.tables import KeyedTable
from stumpline.sources.warehouse import Warehouse


class MartCheckpoint(TypedDict):
    """A mart's last processed upsert ID for each base table, and its as-of date."""

    upserts: dict[str, int]
    as_of: str


class PendingRefresh(TypedDict):
    """A refresh whose rows are staged in ``folder``, and the checkpoint to record once they are committed."""

    folder: str
    position: MartCheckpoint


def get_last_upsert_id(warehouse: Warehouse, spec: TableSpec) -> int:
    """Return the ID of the last upsert started on a base table, or 0 if there was none."""
    return max(map(int, warehouse.merged(spec).loads()), default=0)


def get_current_checkpoint(warehouse: Warehouse, as_of: date) -> MartCheckpoint:
    """Return the checkpoint that covers all loads so far."""
    return MartCheckpoint(
        upserts={
            spec.name: get_last_upsert_id(warehouse, spec) for spec in BASE_TABLES
        },
        as_of=str(as_of),
    )


def read_mart_checkpoint(
    warehouse: Warehouse, marts: Iterable[KeyedTable]
) -> MartCheckpoint | None:
    """Return the checkpoint shared by the given marts, or None if any is unbuilt or their checkpoints differ."""
    first, *others = (_read_state(warehouse, _checkpoint_path(mart)) for mart in marts)
    return first if all(other == first for other in others) else None


def note_position(
    warehouse: Warehouse, marts: Iterable[KeyedTable], position: MartCheckpoint | None
) -> None:
    """Write the checkpoint for each of the given marts."""
    for mart in marts:
        _write_state(warehouse, _checkpoint_path(mart), position)


@contextmanager
def catching_up(
    warehouse: Warehouse, marts: Iterable[KeyedTable], as_of: date
) -> Iterator[None]:
    """Capture the current checkpoint on entry and write it for the marts if the ``with`` block succeeds."""
    checkpoint = get_current_checkpoint(warehouse, as_of)
    yield
    note_position(warehouse, marts, checkpoint)


def reset_checkpoints(
    warehouse: Warehouse, marts: Iterable[KeyedTable] | None = None
) -> None:
    """Force the next refresh to rebuild the given marts (all by default).

    Required after a base table or the match mart is overwritten.
    """
    note_position(warehouse, marts or warehouse.marts, None)
    write_pending_refresh(warehouse, None)


def read_pending_refresh(warehouse: Warehouse) -> PendingRefresh | None:
    """Return the refresh that was interrupted during its commit, if any."""
    return _read_state(warehouse, _pending_refresh_path(warehouse))


def write_pending_refresh(
    warehouse: Warehouse, pending_refresh: PendingRefresh | None
) -> None:
    """Record a refresh that is about to be committed, or clear the record if given None."""
    _write_state(warehouse, _pending_refresh_path(warehouse), pending_refresh)


def matches_loaded_since(warehouse: Warehouse, position: MartCheckpoint) -> DataFrame:
    """Return the ``match_id`` of every row upserted after a checkpoint, including duplicates."""
    upsert_logs = (
        warehouse.merged(spec).read_loads(
            range(
                position["upserts"][spec.name] + 1,
                get_last_upsert_id(warehouse, spec) + 1,
            ),
            make_struct(match_id=TEXT),
        )
        for spec in BASE_TABLES
    )
    return reduce(DataFrame.union, upsert_logs)


def _checkpoint_path(mart: KeyedTable) -> str:
    return f"{mart.folder.path}/_position.json"


def _pending_refresh_path(warehouse: Warehouse) -> str:
    return warehouse.path("state/renewal.json")


def _read_state(warehouse: Warehouse, path: str) -> dict | None:
    text = files.exists(warehouse.spark, path) and files.read_text(
        warehouse.spark, path
    )
    return json.loads(text) if text else None


def _write_state(warehouse: Warehouse, path: str, content: dict | None) -> None:
    if content or files.exists(warehouse.spark, path):
        files.write_text(warehouse.spark, path, json.dumps(content))
