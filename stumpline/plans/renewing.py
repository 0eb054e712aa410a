"""Incrementally refresh the stored marts for the matches affected by a load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stumpline.functions.results import LIVE, OUTDATED
from stumpline.models.facts import match_facts, result_type_as_of
from stumpline.models.marts import match_cards, venue_stats, venue_totals
from stumpline.models.staging import stage_matches
from stumpline.models.totals import (
    apply_dashboard_deltas,
    apply_venue_deltas,
    with_sign,
    sum_value_counts,
    compute_value_count_deltas,
)
from stumpline.operators.joins import anti_join, diff_rows
from stumpline.plans import progress
from stumpline.plans.building import build_marts, build_match_mart
from stumpline.plans.progress import MartCheckpoint, PendingRefresh
from stumpline.schemas import (
    DASHBOARD_MART,
    TEXT,
    VALUE_COUNTS,
    VENUE_MART,
    TableSpec,
    make_struct,
)
from stumpline.session import run_concurrently
from stumpline.sources.scratch import Scratch
from stumpline.sources.tables import KeyedTable, LookupKeys
from stumpline.sources.warehouse import Warehouse, new_load_name


@dataclass(frozen=True)
class _ChangeSet:
    """The affected keys of a table, with their stored and recomputed rows."""

    table: KeyedTable
    keys: LookupKeys
    stored: DataFrame
    fresh: DataFrame

    @property
    def changes(self) -> DataFrame:
        return with_sign(self.stored, -1).unionByName(with_sign(self.fresh, 1))

    def publish(self, warehouse: Warehouse, load: str) -> None:
        spec = self.table.spec
        changed_rows = diff_rows(
            self.stored.select(*spec.columns),
            self.fresh.select(*spec.columns),
            spec.key,
        )
        warehouse.changes(spec.name).write_once(changed_rows, load)


def refresh_marts(
    warehouse: Warehouse, geography: DataFrame, as_of: date, load: str | None = None
) -> None:
    """Incrementally refresh all three marts to match a full rebuild, and publish the changed rows under ``load``.

    Only the cards of the loaded matches are recomputed, and their deltas are applied to the stored
    aggregates. All new rows are staged before any are committed, so an interrupted refresh is
    completed by the next run and no delta is applied twice.

    Marts that have never been built, or whose rebuild was interrupted, are built in full instead.
    Venues unaffected by a load keep their location, so a change to ``geography`` also requires a rebuild.
    """
    if interrupted_refresh := progress.read_pending_refresh(warehouse):
        _commit_refresh(warehouse, interrupted_refresh)
    checkpoint = progress.read_mart_checkpoint(warehouse, warehouse.marts)
    target_checkpoint = progress.get_current_checkpoint(warehouse, as_of)
    if checkpoint is None:
        build_marts(warehouse, geography, as_of)
    elif checkpoint != target_checkpoint:
        scratch = Scratch(warehouse.spark, warehouse.path("state/renewals"))
        try:
            _stage_refresh(
                warehouse,
                _compute_card_changes(warehouse, checkpoint, as_of, scratch),
                geography,
                load,
                scratch,
            )
        except Exception:
            scratch.remove()
            raise
        pending_refresh = PendingRefresh(
            folder=scratch.path, position=target_checkpoint
        )
        progress.write_pending_refresh(warehouse, pending_refresh)
        _commit_refresh(warehouse, pending_refresh)
        scratch.remove()


def refresh_match_mart(
    warehouse: Warehouse, as_of: date, load: str | None = None
) -> None:
    """Like `refresh_marts`, but for a warehouse that maintains only the match mart."""
    checkpoint = progress.read_mart_checkpoint(warehouse, [warehouse.match_mart])
    if checkpoint is None:
        build_match_mart(warehouse, as_of)
    elif checkpoint != progress.get_current_checkpoint(warehouse, as_of):
        progress.reset_checkpoints(
            warehouse, [warehouse.venue_mart, warehouse.dashboard_mart]
        )
        with progress.catching_up(warehouse, [warehouse.match_mart], as_of), Scratch(
            warehouse.spark
        ) as scratch:
            cards = _compute_card_changes(warehouse, checkpoint, as_of, scratch)
            cards.publish(warehouse, load or new_load_name())
            warehouse.match_mart.update(cards.keys, lambda _stored: cards.fresh)


def read_published_changes(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a mart's change log across all refreshes. The result is empty if nothing needed refreshing."""
    change_log = warehouse.changes(spec.name)
    return change_log.read_loads(
        change_log.loads(), make_struct(make_struct(change_type=TEXT), spec.schema)
    )


def _stage_refresh(
    warehouse: Warehouse,
    cards: _ChangeSet,
    geography: DataFrame,
    load: str | None,
    scratch: Scratch,
) -> None:
    """Stage the updated aggregates in scratch storage and publish the changes, without modifying the target tables."""
    load = load or new_load_name()
    tasks = [
        lambda: cards.publish(warehouse, load),
        lambda: _compute_venue_changes(warehouse, cards, geography, scratch).publish(
            warehouse, load
        ),
        lambda: _revise_dashboard(warehouse, cards, scratch),
    ]
    run_concurrently(warehouse.spark, tasks)


def _commit_refresh(warehouse: Warehouse, pending_refresh: PendingRefresh) -> None:
    """Write the staged rows to their target tables and advance the checkpoint. This is idempotent."""

    def read_staged(table: KeyedTable, name: str, columns: Sequence[str]) -> DataFrame:
        return (
            warehouse.spark.read.schema(table.schema)
            .parquet(f"{pending_refresh['folder']}/{name}")
            .select(*columns)
        )

    def commit_table(table: KeyedTable) -> None:
        staged_rows = read_staged(table, table.spec.name, table.schema.fieldNames())
        if table.spec.key:
            table.update(
                LookupKeys(
                    read_staged(table, f"{table.spec.name}-keys", table.spec.key)
                ),
                lambda _stored: staged_rows,
            )
        else:
            table.rebuild(staged_rows)

    run_concurrently(
        warehouse.spark,
        [
            partial(commit_table, table)
            for table in (*warehouse.marts, warehouse.value_tallies)
        ],
    )
    progress.note_position(warehouse, warehouse.marts, pending_refresh["position"])
    progress.write_pending_refresh(warehouse, None)


def _compute_card_changes(
    warehouse: Warehouse, checkpoint: MartCheckpoint, as_of: date, scratch: Scratch
) -> _ChangeSet:
    """Recompute the cards of newly loaded matches, and of open matches whose result type changes with a new as-of date."""
    mart = warehouse.match_mart
    affected_ids = progress.matches_loaded_since(warehouse, checkpoint)
    if checkpoint["as_of"] != str(as_of):
        has_stale_result_type = col("result_type").isin(LIVE, OUTDATED) & (
            col("result_type") != result_type_as_of(as_of)
        )
        affected_ids = affected_ids.union(
            mart.read().filter(has_stale_result_type).select("match_id")
        )
    keys = LookupKeys(scratch.save(affected_ids.distinct(), f"{mart.spec.name}-keys"))

    def recompute_cards() -> DataFrame:
        tables = warehouse.matches, warehouse.scores
        matches, scores = (
            table.lookup(keys).select(*table.spec.columns) for table in tables
        )
        return scratch.save(
            match_cards(match_facts(stage_matches(matches), as_of), scores),
            mart.spec.name,
        )

    stored_cards, updated_cards = run_concurrently(
        warehouse.spark,
        [lambda: scratch.save(mart.lookup(keys), "old-cards"), recompute_cards],
    )
    return _ChangeSet(mart, keys, stored_cards, updated_cards)


def _compute_venue_changes(
    warehouse: Warehouse, cards: _ChangeSet, geography: DataFrame, scratch: Scratch
) -> _ChangeSet:
    """Compute changes for the current and previous venues of the refreshed matches.

    Other cards are read only for venues whose record score has been invalidated.
    """
    mart = warehouse.venue_mart
    key_columns = VENUE_MART.key
    keys = LookupKeys(
        scratch.save(
            cards.changes.select(*key_columns).distinct(), f"{VENUE_MART.name}-keys"
        )
    )
    stored_venues = scratch.save(mart.lookup(keys), "old-venues")
    updated_venues = scratch.save(
        apply_venue_deltas(stored_venues, cards.changes), "shifted-venues"
    )
    totals = updated_venues.filter(~col("record_fell")).drop("record_fell")
    venues_to_recompute = updated_venues.filter("record_fell")
    if not venues_to_recompute.isEmpty():
        recompute_keys = LookupKeys(
            scratch.save(venues_to_recompute.select(*key_columns), "fallen-venues")
        )
        unchanged_cards = anti_join(
            recompute_keys.found_in(cards.table.read_with_bookkeeping()),
            cards.keys.rows,
        )
        totals = totals.unionByName(
            venue_totals(
                unchanged_cards.unionByName(recompute_keys.found_in(cards.fresh))
            )
        )
    return _ChangeSet(
        mart,
        keys,
        stored_venues,
        scratch.save(venue_stats(totals, geography).to(mart.schema), VENUE_MART.name),
    )


def _revise_dashboard(
    warehouse: Warehouse, cards: _ChangeSet, scratch: Scratch
) -> None:
    count_deltas = scratch.save(
        compute_value_count_deltas(cards.changes), f"{VALUE_COUNTS.name}-keys"
    )
    keys = LookupKeys(count_deltas.select(*VALUE_COUNTS.key))
    stored_counts = warehouse.value_tallies.lookup(keys)
    updated_counts = scratch.save(
        sum_value_counts(stored_counts.unionByName(count_deltas)), VALUE_COUNTS.name
    )
    value_counts = _ChangeSet(
        warehouse.value_tallies, keys, stored_counts, updated_counts
    )
    stored_summary = warehouse.dashboard_mart.read_with_bookkeeping()
    scratch.save(
        apply_dashboard_deltas(stored_summary, cards.changes, value_counts.changes),
        DASHBOARD_MART.name,
    )
