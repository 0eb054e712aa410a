"""The history job: store every observation of every match and innings, partitioned by poll date."""

from pyspark.sql import DataFrame

from stumpline.functions.dates import local_date
from stumpline.models.sightings import explode_observed_innings, extract_observations
from stumpline.schemas import DATE, make_struct
from stumpline.sources.folders import PartitionedFolder
from stumpline.sources.warehouse import Warehouse


def append_match_history(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Append one row per poll and match to the history table, and return the full history."""
    return _append_history(
        warehouse, "match_sightings", polls, extract_observations(polls).drop("innings")
    )


def append_innings_history(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Append one row per poll, match and innings to the history table, and return the full history."""
    return _append_history(
        warehouse,
        "innings_sightings",
        polls,
        explode_observed_innings(extract_observations(polls)),
    )


def _append_history(
    warehouse: Warehouse, table_name: str, polls: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Append rows, deduplicating only the affected partitions, as duplicate polls yield identical rows on the same day."""
    run_date = local_date("fetched_at")
    schema = make_struct(
        **{field.name: field.dataType for field in new_rows.schema}, run_date=DATE
    )
    history = PartitionedFolder(
        warehouse.spark, warehouse.path(f"history/{table_name}"), schema, "run_date"
    )
    days = [day for (day,) in polls.select(run_date).distinct().collect()]
    history.merge(
        days,
        lambda existing: existing.unionByName(
            new_rows.withColumn("run_date", run_date)
        ).distinct(),
    )
    return history.read().drop("run_date")
