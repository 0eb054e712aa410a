"""Streaming versions of the fetch, clean, ingest and refresh jobs.

State is stored in warehouse tables, so these jobs need no watermark and never drop late data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.dates import today
from stumpline.functions.payloads import MATCH_ID_SCHEMA
from stumpline.models.feed import flatten, parse_payloads, skipped_documents_report
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import land_polls
from stumpline.plans.refreshing import refresh_marts_and_test
from stumpline.schemas import BASE_TABLES, LINEAGE_COLUMNS, TableSpec
from stumpline.sources.folders import PartitionedFolder
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import HALF_HOURLY, micro_batch_load_name, start


def start_landing(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep each feed's daily raw document up to date. Runs only the first step of `start_refresh`."""
    name = "land"

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_polls(warehouse, batch_df, micro_batch_load_name(name, batch_id))

    return start(polls.writeStream.foreachBatch(land_batch), warehouse, name, every)


def start_cleaning(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Flatten incoming raw documents, append the rows to the clean folders, and report unusable documents.

    Each of the three outputs is a separate file sink whose commit log provides exactly-once
    semantics. The stream then owns these folders, so the batch clean job cannot also write to them.
    """
    parsed_df = parse_payloads(documents)
    is_usable = col("is_valid") & col("data").isNotNull()

    def start_file_sink(
        df: DataFrame, folder: PartitionedFolder, name: str
    ) -> StreamingQuery:
        writer = (
            df.select(*folder.schema.fieldNames())
            .writeStream.format("parquet")
            .partitionBy(folder.partition)
        )
        return start(writer.option("path", folder.path), warehouse, name, every)

    queries = []
    for spec in BASE_TABLES:
        flattened_df = flatten(parsed_df.filter(is_usable), spec, LINEAGE_COLUMNS)
        queries.append(
            start_file_sink(flattened_df, warehouse.clean(spec), f"clean_{spec.name}")
        )
    skipped_df = skipped_documents_report(
        parse_payloads(documents, MATCH_ID_SCHEMA), is_usable
    )
    return [
        *queries,
        start_file_sink(skipped_df, warehouse.skipped_documents, "skipped_documents"),
    ]


def start_ingest(
    warehouse: Warehouse,
    polls: DataFrame,
    tables: Sequence[TableSpec] = BASE_TABLES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of polls into the base tables. A late poll never overwrites a newer one."""
    name = "_".join(["ingest", *(spec.name for spec in tables)])

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_polls(
            warehouse,
            batch_df,
            tables,
            micro_batch_load_name(name, batch_id),
            land=False,
        )

    return start(polls.writeStream.foreachBatch(ingest_batch), warehouse, name, every)


def start_refresh(
    warehouse: Warehouse,
    polls: DataFrame,
    geography: DataFrame,
    as_of: date | None = None,
    every: str | None = HALF_HOURLY,
) -> StreamingQuery:
    """For each micro-batch, land documents, upsert matches then scores, refresh the marts and run quality tests.

    ``as_of`` defaults to the date on which each micro-batch starts. Test failures are recorded in
    the micro-batch's quality report and do not stop the stream.
    """
    name = "refresh"

    def refresh_batch(batch_df: DataFrame, batch_id: int) -> None:
        as_of_date = as_of or today()
        load_name = micro_batch_load_name(name, batch_id)
        ingest_polls(warehouse, batch_df, load=load_name)
        refresh_marts_and_test(warehouse, geography, as_of_date, load_name)

    return start(polls.writeStream.foreachBatch(refresh_batch), warehouse, name, every)
