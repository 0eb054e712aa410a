"""Backfill a stream's output by replaying a stored log in arrival order."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date, width_bucket
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.dates import since_epoch
from stumpline.plans.landing import land_documents
from stumpline.schemas import POLL, RAW_DOCUMENT
from stumpline.sources.documents import stream_landed_documents
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import read_poll_stream

INCREMENTS = 3


def split_into_periods(
    df: DataFrame, arrival_time: Column, num_periods: int = INCREMENTS
) -> list[DataFrame]:
    """Split a DataFrame into equal-width buckets of a numeric arrival time."""
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    if min_time is None:
        return [df]
    bucket = width_bucket(arrival_time, lit(min_time), lit(max_time + 1), num_periods)
    return [df.filter(bucket == bucket_id) for bucket_id in range(1, num_periods + 1)]


def replay_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    start: Callable[[DataFrame], StreamingQuery],
    increments: int = INCREMENTS,
) -> None:
    """Append polls to the warehouse inbox one period at a time, running the stream after each write.

    ``start`` must start a query that terminates once it has processed all available data. Each run
    resumes from the previous run's checkpoint, as a scheduled job would.
    """
    inbox_path = warehouse.path("inbox")
    for batch_df in split_into_periods(
        polls.to(POLL), since_epoch("SECOND", "arrived_at"), increments
    ):
        batch_df.write.mode("append").parquet(inbox_path)
        start(read_poll_stream(warehouse.spark, inbox_path)).awaitTermination()


def replay_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    start: Callable[[DataFrame], Iterable[StreamingQuery]],
    increments: int = INCREMENTS,
) -> None:
    """Replay raw documents like `replay_polls`, landing them in run date order."""
    for batch_df in split_into_periods(
        documents.to(RAW_DOCUMENT), unix_date("run_date"), increments
    ):
        land_documents(warehouse, batch_df)
        for query in start(stream_landed_documents(warehouse)):
            query.awaitTermination()
