"""Sources and startup helpers shared by all streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stumpline.schemas import POLL
from stumpline.sources.folders import FORMAT_OPTIONS
from stumpline.sources.warehouse import Warehouse

HALF_HOURLY = "30 minutes"


def read_poll_stream(
    spark: SparkSession, inbox_path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream polls from a folder of Parquet files. ``max_bytes`` splits a backlog into micro-batches."""
    reader = spark.readStream.schema(POLL).options(**FORMAT_OPTIONS["parquet"])
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(inbox_path)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse checkpoint for ``name`` if there is one.

    ``every`` is the trigger interval. If it is None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def micro_batch_load_name(stream_name: str, batch_id: int) -> str:
    """Return the load name for a micro-batch's output. The name is stable across replays."""
    return f"{stream_name}-{batch_id:09d}"
