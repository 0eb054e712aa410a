"""Readers for raw documents in date-partitioned folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, unix_micros, when

from stumpline.functions.dates import local_date, to_utc_ntz
from stumpline.schemas import RAW_DOCUMENT
from stumpline.sources import files
from stumpline.sources.crawling import read_whole_files, stream_whole_files
from stumpline.sources.folders import FORMAT_OPTIONS
from stumpline.sources.warehouse import Warehouse

_DATED_FOLDER = r".*[/=](\d{4}-\d{2}-\d{2})/"
_FEED_NAME = r".*/feed_id=(-?\d+)(/|\.json$)"


def read_document_files(
    spark: SparkSession, path: str, default_feed_id: int = 0
) -> DataFrame:
    """Read files such as ``2026-07-02/matches.json`` as raw documents, one per file.

    The run date is the name of the nearest dated folder above the file; other files are not
    documents. The feed is named by a folder ``feed_id=<number>`` or a file ``feed_id=<number>.json``.

    A file comes from no known poll. The microsecond of its last change stands in as ``poll_id``,
    which puts a day's files in order, and also as ``fetched_at`` if it lies within the run date.
    """
    return _to_raw_documents(read_whole_files(spark, path, ".json"), default_feed_id)


def stream_document_files(
    spark: SparkSession, path: str, default_feed_id: int = 0
) -> DataFrame:
    """Streaming version of `read_document_files`. Only documents with a new file path are picked up."""
    return _to_raw_documents(stream_whole_files(spark, path, ".json"), default_feed_id)


def stream_landed_documents(warehouse: Warehouse) -> DataFrame:
    """Stream the documents that the fetch job lands in a warehouse, emitting each once."""
    files.make_folder(warehouse.spark, warehouse.arrivals.path)
    reader = warehouse.spark.readStream.schema(RAW_DOCUMENT).options(
        **FORMAT_OPTIONS["parquet"]
    )
    return reader.parquet(warehouse.arrivals.path, recursiveFileLookup=True)


def _to_raw_documents(files_df: DataFrame, default_feed_id: int) -> DataFrame:
    path = col("path")
    changed_at = col("changed_at")
    run_date = regexp_extract(path, _DATED_FOLDER, 1).try_cast("date")
    documents_df = files_df.select(
        coalesce(
            regexp_extract(path, _FEED_NAME, 1).try_cast("long"), lit(default_feed_id)
        ).alias("feed_id"),
        run_date.alias("run_date"),
        unix_micros(changed_at).alias("poll_id"),
        when(
            local_date(to_utc_ntz(changed_at)) == run_date, to_utc_ntz(changed_at)
        ).alias("fetched_at"),
        col("text").alias("payload"),
    )
    return documents_df.filter(col("run_date").isNotNull()).to(RAW_DOCUMENT)
