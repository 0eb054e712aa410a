"""List and read large numbers of small files on the executors.

Spark's file sources keep an entry for every file on the driver, and streaming sources also track
every seen path there. This module handles paths as DataFrame rows, so the driver only holds the root.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from stumpline.sources import files

# A task emits an Arrow batch once it has buffered this many bytes of file content.
BATCH_BYTES = 2**22

_ENTRY_SCHEMA = "path string, is_folder boolean, changed_ms long"


def read_whole_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively read files ending in ``suffix`` as rows of ``path``, ``changed_at`` and ``text``.

    Empty and hidden files are skipped, matching Spark's built-in readers.
    """
    if uri := _to_arrow_uri(spark, path):
        trigger_df = spark.range(1, numPartitions=1)
        return _read_file_contents(
            _list_files(trigger_df, uri, suffix).repartition(
                _default_parallelism(spark), "path"
            ),
            uri,
        )
    return _from_text_source(spark.read.text(path, **_text_options(suffix)))


def stream_whole_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Streaming version of `read_whole_files`. Emits each path once, tracking seen paths in partitioned state."""
    if uri := _to_arrow_uri(spark, path):
        trigger_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return _read_file_contents(
            _list_files(trigger_df, uri, suffix)
            .dropDuplicates(["path"])
            .coalesce(_default_parallelism(spark)),
            uri,
        )
    return _from_text_source(spark.readStream.text(path, **_text_options(suffix)))


def _to_arrow_uri(spark: SparkSession, path: str) -> str | None:
    """Return a folder's PyArrow URI, or None for a glob, a single file or a Hadoop-only file system."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if re.search(r"[*?\[\]{}\\]", path) or not hadoop_fs.isDirectory(hadoop_path):
        return None
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        from pyarrow.fs import FileSystem, FileType

        arrow_fs, root = FileSystem.from_uri(uri)
        return uri if arrow_fs.get_file_info(root).type == FileType.Directory else None
    except (ImportError, OSError, ValueError):
        return None


def _list_files(trigger_df: DataFrame, uri: str, suffix: str) -> DataFrame:
    """List the files under ``uri`` once per row of ``trigger_df``, distributing subfolders across tasks."""

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(batches: Iterator) -> Iterator:
            import pyarrow as pa
            from pyarrow.fs import FileSelector, FileSystem, FileType

            def should_include(info) -> bool:
                name = info.base_name
                if (
                    name.startswith(".")
                    or (name.startswith("_") and "=" not in name)
                    or name.endswith("._COPYING_")
                ):
                    return False
                if info.type == FileType.Directory:
                    return True
                return info.is_file and name.endswith(suffix) and info.size > 0

            arrow_fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                entries = batch.to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [entry for entry in entries if not entry["is_folder"]], batch.schema
                )
                pending_folders = [
                    entry["path"] or root for entry in entries if entry["is_folder"]
                ]
                while pending_folders:
                    children = []
                    selector = FileSelector(pending_folders.pop(), allow_not_found=True)
                    for info in filter(
                        should_include, arrow_fs.get_file_info(selector)
                    ):
                        if info.is_file:
                            children.append(
                                {
                                    "path": info.path,
                                    "is_folder": False,
                                    "changed_ms": info.mtime_ns // 10**6,
                                }
                            )
                        elif recursive:
                            pending_folders.append(info.path)
                        else:
                            children.append(
                                {"path": info.path, "is_folder": True, "changed_ms": 0}
                            )
                    yield pa.RecordBatch.from_pylist(children, batch.schema)

        return entries_df.mapInArrow(expand_batches, _ENTRY_SCHEMA)

    roots_df = trigger_df.select(
        lit("").alias("path"),
        lit(True).alias("is_folder"),
        expr("0L").alias("changed_ms"),
    )
    return expand_folders(
        expand_folders(roots_df, False).repartition(
            _default_parallelism(trigger_df.sparkSession), "path"
        ),
        True,
    )


def _read_file_contents(files_df: DataFrame, uri: str) -> DataFrame:
    def read_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        arrow_fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with arrow_fs.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or files_read == len(batch):
                    entries = batch.slice(files_read - len(contents), len(contents))
                    yield entries.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files_df.mapInArrow(read_batches, f"{_ENTRY_SCHEMA}, content binary").select(
        "path",
        timestamp_millis("changed_ms").alias("changed_at"),
        col("content").cast("string").alias("text"),
    )


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _text_options(suffix: str) -> dict:
    return {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{suffix}",
    }


def _from_text_source(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    ).toDF("path", "changed_at", "text")
