"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stumpline.sources import files


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stumpline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def save(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Overwrite a plain Parquet table and return the stored rows.

    Streaming micro-batches run in their own session; pass ``read_session`` to read the result in the main one.
    """
    rows.write.mode("overwrite").parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a table under the shared root, left in place for the caller to read.

    Unlike a checkpoint, a written table gives the planner accurate size statistics.
    """
    return save(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """A temporary folder for one job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._path = f"{parent or shared_root(spark)}/scratch-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def save(self, rows: DataFrame, table_name: str) -> DataFrame:
        """Write ``rows`` to truncate their lineage, overwriting any existing table with the same name."""
        return save(rows, f"{self._path}/{table_name}", self._spark)

    def remove(self) -> None:
        """Delete the folder and all its contents."""
        hadoop_fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        hadoop_fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
