"""Run Arrow and NumPy code inside Spark tasks on size-bounded batches of text."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stumpline.sources import files
from stumpline.sources.scratch import new_scratch_path

# Arrays keyed by column name; each is cast to the type declared in the caller's schema.
Columns = Mapping[str, np.ndarray | pa.Array | list] | pa.RecordBatch

# The per-word arrays for a slice of this size use a few tens of megabytes.
SLICE_BYTES = 1 << 20
# Spark's default limit would let both the JVM and the Python worker hold several 64 MB copies per task.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_library = weakref.WeakSet()


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``size`` bytes of text each. A single text is never split."""
    # Add a per-row overhead, since each result row has a fixed-size component.
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_bytes) - row_bytes) // size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``schema``, without a shuffle.

    ``func`` receives one Arrow array per column in ``inputs``, the first of which must be the text.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_text_slices(arrays[0], size)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    result_struct = arrow_udf(compute_batch, spark_schema)(*inputs)
    return df.withColumns({name: result_struct[name] for name in spark_schema.names})


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's record batches through ``func``."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # The worker is reused for other tasks, and NumPy cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices with about ``size`` bytes of ``text``. It may return any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], size)
        )

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must choose keys that bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)),
        spark_schema,
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of consecutive ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack_rows(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary or string column. Inverse of `pack_rows`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, since they may not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was submitted as an archive and the executors already have it.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _contexts_with_library.add(sc)
