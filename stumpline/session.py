"""Spark session setup. If you supply your own session, copy the settings that handle data skew."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Static settings that cannot change after the application starts.
STARTUP_SETTINGS = {
    "spark.app.name": "stumpline",
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Parsed payloads are cached across outputs and are repetitive, so they compress well when spilled.
    "spark.rdd.compress": "true",
    # A refresh reuses the same few hundred codegen stages in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Join inputs that can grow have no broadcast hint: AQE broadcasts them based on runtime size,
    # and splits skewed partitions when it has to shuffle instead.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams never drop late polls, so their state outgrows the heap and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs and return their results in input order.

    Running small jobs sequentially leaves most of a cluster idle. If a step raises, the others still complete.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
