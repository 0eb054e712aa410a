"""Helpers for capturing the Spark event log of a single call and extracting task metrics."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def capture_spark_events(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    location_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *location_args, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_text().splitlines()))


def input_per_task(events: list[dict], metric: str) -> list[int]:
    """Return the given input metric for each task, covering file and cache reads."""
    return [
        event["Task Metrics"]["Input Metrics"][metric]
        for event in events
        if "Task Metrics" in event
    ]


def max_shuffle_rows_per_task(events: list[dict]) -> int:
    read_metrics = (
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in events
        if "Task Metrics" in event
    )
    return max(metrics["Total Records Read"] for metrics in read_metrics)


def max_shuffle_rows_per_stage(events: list[dict]) -> int:
    rows_by_stage = Counter()
    for event in events:
        if "Task Metrics" in event:
            rows_by_stage[event["Stage ID"]] += event["Task Metrics"][
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]
    return max(rows_by_stage.values())
