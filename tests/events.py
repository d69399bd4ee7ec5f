"""Capture and inspect the Spark event log for a block of code."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def get_shuffle_rows_by_task(events: list[dict]) -> list[list[int]]:
    """Return the number of shuffle records read by each task, grouped by stage."""
    counts_by_stage = defaultdict(list)
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            read_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            counts_by_stage[event["Stage ID"]].append(
                read_metrics["Total Records Read"]
            )
    return list(counts_by_stage.values())


def count_jobs(events: list[dict]) -> int:
    return sum(event["Event"] == "SparkListenerJobStart" for event in events)
