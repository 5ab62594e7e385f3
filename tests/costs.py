"""Collect input and shuffle metrics from the Spark event log for jobs run inside a `with` block."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    bytes_read: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a `JobMetrics` instance that is populated when the context exits."""
    job_metrics = JobMetrics()
    with TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield job_metrics
        events = [
            json.loads(line) for line in Path(folder, "events").read_text().splitlines()
        ]
    for task_metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        job_metrics.bytes_read += task_metrics["Input Metrics"]["Bytes Read"]
        job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
        job_metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        job_metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
    assert job_metrics.rows_read, "no task was logged"


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    # Disable vectored reads because they bypass the file system counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
