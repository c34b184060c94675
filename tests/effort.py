"""Collect stage and task metrics for a block of code from Spark's event log."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """Total rows scanned, shuffled and written, plus per-task maxima for shuffle read and output.

    ``most_memory`` is the highest peak memory of any task and ``spilled`` is the total disk spill
    across tasks, both in bytes.
    """

    scanned: int = 0
    shuffled: int = 0
    written: int = 0
    received: int = 0
    most_received: int = 0
    most_written: int = 0
    most_memory: int = 0
    spilled: int = 0
    shuffled_bytes: int = 0

    def add(self, metrics: dict) -> None:
        shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        records_written = metrics["Output Metrics"]["Records Written"]
        self.scanned += metrics["Input Metrics"]["Records Read"]
        self.shuffled += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        self.shuffled_bytes += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.received += shuffle_records_read
        self.written += records_written
        self.most_received = max(self.most_received, shuffle_records_read)
        self.most_written = max(self.most_written, records_written)
        memory_peaks = (
            metrics["Peak Execution Memory"],
            metrics["Peak On Heap Execution Memory"],
        )
        self.most_memory = max(self.most_memory, *memory_peaks)
        self.spilled += metrics["Disk Bytes Spilled"]


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with the block's stage metrics, in stage ID order."""
    stages, stages_by_id = [], defaultdict(Stage)
    with recorded_events(spark) as events:
        yield stages
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            stages_by_id[event["Stage ID"]].add(event["Task Metrics"])
    stages += [stages_by_id[stage_id] for stage_id in sorted(stages_by_id)]


@contextmanager
def recorded_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's event log entries."""
    events = []
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir)):
            yield events
        (log_file,) = Path(log_dir).glob("[!.]*")
        events += map(json.loads, log_file.read_bytes().splitlines())


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Enable event logging for one block only, since a log of the whole test run would be huge."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
