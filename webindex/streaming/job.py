"""Common streaming job support: the file source, checkpointing and tracking of seen keys."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webindex import schemas
from webindex.session import session_settings
from webindex.sources.files import Location
from webindex.sources.scratch import scratch_scope
from webindex.sources.snapshots import has_non_snapshot_data
from webindex.sources.tables import validate_schema
from webindex.streaming.upserts import MergeFunction, UpsertTable

FILES_PER_BATCH = 1000

# State for seen keys never expires, so keep it on disk in RocksDB rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream a log from a directory of Parquet files.

    The job stores its tables and Spark checkpoint in ``folder``. When restarted with the same
    folder, it resumes without losing or duplicating rows.
    """

    schema = schemas.FETCH_LOG_SCHEMA
    arrival_time = "logged_at"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, log: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest micro-batch."""

    def start(
        self,
        log_path: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Poll every ``interval`` if set, or process available files and stop.

        ``partitions`` overrides the session's shuffle partition count. Spark permanently fixes
        this count on the job's first run.
        """
        if has_non_snapshot_data(Location(self.spark, log_path)):
            validate_schema(
                self.spark.read.parquet(log_path).schema, self.schema, log_path
            )
        reader = self.spark.readStream.schema(self.schema)
        stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(log_path)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
        )
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        # A streaming query copies the session's settings at startup.
        with session_settings(self.spark, STATE_STORE_CONFIG | shuffle_config):
            return writer.start()

    def catch_up(self, log_path: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Process the files added since the last run, propagating any query failure."""
        self.start(log_path, files_per_batch).awaitTermination()

    def table(self, name: str, merge_fn: MergeFunction) -> UpsertTable:
        """Return the named upsert table in the job's folder."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", merge_fn)

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)


def with_key_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with a running row count for each key in the micro-batch.

    Only the counts are kept as state. Unlike ``dropDuplicates``, counting partially aggregates
    hot keys before the shuffle.
    """
    key_counts = stream.groupBy(*keys).agg(F.count("*").alias("balance"))
    return stream.withColumn("balance", F.lit(-1)).unionByName(
        key_counts, allowMissingColumns=True
    )


def flag_new_keys(
    batch: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a ``with_key_counts`` batch by key, setting ``is_new`` for first-seen keys."""
    return batch.groupBy(*keys).agg(
        (F.sum("balance") == 0).alias("is_new"), *aggregates
    )
