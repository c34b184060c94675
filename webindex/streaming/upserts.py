"""Upsert micro-batches into Parquet without rewriting the whole table for each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.errors import LocationError
from webindex.sources import snapshots

MergeFunction = Callable[[DataFrame], DataFrame]

# Every 8th batch compacts the last 8 batches into one part, every 64th the last 64, and so on.
COMPACTION_FACTOR = 8
BEFORE_FIRST_BATCH = -1


class UpsertTable:
    """A merge-on-read table stored in parts, each holding the changes for a range of batches.

    ``merge`` combines rows with the same key and must be associative and commutative. Compaction
    rewrites a row only a logarithmic number of times and never rewrites the initial rows.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeFunction):
        self.spark = spark
        self.path = path
        self.merge = merge
        self._written: list[snapshots.ManagedSnapshot] = []
        self._folded: list[snapshots.ManagedSnapshot] = []

    def start_with(self, df: DataFrame) -> None:
        """Write the initial rows, unless a previous run has already initialized the table."""
        if not self._parts():
            self._publish(df, BEFORE_FIRST_BATCH, BEFORE_FIRST_BATCH)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes idempotently, skipping batches replayed after a restart."""
        latest_part = snapshots.latest(self.spark, self.path)
        if latest_part and latest_part.facts["last"] >= batch_id:
            # Consume the batch anyway: Spark only commits streaming state once it has been read.
            changes.write.format("noop").mode("append").save()
            return
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * COMPACTION_FACTOR) == 0:
            compaction_span *= COMPACTION_FACTOR
        first_batch = batch_id + 1 - compaction_span
        for part in self._parts(since=first_batch):
            changes = changes.unionByName(part.read())
        self._publish(self.merge(changes), first_batch, batch_id)

    def read(self) -> DataFrame:
        """Return the merged rows as of the last applied batch."""
        parts = self._parts()
        return self.merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def unmerged(self) -> DataFrame:
        """Return all rows, including superseded ones, so callers can filter before merging."""
        return self._scan(self._parts())

    def _scan(self, parts: list[snapshots.Snapshot]) -> DataFrame:
        if not parts:
            raise LocationError(f"no batch has been applied to {self.path} yet")
        return self.spark.read.schema(parts[0].schema).parquet(
            *[part.path for part in parts]
        )

    def _parts(self, since: int = BEFORE_FIRST_BATCH) -> list[snapshots.Snapshot]:
        """Return non-overlapping parts that cover all batches from ``since`` on, newest first."""
        parts: list[snapshots.Snapshot] = []
        for part in snapshots.history(self.spark, self.path):
            if part.facts["last"] < since:
                break
            if not parts or part.facts["last"] < parts[-1].facts["first"]:
                parts.append(part)
        return parts

    def _publish(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        new_part = snapshots.publish(
            df, self.path, {"partial": True, "first": first_batch, "last": last_batch}
        )
        if first_batch < last_batch:
            # Delete this run's compacted parts one compaction later so in-flight reads can finish.
            for part in self._folded:
                part.withdraw()
            self._folded = [
                part for part in self._written if part.facts["first"] >= first_batch
            ]
        self._written = [
            part for part in self._written if part.facts["first"] < first_batch
        ] + [new_part]


def keep_latest(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by ``order_by`` (nulls first)."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in df.columns if name not in keys])
        latest = df.groupBy(*keys).agg(
            F.max_by(values, F.struct(*order_by)).alias("latest")
        )
        return latest.select(*keys, "latest.*")

    return merge
