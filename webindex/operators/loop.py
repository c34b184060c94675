"""Utilities for iterative jobs: fixed partitioning, input caching and reliable checkpointing."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.session import bind_to_session, clone_session
from webindex.sources.scratch import checkpoint, materialize, temporary_path

# Scale up to one partition per core based on the minimum size. Use more partitions than cores
# only when they would otherwise exceed the maximum size.
MIN_EDGES_PER_PARTITION = 15_000
MAX_EDGES_PER_PARTITION = 10_000_000

# At most this many iterations are recomputed after an executor failure.
CHECKPOINT_EVERY = 5

# Nodes with fewer edges than this are not worth salting.
MIN_HUB_EDGES = 10_000
MIN_HUB_PIECES = 8

SETTINGS = {
    # With adaptive query execution (AQE), checkpoints lose their partitioning metadata.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates are unreliable after a few iterations, so disable optimizations that use them.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Reuse the codegen cache across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}


def estimate_num_partitions(spark: SparkSession, edges: int) -> int:
    """Estimate the partition count from the edge count. At least 2, so all sizes use one plan."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges / MIN_EDGES_PER_PARTITION),
    )
    return max(2, parallelism, math.ceil(edges / MAX_EDGES_PER_PARTITION))


class IterationContext:
    """Manages the session, caches and temp tables of an iterative job; see :func:`iterating`."""

    def __init__(
        self, parent_session: SparkSession, partitions: int, exit_stack: ExitStack
    ):
        self.partitions = partitions
        self._caller = parent_session
        settings = {**SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
        self._spark = clone_session(parent_session, settings)
        self._cleanup = exit_stack
        self._iterations = 0

    def pin(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition, sort and cache a DataFrame that every iteration joins on ``keys``.

        DataFrames derived from the result use the loop's Spark config. The input should be read
        from a materialized table: later iterations miss the cache if the cached plan depends on
        a checkpoint taken inside a loop.
        """
        cached_df = (
            bind_to_session(self._spark, rows)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        self._cleanup.callback(cached_df.unpersist)
        return cached_df

    def advance(self, rows: DataFrame) -> DataFrame:
        """End an iteration, checkpointing periodically so that several run as a single job."""
        self._iterations += 1
        return rows if self._iterations % CHECKPOINT_EVERY else checkpoint(rows)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows to a temporary table that is deleted when the loop exits.

        A checkpoint inherits its plan's size estimate, which squares with every self-join and
        soon takes longer to compute than the job itself. Writing a table resets the estimate.
        """
        path = self._cleanup.enter_context(temporary_path(rows.sparkSession, "loop"))
        return materialize(rows, path)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that outlives the loop and return it in the caller's session."""
        return bind_to_session(
            self._caller, materialize(bind_to_session(self._spark, rows))
        )


@contextmanager
def iterating(spark: SparkSession, edges: int) -> Iterator[IterationContext]:
    """Yield an iteration context in a cloned session, sized for roughly ``edges`` edges.

    All shuffles use the same partition count, so the edges are shuffled and sorted only once and
    each iteration shuffles only pre-aggregated messages.
    """
    with ExitStack() as exit_stack:
        yield IterationContext(spark, estimate_num_partitions(spark, edges), exit_stack)


class PartitionedEdges:
    """Edges (``src``, ``dst``) partitioned and cached once for repeated joins on ``src``.

    A hub is a node with more than half the average number of edges per partition. Its edges are
    salted into small buckets and its values are replicated to each bucket. This threshold keeps
    the number of hubs below twice the partition count, regardless of graph size.
    """

    def __init__(self, loop: IterationContext, rows: DataFrame, count: int):
        hub_threshold = max(MIN_HUB_EDGES, math.ceil(count / (2 * loop.partitions)))
        self._pieces = (
            _hub_salt_count(rows, hub_threshold) if count > hub_threshold else None
        )
        if self._pieces is None:
            self.rows = loop.pin(rows, "src")
        else:
            salted = rows.withColumn("piece", F.pmod(F.hash("dst"), self._pieces))
            self.rows = loop.pin(salted, "src", "piece")

    def carry(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge with its source node's values. Expects one row per node ``id``."""
        values = values.withColumnRenamed("id", "src")
        if self._pieces is None:
            return self.rows.join(values, "src", how)
        replicated = values.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )
        return self.rows.join(replicated, ["src", "piece"], how).drop("piece")


def _hub_salt_count(edges: DataFrame, hub_threshold: int) -> Column | None:
    """Return the number of salt buckets for each ``src``, or None if there are no hubs."""
    hub_degrees = dict(
        edges.groupBy("src").count().filter(F.col("count") > hub_threshold).collect()
    )
    if not hub_degrees:
        return None
    salt_counts = [
        math.ceil(MIN_HUB_PIECES * degree / hub_threshold)
        for degree in hub_degrees.values()
    ]
    salt_count_by_hub = F.map_from_arrays(F.lit(list(hub_degrees)), F.lit(salt_counts))
    return F.when(
        F.col("src").isin(*hub_degrees), salt_count_by_hub[F.col("src")]
    ).otherwise(1)
