"""Joins and window operations that tolerate data skew.

Web data always has hot keys, such as a portal's home page, the keyword "Home" or the rank 0.15.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName
from webindex.sources.scratch import checkpoint, save_with_metrics

# A key is hot if its row count exceeds the average partition size divided by this factor.
HOT_KEYS_PER_PARTITION = 10
MAX_HOT_KEYS = 10_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``rows``, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) only splits a join if both inputs come directly from a shuffle
    and no downstream step relies on its partitioning. That excludes the common case of joining
    rows to their own counts. Adding a hash to the join key forces dedicated shuffles. It also
    speeds up the sort, whose eight-byte prefix would otherwise be "https://" for most URLs.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn("_hash", key_hash)
    right = other.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the input into (rows with a hot or null key, all other rows).

    Keys are counted eagerly, reading only the key column. At most ``MAX_HOT_KEYS`` are collected
    regardless of table size, and a Parquet scan for them can skip row groups with no matches.
    """
    hot_key_limit = get_shuffle_partitions(rows) * HOT_KEYS_PER_PARTITION
    observation = Observation()
    counts = (
        rows.groupBy(key)
        .count()
        .dropna()
        .observe(observation, F.sum("count").alias("rows"))
    )
    top_counts = counts.orderBy(F.desc("count")).take(min(hot_key_limit, MAX_HOT_KEYS))
    total_rows = observation.get["rows"]
    hot_keys = [
        value for value, count in top_counts if count > total_rows / hot_key_limit
    ]
    is_hot = F.col(key).isin(hot_keys) | F.col(key).isNull()
    return rows.filter(is_hot), rows.filter(~is_hot)


def with_salt_counts(rows: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """Add ``pieces``, the number of salt values each key needs to avoid skew in ``counted``.

    Evaluation is lazy. Keys are counted per hash bucket, which keeps the shuffle small, and fewer
    than ``MAX_HOT_KEYS`` buckets are broadcast regardless of table size.
    """
    hot_key_limit = min(
        get_shuffle_partitions(rows) * HOT_KEYS_PER_PARTITION, MAX_HOT_KEYS
    )
    # Size the buckets so that an average one is a quarter of the hot threshold.
    bucket = F.pmod(F.xxhash64(key), F.lit(4 * hot_key_limit)).alias("_bucket")
    # An unpartitioned window is safe because there are few buckets.
    salt_count = F.ceil(
        hot_key_limit * F.col("count") / F.sum("count").over(Window.partitionBy())
    )
    buckets = (
        counted.groupBy(bucket).count().select("_bucket", salt_count.alias("pieces"))
    )
    hot_buckets = F.broadcast(buckets.filter("pieces > 1"))
    return (
        rows.select("*", bucket)
        .join(hot_buckets, "_bucket", "left")
        .drop("_bucket")
        .fillna(1, "pieces")
    )


def top_n_per_group(
    rows: DataFrame,
    key: str | list[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    **aggregates: Column,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with ``position`` and whole-group ``aggregates``.

    Spark pushes the limit into each map task, so a hot group shuffles only a few rows per task.
    Aggregates use a separate groupBy, since a window would move the whole group into one task.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    top_rows = rows.withColumn("position", position).filter(F.col("position") <= limit)
    if not aggregates:
        return top_rows
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return top_rows.join(rows.groupBy(key).agg(*agg_exprs), key)


def with_window_columns(
    rows: DataFrame,
    key: str | None,
    order_by: Sequence[ColumnOrName],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute window functions over groups of any size, or the whole table if ``key`` is None.

    Adds ``position`` (1-based) and ``group_size``; ``running_x`` and ``total_x`` for each non-null
    column x in ``sums``; and ``previous_x`` for each in ``previous``. Keys must not be null, and
    ``order_by`` must have no ties within a group.

    Rows are range-partitioned into slices, and each window covers one group within one slice.
    Groups that span multiple slices are then corrected with offsets from their earlier slices.
    """
    keys = [key] if key else []
    sliced_df, metrics = save_with_metrics(
        checkpoint,
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_order": F.monotonically_increasing_id(),
                "_one": F.lit(1),
            }
        ),
        last_slice=F.greatest(F.max("_slice"), F.lit(1)),
    )
    group_col = key or "_one"
    sum_cols = ["_one", *sums]
    slice_window = Window.partitionBy(group_col, "_slice").orderBy("_order")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(running_window) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )

    def group_total(name: str) -> Column:
        return F.coalesce(f"_total_{name}", F.sum(name).over(full_window))

    def previous_value(name: str) -> Column:
        is_first_in_slice = F.row_number().over(slice_window) == 1
        return F.when(is_first_in_slice, F.col(f"_last_{name}")).otherwise(
            F.lag(name).over(slice_window)
        )

    # At most two groups per slice cross a slice boundary, which bounds the broadcast size.
    offsets = F.broadcast(
        _compute_slice_offsets(sliced_df, group_col, sum_cols, previous)
    )
    # Use one partition per slice; hash partitioning would spread slices unevenly across tasks.
    partitioned_df = sliced_df.repartitionById(metrics["last_slice"] + 1, "_slice")
    return partitioned_df.join(offsets, [group_col, "_slice"], "left").select(
        *rows.columns,
        running_sum("_one").alias("position"),
        group_total("_one").alias("group_size"),
        *[running_sum(name).alias(f"running_{name}") for name in sums],
        *[group_total(name).alias(f"total_{name}") for name in sums],
        *[previous_value(name).alias(f"previous_{name}") for name in previous],
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_col: str,
    sum_cols: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute per-slice prefix sums, group totals and lag values for multi-slice groups."""
    slice_aggs = sliced_df.groupBy(group_col, "_slice").agg(
        *[F.sum(name).alias(f"_sum_{name}") for name in sum_cols],
        *[F.max_by(name, "_order").alias(f"_end_{name}") for name in previous],
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_aggs.select(
        group_col,
        "_slice",
        F.count("*").over(full_window).alias("_slices"),
        *[
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[
            F.sum(f"_sum_{name}").over(full_window).alias(f"_total_{name}")
            for name in sum_cols
        ],
        *[
            F.lag(f"_end_{name}").over(group_window).alias(f"_last_{name}")
            for name in previous
        ],
    ).filter(F.col("_slices") > 1)
