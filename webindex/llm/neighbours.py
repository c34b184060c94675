"""Approximate nearest neighbour search with an inverted file (IVF) index and adaptive sampling.

Vectors are randomly rotated, which preserves distances and makes any d of their D dimensions an
unbiased sample. They are stored in column blocks, and distances are accumulated block by block.
After each block, a hypothesis test prunes candidates whose partial distance indicates that they
will exceed the query's current k-th best distance (Gao and Long, "High-dimensional approximate
nearest neighbor search: with reliable and efficient distance comparison operations", 2023).

Each query scans its nearest lists first to get a search radius for the remaining lists. Long lists
and large query groups are both split into blocks, so task size is independent of data size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm.batches import Batches, from_matrix, to_matrix
from webindex.llm.columns import bounded_sample
from webindex.llm.quantizer import fit_quantizer, squared_distances
from webindex.llm.workspace import ship_code, store, working_tables
from webindex.operators.skew import top_n_per_group
from webindex.sources.scratch import save_with_metrics

ROWS_PER_SHARD = 2048
QUERIES_PER_BLOCK = 256
ROWS_PER_STEP = 128
# Rounding error from rotation and matrix products is far below this fraction of the squared norms.
ROUNDING = 1e-10

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Search:
    """Parameters for training and searching the index.

    The inverted lists are trained on at most ``sample_rows`` vectors, and each query probes as many
    lists as were needed to reach ``target_recall`` on that sample. A candidate is pruned after d
    dimensions if its estimated distance exceeds the radius by a factor of
    ``1 + significance / sqrt(d)``.
    """

    k: int = 10
    target_recall: float = 0.98
    sample_rows: int = 20_000
    block_dimensions: int = 16
    significance: float = 2.1

    def __post_init__(self):
        if min(self.k, self.sample_rows, self.block_dimensions) < 1:
            raise OptionError("k, the sample size and the block size must be positive")
        if not 0 < self.target_recall <= 1:
            raise OptionError("the target recall must be above 0 and at most 1")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's neighbours, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision
    Euclidean distance between the original vectors, and ties are broken by the smaller id. Each
    query returns ``k`` rows, or all candidates if there are fewer.

    A row is skipped if its id is null, or if its vector is null, all zeros, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored. If either input is empty, no rows are
    returned.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("size")).count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "size").first()
    if most_common is None:
        return _rank_top_k(spark.createDataFrame([], FOUND), config.k)
    with working_tables(spark) as save:
        rows, metrics = save_with_metrics(
            save, _deduplicate_vectors(vectors, most_common["size"]), rows=F.count("*")
        )
        sample = bounded_sample(
            rows, "vec_id", config.sample_rows, metrics["rows"]
        ).toArrow()
        fitted_quantizer = fit_quantizer(
            to_matrix(sample["vector"]), metrics["rows"], config.k, config.target_recall
        )
        quantizer = spark.sparkContext.broadcast(fitted_quantizer)
        index = save(_build_index(rows, quantizer, config))
        lengths = np.zeros(len(fitted_quantizer.centroids), np.int64)
        for list_id, length in index.groupBy("list").count().collect():
            lengths[list_id] = length

        probes = save(
            _assign_probes(
                _deduplicate_vectors(queries, most_common["size"]),
                quantizer,
                config,
                lengths,
            )
        )
        near_probes = probes.withColumns(
            {"list": F.explode("near"), "radius": F.lit(math.inf)}
        )
        initial_top_k = save(
            _rank_top_k(_scan_lists(index, near_probes, lengths, config), config.k)
        )
        radii = initial_top_k.filter(F.col("rank") == config.k).selectExpr(
            "query_id vec_id", "score radius"
        )
        far_probes = probes.join(radii, "vec_id").withColumn("list", F.explode("far"))
        candidates = initial_top_k.drop("rank").unionByName(
            _scan_lists(index, far_probes, lengths, config)
        )
        return store(_rank_top_k(candidates, config.k))


def measure_recall(
    vectors: DataFrame, queries: DataFrame, config: Search = Search()
) -> float:
    """Return the recall of the approximate search, using an exhaustive scan as ground truth."""
    exhaustive_config = replace(config, target_recall=1.0, significance=math.inf)
    retrieved = nearest_neighbours(vectors, queries, config).select(
        "query_id", "vec_id", "rank"
    )
    ground_truth = nearest_neighbours(vectors, queries, exhaustive_config).select(
        "query_id", "vec_id"
    )
    recall = F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(recall)
        .first()[0]
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return rows.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_vectors(rows: DataFrame, size: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(rows).filter(F.size("vector") == size)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(candidates, "query_id", ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _build_index(rows: DataFrame, quantizer: Broadcast, config: Search) -> DataFrame:
    """Return the vectors with their rotated column blocks and assigned inverted ``list``."""

    def assign_lists(vectors: np.ndarray) -> dict:
        return {"list": quantizer.value.nearest_list(vectors)}

    return _rotate_vectors(rows, quantizer, config, assign_lists, "list long")


def _assign_probes(
    rows: DataFrame, quantizer: Broadcast, config: Search, lengths: np.ndarray
) -> DataFrame:
    """Add each query's lists to probe: ``near`` has enough rows for a radius, ``far`` the rest."""

    def select_lists(vectors: np.ndarray) -> dict:
        near, far = quantizer.value.lists_to_probe(vectors, lengths, config.k + 1)
        return {"near": pa.array(near), "far": pa.array(far)}

    return _rotate_vectors(
        rows, quantizer, config, select_lists, "near array<long>, far array<long>"
    )


def _rotate_vectors(
    rows: DataFrame,
    quantizer: Broadcast,
    config: Search,
    extra_columns_fn: Callable[[np.ndarray], dict],
    extra_schema: str,
) -> DataFrame:
    block_starts = range(0, len(quantizer.value.rotation), config.block_dimensions)
    block_names = [f"block_{start}" for start in block_starts]

    def rotate_batches(batches: Batches) -> Batches:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _iter_row_batches(input_batch, ROWS_PER_SHARD)
        ):
            vectors = to_matrix(batch["vector"])
            blocks = np.split(
                vectors @ quantizer.value.rotation, block_starts[1:], axis=1
            )
            columns = {"vec_id": batch["vec_id"], "vector": batch["vector"]}
            columns.update(zip(block_names, map(from_matrix, blocks)))
            yield pa.record_batch(columns | extra_columns_fn(vectors))

    array_fields = ", ".join(
        f"{name} array<double>" for name in ["vector", *block_names]
    )
    return rows.mapInArrow(
        rotate_batches, f"vec_id long, {array_fields}, {extra_schema}"
    )


def _scan_lists(
    index: DataFrame, probes: DataFrame, lengths: np.ndarray, config: Search
) -> DataFrame:
    """Cogroup every query block of a list with every shard of that list and scan each pair."""
    shard_counts = F.lit([math.ceil(length / ROWS_PER_SHARD) for length in lengths])
    num_shards = F.get(shard_counts, F.col("list").cast("int"))
    block_counts = probes.groupBy("list").agg(
        F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
    )
    # Safe to broadcast: one row per list, and there are no more lists than sampled vectors.
    layout = F.broadcast(
        block_counts.withColumn("shards", num_shards).filter("shards > 0")
    )

    def group_by_tile(rows: DataFrame, hash_col: str, replicate_col: str):
        tile_keys = {
            hash_col: F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_col}s")),
            replicate_col: F.explode(
                F.sequence(F.lit(0), F.col(f"{replicate_col}s").cast("long") - 1)
            ),
        }
        replicated = (
            rows.join(layout, "list").withColumns(tile_keys).drop("shards", "blocks")
        )
        return replicated.groupBy("list", "shard", "block")

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _scan(queries, candidates, config)

    grouped_queries = group_by_tile(probes.drop("near", "far"), "block", "shard")
    return grouped_queries.cogroup(group_by_tile(index, "shard", "block")).applyInArrow(
        scan_tile, FOUND
    )


def _scan(queries: pa.Table, candidates: pa.Table, config: Search) -> pa.Table:
    """Return the top-k candidates within each query's radius, tightening it during the scan."""
    top_queries, top_ids, top_scores = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0),
    )
    query_ids = queries["vec_id"].to_numpy()
    radius = queries["radius"].to_numpy().copy()
    for batch in (
        _iter_row_batches(candidates.sort_by("vec_id"), ROWS_PER_STEP)
        if len(queries)
        else ()
    ):
        query_idx, candidate = prune_candidate_pairs(
            _to_block_matrices(queries),
            _to_block_matrices(batch),
            radius,
            config.significance,
        )
        diffs = (
            to_matrix(queries["vector"])[query_idx]
            - to_matrix(batch["vector"])[candidate]
        )
        distance, candidate = (
            np.sqrt(np.square(diffs).sum(axis=1)),
            batch["vec_id"].to_numpy()[candidate],
        )
        is_match = (distance <= radius[query_idx]) & (candidate != query_ids[query_idx])
        top_queries, top_ids, top_scores = (
            np.concatenate([old, new[is_match]])
            for old, new in (
                (top_queries, query_idx),
                (top_ids, candidate),
                (top_scores, distance),
            )
        )
        order = np.lexsort((top_ids, top_scores, top_queries))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            top_queries[order], top_queries[order]
        )
        kth_idx = order[rank == config.k]
        radius[top_queries[kth_idx]] = top_scores[kth_idx]
        top_queries, top_ids, top_scores = (
            column[order[rank <= config.k]]
            for column in (top_queries, top_ids, top_scores)
        )
    return pa.table(
        {"query_id": query_ids[top_queries], "vec_id": top_ids, "score": top_scores}
    )


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radius: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) row indices that pass the test after every column block."""
    cumulative_dims = np.cumsum([block.shape[1] for block in queries])
    # Cap at 1: a partial distance that already exceeds the radius needs no hypothesis test.
    ratios = np.minimum(
        1.0,
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + significance / np.sqrt(cumulative_dims)) ** 2,
    )
    squared_norms = sum(np.square(block).sum(axis=1) for block in queries)
    thresholds = [
        (ratio + ROUNDING) * radius**2 + ROUNDING * squared_norms for ratio in ratios
    ]
    partial_sums = squared_distances(queries[0], candidates[0])
    query_idx, candidate_idx = np.nonzero(~(partial_sums > thresholds[0][:, None]))
    partial_sums = partial_sums[query_idx, candidate_idx]
    for query_block, candidate_block, threshold in zip(
        queries[1:], candidates[1:], thresholds[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_sums += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = ~(partial_sums > threshold[query_idx])
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        partial_sums = partial_sums[keep_mask]
    return query_idx, candidate_idx


def _to_block_matrices(rows: pa.Table) -> list[np.ndarray]:
    return [
        to_matrix(rows[name]) for name in rows.column_names if name.startswith("block_")
    ]


def _iter_row_batches[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, size: int
) -> Iterator[Rows]:
    return map(partial(rows.slice, length=size), range(0, len(rows), size))
