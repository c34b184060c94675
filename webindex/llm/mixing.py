"""Resample sources to target weights with hash thresholds, using only built-in functions.

Each document gets a sampling hash (``draw``). A source is repeated for as many full epochs as its
target allows, and documents whose hash is below the source's threshold get one extra copy. The
threshold is computed from word count histograms over hash buckets, so documents are never sorted or
collected by source. Hashes do not depend on the budget, so the mix for a smaller budget is a subset
of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm.columns import (
    null_safe_key,
    unpack_row,
    text_or_empty,
    pack_row,
    word_count,
)
from webindex.llm.workspace import SaveFn, store, working_tables
from webindex.operators.skew import with_window_columns
from webindex.sources.scratch import save_with_metrics

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 10
QUOTA_COLUMNS = ["source_key", "budget", "source_size", "target", "epochs"]


@dataclass(frozen=True)
class Mixture:
    """Source weights and the maximum number of epochs per source.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, its
    values are assigned round-robin to the sources, sorted by code point with nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.max_epochs < 1:
            raise OptionError(
                "give at least one weight, none negative, and at least one epoch"
            )


def mix_sources(
    docs: DataFrame, config: Mixture = Mixture(), budget: float = 1.0
) -> DataFrame:
    """Return ``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` columns added.

    Sizes are word counts, and the mix is ``budget`` times the size of the corpus. Each source is
    within half a document of its target. Results are independent of row order and partitioning.

    A null text has size 0, and a source with no words gets no copies. A null source is treated as a
    regular source. Rows with the same id and text, including null ids, all count toward the size
    but are sampled together, like one long document. Output columns overwrite input columns of the
    same name. Long texts are never split, and empty input returns no rows.
    """
    return apply_thresholds(
        docs, find_thresholds(docs, config, [budget]), config, budget
    )


def resample_documents(
    docs: DataFrame, config: Mixture = Mixture(), budget: float = 1.0
) -> DataFrame:
    """Return each row, unchanged, repeated by its ``copies`` count from :func:`mix_sources`."""
    with_copies = _with_copy_counts(
        docs, find_thresholds(docs, config, [budget]), config, budget
    )
    return unpack_row(
        with_copies.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def find_thresholds(
    docs: DataFrame, config: Mixture, budgets: Sequence[float]
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and hash ``threshold`` per source and budget."""
    if not budgets or min(budgets) < 0:
        raise OptionError("give at least one budget, none negative")
    with working_tables(docs.sparkSession) as save:
        hashed_docs = save(docs.select(*_sampling_columns(config))).select(
            "source_key", "size", "draw"
        )
        source_sizes = save(
            hashed_docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        )
        sources = save(_with_source_weights(source_sizes, config.weights))
        quotas = [
            _allocate_quotas(sources, budget, config.max_epochs)
            for budget in set(budgets)
        ]
        return store(
            _search(
                hashed_docs.filter("size > 0"), reduce(DataFrame.union, quotas), save
            )
        )


def apply_thresholds(
    docs: DataFrame, thresholds: DataFrame, config: Mixture, budget: float
) -> DataFrame:
    """Return the :func:`mix_sources` output for one budget passed to :func:`find_thresholds`."""
    output_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_row(
        _with_copy_counts(docs, thresholds, config, budget), **output_columns
    )


def _with_copy_counts(
    docs: DataFrame, thresholds: DataFrame, config: Mixture, budget: float
) -> DataFrame:
    # The thresholds are materialized, so Spark broadcasts them only if their files are small.
    budget_thresholds = thresholds.filter(F.col("budget") == float(budget))
    joined = docs.select(pack_row(), *_sampling_columns(config)).join(
        budget_thresholds, "source_key", "left"
    )
    copies = F.col("epochs").cast("int") + (F.col("draw") < F.col("threshold")).cast(
        "int"
    )
    return joined.withColumn("copies", copies).fillna(
        0, ["source_size", "target", "copies"]
    )


def _sampling_columns(config: Mixture) -> list[Column]:
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    return [
        null_safe_key("source").alias("source_key"),
        word_count(text_or_empty()).alias("size"),
        F.shiftrightunsigned(sample_hash, 64 - SAMPLE_HASH_BITS).alias("draw"),
    ]


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            F.struct(
                F.lit(name).cast("string").alias("source"),
                F.lit(float(weight)).alias("weight"),
            )
            for name, weight in weights.items()
        ]
        weights_df = source_sizes.sparkSession.range(1).select(
            F.inline(F.array(*entries))
        )
        keyed_weights = weights_df.select(
            null_safe_key("source").alias("source_key"), "weight"
        )
        return source_sizes.join(keyed_weights, "source_key", "left").fillna(
            0.0, "weight"
        )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return with_window_columns(source_sizes, None, ["source_key"]).select(
        *source_sizes.columns, weight.alias("weight")
    )


def _allocate_quotas(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the shortfall of sources at the epoch cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum(size) * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_ratio = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_ratio is None or next_ratio <= words_per_weight:
            break
        words_per_weight = next_ratio
    target = F.least(max_words, weight * words_per_weight)
    columns = {
        "budget": F.lit(float(budget)),
        "target": target,
        "epochs": F.floor(target / size),
    }
    return sources.filter(size > 0).withColumns(columns).select(*QUOTA_COLUMNS)


def _search(hashed_docs: DataFrame, quotas: DataFrame, save: SaveFn) -> DataFrame:
    """Find each quota's threshold by refining its boundary bucket down to a single hash value."""
    remainder = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast(
        "long"
    )
    missing_words = F.greatest(F.lit(0), F.least(remainder, F.col("source_size") - 1))
    unresolved = quotas.withColumns(
        {"bucket": F.lit(0).cast("long"), "missing": missing_words}
    )
    resolved = []
    has_single_hash = F.col("lowest") == F.col("highest")
    for shift in range(SAMPLE_HASH_BITS, 0, -BITS_PER_LEVEL):
        boundaries = _refine_boundary_buckets(hashed_docs, unresolved, shift)
        boundaries, metrics = save_with_metrics(
            save, boundaries, unsettled=F.count_if(~has_single_hash)
        )
        resolved.append(boundaries.filter(has_single_hash))
        if not metrics["unsettled"]:
            break
        unresolved = boundaries.filter(~has_single_hash).select(
            *QUOTA_COLUMNS, "bucket", "missing"
        )
    round_up = (2 * F.col("missing") >= F.col("words")).cast("long")
    threshold = (F.col("lowest") + round_up).alias("threshold")
    return reduce(DataFrame.union, resolved).select(*QUOTA_COLUMNS, threshold)


def _refine_boundary_buckets(
    hashed_docs: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Return each quota's first sub-bucket where the cumulative word count exceeds ``missing``."""
    bucket_docs = hashed_docs.withColumn("bucket", F.shiftright("draw", shift)).join(
        unresolved, ["source_key", "bucket"]
    )
    sub_bucket = F.shiftright("draw", shift - BITS_PER_LEVEL).alias("bucket")
    histogram = bucket_docs.groupBy(*QUOTA_COLUMNS, "missing", sub_bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    bucket_window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - F.col("words")
    remaining = histogram.withColumn("missing", F.col("missing") - preceding_words)
    return remaining.filter("missing >= 0 AND missing < words")
