"""Quality filters with adaptive per-language and per-source thresholds, using only Spark built-ins.

German words are longer than English ones and forums use more symbols than newspapers, so no single
threshold fits every group. Each metric is summarised per language and source in a quantile sketch
with logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge by summing counts, so the
thresholds are independent of row order and partitioning. A document fails only if it is an outlier
far outside its group's quartiles, so nothing is dropped from a clean group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webindex.llm.columns import (
    KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    null_safe_key,
    select_keyed_texts,
    evaluate_once,
    unpack_row,
    pack_row,
)
from webindex.llm.workspace import store, working_tables

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Mask for the low 31 bits, enough to hold any array index.
START_MASK = (1 << 31) - 1

# Buckets are 2% wide, except that values far below the resolution share bucket 0.
LOG_BUCKET_RATIO = math.log(1.02)
RESOLUTION = 1e-3

GROUP_KEYS = ["lang_key", "source_key"]


@dataclass(frozen=True)
class QualityRule:
    """A threshold on the ratio ``count / per``. ``min_spread`` is the minimum interquartile range."""

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("echoes", "n_echoes", "n_words", 0.06),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for thresholds placed ``spreads`` interquartile ranges beyond the quartiles.

    A group with fewer than ``min_documents`` documents falls back to its language's thresholds, and
    a language with too few documents falls back to the corpus-wide thresholds.
    """

    spreads: float = 4.0
    min_documents: int = 30
    rules: Sequence[QualityRule] = QUALITY_RULES


def evaluate_quality_rules(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return :func:`compute_quality_signals` for every row, plus ``failed_rules`` and ``kept``.

    Thresholds are fitted on all rows that pass the base rules; other rows are never kept. Null text
    is treated as empty and therefore fails the base rules. A null language or source forms its own
    group. Duplicate rows are all counted, ids may be null or duplicated, and thresholds are
    inclusive. Other columns are ignored. Long texts are not truncated, and empty input produces
    empty output.
    """
    signals = store(compute_quality_signals(docs))
    with working_tables(docs.sparkSession) as save:
        sketches = save(
            build_quantile_sketches(signals.filter(~F.col("base_failed")), config.rules)
        )
        thresholds = store(compute_adaptive_thresholds(sketches, config))
    violations = [
        F.when(
            ~rule.value().between(
                F.col(f"{rule.name}.low"), F.col(f"{rule.name}.high")
            ),
            rule.name,
        )
        for rule in config.rules
    ]
    # The thresholds are materialised, so Spark broadcasts them only if their files are small.
    evaluated = signals.join(thresholds, GROUP_KEYS, "left").select(
        *signals.columns, F.array_compact(F.array(*violations)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_rules(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality_rules`, unchanged."""
    join_keys = [*KEY_COLUMNS, *GROUP_KEYS]
    passing_keys = (
        evaluate_quality_rules(docs, config)
        .filter("kept")
        .select(*join_keys)
        .distinct()
    )
    packed_rows = docs.select(pack_row(), *document_key(), *_group_key_columns())
    return unpack_row(packed_rows.join(passing_keys, join_keys, "left_semi"))


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the key columns and full-text counts for every row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines that contain a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by an 8-gram that occurs more than once in the text, and ``n_echoes`` words equal to the previous
    word. ``base_failed`` flags texts that are too short or too repetitive to evaluate further.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parsed = select_keyed_texts(docs, "doc_id", *_group_key_columns()).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_echoes": evaluate_once(words, _count_consecutive_repeats),
        "n_repeat_words": evaluate_once(words, _count_repeated_ngram_words),
    }
    signals = parsed.select(
        "doc_id",
        *KEY_COLUMNS,
        *GROUP_KEYS,
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_quantile_sketches(
    signals: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build (lang_key, source_key, rule, bucket, count) sketches, which can be merged by union."""
    metrics = F.create_map(
        *[col for rule in rules for col in (F.lit(rule.name), rule.value())]
    )
    bucket = F.rint(F.log1p(F.col("value") / RESOLUTION) / LOG_BUCKET_RATIO).cast("int")
    observations = signals.select(
        *GROUP_KEYS, F.explode(metrics).alias("rule", "value")
    )
    return observations.groupBy(*GROUP_KEYS, "rule", bucket.alias("bucket")).count()


def estimate_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches by ``keys`` and return (keys, rule, documents, lower, upper)."""
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum("count").alias("count")
    )
    group_window = Window.partitionBy(*keys, "rule")
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("share") >= probability, F.col("bucket")))
        return F.expm1(bucket * LOG_BUCKET_RATIO) * RESOLUTION

    return (
        merged.withColumn("share", cdf)
        .groupBy(*keys, "rule")
        .agg(
            F.sum("count").alias("documents"),
            quantile(0.25).alias("lower"),
            quantile(0.75).alias("upper"),
        )
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return one row per language and source, with a (low, high) struct named after each rule."""

    def summarise_level(name: str, keys: Sequence[str]) -> DataFrame:
        summary = F.struct("documents", "lower", "upper").alias(name)
        return estimate_quartiles(sketches, keys).select(*keys, "rule", summary)

    def null_if_too_small(name: str) -> Column:
        return F.when(F.col(f"{name}.documents") >= config.min_documents, F.col(name))

    def build_thresholds(rule: QualityRule) -> Column:
        stats = F.max(F.when(F.col("rule") == rule.name, F.col("chosen")))
        margin = config.spreads * F.greatest(
            stats["upper"] - stats["lower"], F.lit(rule.min_spread)
        )
        low = stats["lower"] - margin if rule.two_sided else F.lit(0.0)
        return F.struct(
            low.alias("low"), (stats["upper"] + margin).alias("high")
        ).alias(rule.name)

    fallbacks = summarise_level("language", ["lang_key"]).join(
        F.broadcast(summarise_level("corpus", [])), "rule"
    )
    all_levels = summarise_level("own", GROUP_KEYS).join(
        fallbacks, ["lang_key", "rule"]
    )
    resolved = all_levels.withColumn(
        "chosen",
        F.coalesce(null_if_too_small("own"), null_if_too_small("language"), "corpus"),
    )
    return resolved.groupBy(*GROUP_KEYS).agg(*map(build_thresholds, config.rules))


def _group_key_columns() -> list[Column]:
    return [
        null_safe_key("lang").alias("lang_key"),
        null_safe_key("source").alias("source_key"),
    ]


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams. Only n-grams with a duplicate hash are compared as text."""
    num_windows = F.size(words) - (REPEAT_WINDOW - 1)

    def to_ngram_struct(candidate: Column) -> Column:
        start = candidate.bitwiseAND(START_MASK).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_words(hashes: Column) -> Column:
        # Pack each hash and its start index into one long, which sorts much faster than a struct.
        packed = F.transform(
            hashes, lambda value, start: value.bitwiseAND(~START_MASK) + start
        )
        candidates = _filter_duplicate_keys(
            packed, lambda value: value.bitwiseAND(~START_MASK)
        )
        duplicates = _filter_duplicate_keys(
            F.transform(candidates, to_ngram_struct), lambda entry: entry["window"]
        )
        num_covered = evaluate_once(
            F.sort_array(duplicates["start"]), _count_covered_words
        )
        return F.when(F.size(F.array_distinct(hashes)) == num_windows, 0).otherwise(
            num_covered
        )

    return F.when(num_windows < 2, 0).otherwise(
        evaluate_once(F.slice(_window_hashes(words), 1, num_windows), count_words)
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word, or return null where it runs past the end of the text.

    Each pass doubles the window width.
    """

    def combine_hashes(step: int, hashes: Column) -> Column:
        shifted = F.slice(hashes, step + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted,
            lambda left, right: left.bitwiseXOR(F.shiftleft(right, step)),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = (
            evaluate_once(hashes, partial(combine_hashes, step)),
            width + step,
        )
    return hashes


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                *[key(F.get(sorted_entries, i + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_entries, has_duplicate)

    return evaluate_once(F.sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""

    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, count: acc + count
    )
