"""Tests for source mixing against independently computed targets."""

from collections import Counter
from itertools import cycle

import pytest

from tests.compare import collect_rows
from tests.llm.samples import (
    create_documents_df,
    odd_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize_words,
)
from webindex.llm import queries
from webindex.llm.mixing import (
    Mixture,
    apply_thresholds,
    find_thresholds,
    mix_sources,
    resample_documents,
)


def expected_targets(sizes: Counter) -> dict:
    """Cycle weights 1, 2, 3 over the sources, cap each at three epochs and redistribute the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if words_per_weight * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(mixed_df, rows) -> None:
    """Assert that each source's sampled word count is close to its target.

    ``mixed_df`` has columns (source, size, source_size, target, copies), and ``rows`` holds the
    input as (text, source) tuples.
    """
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in rows:
        sizes[source] += len(tokenize_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize_words(text)))
    targets = expected_targets(sizes)
    actual = collect_rows(
        mixed_df.select("source", "size", "source_size", "target", "copies")
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (name, len(tokenize_words(text))) for text, name in rows
    )
    for source, size, source_size, target, copies in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= copies <= 3
        sampled_sizes[source] += size * copies
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1
        for name in sizes
    )


def make_skewed_rows() -> list[tuple]:
    sources = ["hot"] * 12 + ["Zeta", "éta", "😀", "\uffff", "alpha", "alpha", None]
    return [
        (i, generate_text(i, 1 + i % 40), "en", sources[i % 19]) for i in range(6000)
    ]


def test_source_mix_query(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(mixed_df, read_rows(sample_dir, "documents", "text", "source"))
    assert mixed_df.filter("taken != size * copies").count() == 0


def test_skewed_small_null_and_blank_sources(spark):
    rows = [
        *make_skewed_rows(),
        *odd_rows(),
        (-1, " ", "en", "blank"),
        (-2, "tiny one", "en", "tiny"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(create_documents_df(spark, rows)),
        queries.STANDARD_MIXTURE,
    )
    assert_meets_targets(mixed_df, [(text, source) for _, text, _, source in rows])
    reordered_df = mix_sources(
        with_conflicting_columns(create_documents_df(spark, rows[::-1], 7)),
        queries.STANDARD_MIXTURE,
    )
    assert Counter(collect_rows(reordered_df)) == Counter(collect_rows(mixed_df))


def test_mixes_for_increasing_budgets_are_nested(spark):
    docs = create_documents_df(spark, make_skewed_rows())
    mixture = Mixture({"hot": 3, None: 1})
    budgets, mixes = [0, 0.1, 0.5, 9], []
    thresholds = find_thresholds(docs, mixture, budgets)
    for budget in budgets:
        mixed_df = apply_thresholds(docs, thresholds, mixture, budget)
        mixes.append(
            collect_rows(mixed_df.orderBy("doc_id").select("source", "copies"))
        )
    for doc_rows in zip(*mixes):
        copies = [count for _, count in doc_rows]
        assert copies == sorted(copies) and copies[0] == 0
        assert copies[-1] == (3 if doc_rows[0][0] in mixture.weights else 0)


def test_resampling_repeats_rows_unchanged(spark):
    rows = [
        (doc_id, "four words in each", "en", "a" if doc_id < 30 else "b")
        for doc_id in range(40)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    mixed_df = resample_documents(docs)
    assert mixed_df.columns == docs.columns and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs)
    )
    assert Counter(row[3] for row in collect_rows(mixed_df)) == {"a": 20, "b": 20}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_documents_df(spark, [])).count() == 0
