"""Tests for the adaptive quality rules and the trained quality classifier."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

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
from webindex.llm.boosting import BoostingConfig, fit_forest
from webindex.llm.classifier import (
    filter_by_score,
    is_held_out,
    score_documents,
    train_classifier,
)
from webindex.llm.quality_rules import (
    filter_by_rules,
    evaluate_quality_rules,
    compute_quality_signals,
    estimate_quartiles,
    build_quantile_sketches,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id, text, *_) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "<é\n", "\n"], k=length)) for length in range(150)
    ]
    rows = odd_rows() + list(enumerate(repetitive_texts, 100))
    evaluated_df = evaluate_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert Counter(collect_rows(evaluated_df.select(BASE_COLUMNS))) == Counter(
        expected_base_counts(*row) for row in rows
    )
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_ngram_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(-1).cast("long"))
    rows = [
        (1, generate_text("once", 60)),
        (2, " between ".join([generate_text("twice", 12)] * 2)),
    ]
    signals_df = compute_quality_signals(create_documents_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(collect_rows(signals_df)) == {1: 0, 2: 24}


def test_quality_rules_query(spark, sample_dir):
    evaluated_df = queries.quality_rules(spark, sample_dir)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert set(collect_rows(evaluated_df.select(BASE_COLUMNS))) == {
        expected_base_counts(*row) for row in rows
    }
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        queries.load(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_thresholds_adapt_per_group_with_fallback_for_small_groups(spark):
    def generate_markup_text(seed) -> str:
        return generate_text(seed, 120).replace(" ", "* ")

    rows = [(doc_id, generate_text(doc_id, 120), "en", "news") for doc_id in range(200)]
    rows += [
        (doc_id, generate_markup_text(doc_id), "en", "forum")
        for doc_id in range(200, 240)
    ]
    rows += [
        (-1, generate_markup_text("a"), "en", "news"),
        (-2, generate_markup_text("b"), "en", None),
    ]
    rows += [
        (-3, generate_markup_text("c"), None, "forum"),
        (240, generate_text("d", 120), None, None),
    ]
    rows += [
        (
            -4,
            " ".join(f"{word} " * 5 for word in tokenize_words(generate_text("e", 24))),
            "en",
            "news",
        )
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert set(collect_rows(filter_by_rules(docs_df))) == set(
        collect_rows(docs_df.filter("doc_id >= 0"))
    )


def test_merged_sketches_approximate_global_quartiles(spark, sample_dir):
    signals_df = compute_quality_signals(
        queries.load(spark, sample_dir, "documents")
    ).filter("n_words > 0")
    sketch_dfs = [
        build_quantile_sketches(signals_df.filter(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    estimated = (
        estimate_quartiles(sketch_dfs[0].union(sketch_dfs[1]), [])
        .filter("rule = 'word_length'")
        .first()
    )
    exact = np.quantile(
        collect_rows(signals_df.selectExpr("word_chars / n_words")), [0.25, 0.75]
    )
    assert [estimated.lower, estimated.upper] == pytest.approx(exact, rel=0.015)


def test_quality_rules_accept_empty_input(spark):
    assert evaluate_quality_rules(create_documents_df(spark, [])).count() == 0


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:3000], labels[:3000], BoostingConfig(feature_share=1))
    assert np.mean((forest.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_classifier_is_accurate_on_held_out_labels(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(queries.quality_scores(spark, large_dir))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert len(scored_rows) == len(read_rows(large_dir, "documents", "doc_id"))
    assert (
        confusion_matrix[1, 1] > 100 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 15 * confusion_matrix[0, 1]
    )


def test_training_is_independent_of_held_out_labels_and_row_order(spark, sample_dir):
    docs_df, labels_df = (
        queries.load(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out().cast("int"))
    )
    baseline_forest = train_classifier(docs_df, labels_df, max_rows=200)
    retrained_forest = train_classifier(
        docs_df.union(docs_df).repartition(5),
        flipped_labels_df.repartition(3),
        max_rows=200,
    )
    assert np.array_equal(baseline_forest.leaves, retrained_forest.leaves)


def test_edge_case_scores_depend_only_on_text(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, odd_rows()))
    labels = [(doc_id, int(5 < doc_id < 12)) for doc_id in range(15)] + [
        (None, 1),
        (4, None),
        (8, 0),
    ]
    forest = train_classifier(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_df = score_documents(docs_df, forest)
    assert scored_df.columns == docs_df.columns
    scores = [
        (text or "", score) for text, score in collect_rows(scored_df["text", "score"])
    ]
    assert len(scores) == len(odd_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))
    filtered_rows = collect_rows(filter_by_score(docs_df, forest, 0.5))
    assert set(filtered_rows) < set(collect_rows(docs_df)) and len(
        filtered_rows
    ) == sum(score >= 0.5 for _, score in scores)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, [(1, "text"), (2, None)])
    empty_df = create_documents_df(spark, [])
    forest = train_classifier(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_rows(score_documents(docs_df, forest).select("score")) == [
        (0.5,),
        (0.5,),
    ]
    assert score_documents(empty_df, forest).count() == 0
