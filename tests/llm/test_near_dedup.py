"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm.samples import (
    create_documents_df,
    mutate_words,
    odd_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize_words,
)
from webindex.llm import near_dedup, queries
from webindex.llm.batches import to_matrix
from webindex.llm.components import find_connected_components
from webindex.llm.minhash import Similarity, estimated_similarity, compute_signatures
from webindex.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from webindex.llm.workspace import store


def shingles(text: str | None, width: int) -> set:
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(rows, similarity: Similarity) -> Counter:
    """Return the expected (doc_id, n_shingles, component_id) for every row."""
    shingle_sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection
        if intersection and 100 * intersection >= similarity.percent * union:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for row, label in zip(rows, labels):
        ids_by_label[label] += [] if row[0] is None else [row[0]]
    return Counter(
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def make_borderline_rows() -> list[tuple]:
    """Build a cluster where only some pairs match, a long chain, and pairs near the threshold."""
    base_text = generate_text("family", 200)
    texts = [mutate_words(base_text, i, 2 + i % 4) for i in range(120)]
    texts.append(generate_text("chain", 200))
    for i in range(40):
        texts.append(mutate_words(texts[-1], i, 4))
    for prefix_length in (86, 87, 88):
        words = [f"w{prefix_length}x{i}" for i in range(102)]
        texts += [" ".join(words), " ".join(words[:prefix_length]).upper()]
    texts += ["Émile est là", "émile est là", "two words", "Two\tWORDS"]
    return list(zip(random.Random(0).sample(range(100, 1000), len(texts)), texts))


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODES_PER_BLOCK", 16)
    rows = make_borderline_rows() + odd_rows()
    similarity = Similarity(3, 85)
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    actual = Counter(
        collect_rows(groups_df.select("doc_id", "n_shingles", "component_id"))
    )
    assert actual == brute_force_groups(rows, similarity)


def test_near_duplicates_query(spark, sample_dir):
    expected = brute_force_groups(
        read_rows(sample_dir, "documents", "doc_id", "text"), Similarity(3, 85)
    )
    actual = collect_rows(queries.near_duplicates(spark, sample_dir))
    assert Counter(actual) == Counter((*row, row[0] == row[2]) for row in expected)


def test_keeps_one_unchanged_row_per_group(spark):
    docs = with_conflicting_columns(create_documents_df(spark, odd_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs)
    )
    expected = [1, 2, 3, 4, 5, -6, 8, 8, 9, 10, 12, 13, 14, None, None]
    assert Counter(row[0] for row in collect_rows(deduped_df)) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(500, 600))]
    roots = dict(
        collect_rows(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long"), store
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.mark.parametrize("changes", [0, 3, 12, 25])
def test_odd_sketches_estimate_high_jaccard_similarity(changes):
    errors = []
    for seed in range(30):
        pair = [
            generate_text(seed, 1000),
            mutate_words(generate_text(seed, 1000), seed, changes),
        ]
        left, right = (shingles(text, 3) for text in pair)
        signatures = compute_signatures(pa.array(pair), Similarity(3, 85))
        sketches = to_matrix(signatures["sketch"]).view(np.uint64)
        estimate = estimated_similarity(
            int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        )
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.035
