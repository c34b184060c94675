"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.samples import read_rows, with_conflicting_columns
from webindex.llm import neighbours, queries
from webindex.llm.neighbours import (
    Search,
    measure_recall,
    nearest_neighbours,
    prune_candidate_pairs,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def test_query_meets_target_recall_with_exact_scores(spark, large_dir):
    vectors = dict(read_rows(large_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = sorted(collect_rows(queries.nearest_vectors(spark, large_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 3, (40, 24))[np.arange(4000) % 40] + rng.normal(
        0, 1, (4000, 24)
    )
    vectors_df = table(spark, list(enumerate(points.tolist())))
    assert 0.9 <= measure_recall(vectors_df, vectors_df.filter("vec_id % 37 = 0")) <= 1


def test_breaks_ties_between_duplicates_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARD", 50)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 8)
    points = np.random.default_rng(0).integers(1, 4, (600, 20)).astype(float)
    points[::3] = points[0]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    exhaustive_config = Search(target_recall=1, significance=math.inf)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), exhaustive_config
    )
    assert_rows(
        neighbours_df,
        brute_force_neighbours(dict(enumerate(points)), range(0, 600, 10)),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], -1: [1.0, 0.0], 2: [0.0, 2.0], 3: [2.0**100, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (2, [0.0, 2.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    assert_rows(
        nearest_neighbours(table(spark, rows), table(spark, rows)),
        brute_force_neighbours(valid, valid),
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).count() == 0


def test_prunes_distant_candidates_before_reading_later_blocks():
    near, far = [[0.1] * 16], [[0.2] * 16]
    candidates = [np.array(near + far), *[np.zeros((2, 16))] * 7]
    queries_at_origin = [np.zeros((1, 16))] * 8
    radius = np.array([1.0])
    assert prune_candidate_pairs(queries_at_origin, candidates, radius, 2.1)[
        1
    ].tolist() == [0]
    assert prune_candidate_pairs(queries_at_origin, candidates, radius, math.inf)[
        1
    ].tolist() == [0, 1]
