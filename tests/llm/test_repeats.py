"""Test suffix-array and substring deduplication against a brute-force reference."""

import math
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from webindex.llm import queries, records
from webindex.llm.substring_dedup import remove_repeated_words
from webindex.llm.suffix_dedup import (
    WindowConfig,
    select_anchors,
    multikey_ranks,
    remove_repeated_bytes,
)
from webindex.session import session_settings


def brute_force_remove_repeats(rows, tokenize, length: int, within_document: bool):
    """Yield (doc_id, token count, removed spans, remaining tokens) for each row."""
    docs = [(doc_id, tokenize(text)) for doc_id, text, *_ in rows]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - length + 1):
            position = (
                math.inf if doc_id is None else doc_id,
                start if within_document else 0,
            )
            yield start, tokens[start : start + length], position

    first_occurrence = {}
    for doc in docs:
        for _, window, position in iter_windows(*doc):
            first_occurrence[window] = min(
                position, first_occurrence.get(window, position)
            )
    for doc_id, tokens in docs:
        removed_mask = [False] * len(tokens)
        for start, window, position in iter_windows(doc_id, tokens):
            if first_occurrence[window] < position:
                removed_mask[start : start + length] = [True] * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), remaining


def expected_bytes(rows, length: int) -> Counter:
    results = brute_force_remove_repeats(
        rows, lambda text: (text or "").encode(), length, within_document=False
    )
    return Counter((*fields, bytes(remaining)) for *fields, remaining in results)


def expected_words(rows, length: int) -> Counter:
    results = brute_force_remove_repeats(
        rows, lambda text: tuple(tokenize_words(text)), length, within_document=True
    )
    return Counter((*fields, " ".join(remaining)) for *fields, remaining in results)


def collect_results(result_df) -> Counter:
    return Counter(
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), remaining)
        for doc_id, size, spans, remaining in collect_rows(result_df)
    )


def tangled_rows() -> list[tuple]:
    """Generate random texts from a two-word vocabulary to vary repeat length and alignment."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(60))) for _ in range(150)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def crowded_rows() -> list[tuple]:
    """Generate equal numbers of exact duplicates, near-duplicates and texts sharing a passage."""
    text = generate_text("text", 80)
    passage = generate_text("passage", 25)
    rows = [(doc_id, text) for doc_id in range(300)]
    rows += [(doc_id, mutate_words(text, doc_id, 2)) for doc_id in range(300, 600)]
    for doc_id in range(600, 900):
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 13)} {passage} {generate_text(-doc_id - 0.5, 7)}",
            )
        )
    return rows


def periodic_rows() -> list[tuple]:
    """Generate long runs of short repeating patterns, with and without gaps."""
    texts = [
        pattern * 300
        for pattern in ("x", "x", "ab ", "ab ", "a b c d e f g h i j k l m ")
    ]
    texts += [f"{text[:200]}{'?' * gap}{text}" for text in texts for gap in (1, 30, 70)]
    return list(enumerate(texts))


OPERATORS = {
    "bytes": (remove_repeated_bytes, expected_bytes),
    "words": (remove_repeated_words, expected_words),
}


@pytest.mark.parametrize(
    ("unit", "length", "make_rows"),
    [
        ("bytes", 50, odd_rows),
        ("bytes", 50, crowded_rows),
        ("bytes", 50, periodic_rows),
        ("bytes", 29, tangled_rows),
        ("bytes", 3, tangled_rows),
        ("bytes", 50, list),
        ("words", 20, odd_rows),
        ("words", 20, crowded_rows),
        ("words", 20, periodic_rows),
        ("words", 12, tangled_rows),
        ("words", 13, tangled_rows),
        ("words", 1, tangled_rows),
        ("words", 20, list),
    ],
)
def test_deduplication_matches_brute_force(spark, unit, length, make_rows):
    (deduplicate, compute_expected), rows = OPERATORS[unit], make_rows()
    assert collect_results(
        deduplicate(with_conflicting_columns(create_documents_df(spark, rows)), length)
    ) == compute_expected(rows, length)


@pytest.mark.parametrize("unit", OPERATORS)
def test_deduplication_handles_null_and_empty_text(spark, unit):
    (deduplicate, compute_expected), rows = OPERATORS[unit], [(1, None), (2, "")]
    assert collect_results(
        deduplicate(create_documents_df(spark, rows), 20)
    ) == compute_expected(rows, 20)


def test_multi_stage_shuffle_preserves_all_records(spark, monkeypatch):
    monkeypatch.setattr(records, "FAN_OUT", 2)
    rows = crowded_rows()
    small_task_conf = {
        "spark.sql.shuffle.partitions": "5",
        records.TASK_BYTES_SETTING: "300000",
    }
    with session_settings(spark, small_task_conf):
        assert collect_results(
            remove_repeated_words(create_documents_df(spark, rows))
        ) == expected_words(rows, 20)


def test_suffix_dedup_query(spark, sample_dir):
    expected = expected_bytes(read_rows(sample_dir, "documents", "doc_id", "text"), 50)
    assert set(collect_rows(queries.suffix_dedup(spark, sample_dir))) == {
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in expected
    }


def test_substring_dedup_query(spark, sample_dir):
    expected = expected_words(read_rows(sample_dir, "documents", "doc_id", "text"), 20)
    assert set(collect_rows(queries.substring_dedup(spark, sample_dir))) == {
        (
            doc_id,
            size,
            size - len(tokenize_words(remaining)),
            sha256(remaining.encode()).hexdigest(),
        )
        for doc_id, size, _, remaining in expected
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19), min_size=1
    )
)
def test_multikey_rank_equals_count_of_smaller_rows(rows):
    ranks = multikey_ranks(np.array(rows, np.uint8))
    assert ranks.tolist() == [sum(other < row for other in rows) for row in rows]


def test_anchors_are_sparse_and_cover_every_window():
    data = np.frombuffer(generate_text(0, 20_000).encode(), np.uint8)
    window_config = WindowConfig(50)
    anchor_positions = select_anchors(data, np.array([0, len(data)]), window_config)
    assert len(anchor_positions) < len(data) / 13
    assert np.diff(anchor_positions, prepend=-1).max() <= window_config.reach + 1


def test_record_serialization_round_trip():
    record_dtype = WindowConfig(50).layout
    original = np.frombuffer(
        random.Random(0).randbytes(100 * record_dtype.itemsize), record_dtype
    )
    blocks = map(records.pack, [original[:1], original[:0], original[1:]])
    assert records.unpack_records(blocks, record_dtype).tobytes() == original.tobytes()
