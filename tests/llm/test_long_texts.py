"""Tests on megabyte-scale synthetic texts whose expected results are known by construction."""

import tracemalloc
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.samples import create_documents_df
from webindex.llm import queries
from webindex.llm.markup import furniture_depth, text_lines

NUM_WORDS = 200_000
LONG_TEXT = "\n".join(f"left{i} right{i}" for i in range(NUM_WORDS // 2))
TEXTS = [
    LONG_TEXT,
    f"preface\n{LONG_TEXT}",
    "ab" * NUM_WORDS,
    "spam eggs\n" * (NUM_WORDS // 2),
    " \n" * NUM_WORDS,
]


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("long")
    create_documents_df(spark, list(enumerate(TEXTS))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def collect_by_doc_id(df, column: str) -> list:
    return [value for _, value in sorted(collect_rows(df.select("doc_id", column)))]


def test_quality_rules_process_full_text(spark, long_dir):
    quality_df = queries.quality_rules(spark, long_dir)
    assert collect_by_doc_id(quality_df, "n_repeat_words") == [0, 0, 0, NUM_WORDS, 0]


def test_line_dedup_removes_long_duplicate_at_offset(spark, long_dir):
    n_removed = collect_by_doc_id(
        queries.line_dedup(spark, long_dir), "n_removed_lines"
    )
    assert n_removed[::2] == [0, 0, 0] and min(n_removed[1::2]) > NUM_WORDS // 2 - 20


def test_substring_dedup_keeps_only_unique_prefix_of_duplicate(spark, long_dir):
    expected_texts = [" ".join(LONG_TEXT.split()), "preface", TEXTS[2], "spam eggs", ""]
    digests = collect_by_doc_id(queries.substring_dedup(spark, long_dir), "kept_sha256")
    assert digests == [sha256(text.encode()).hexdigest() for text in expected_texts]


def test_suffix_dedup_removes_every_duplicate_byte(spark, long_dir):
    n_removed = collect_by_doc_id(queries.suffix_dedup(spark, long_dir), "n_removed")
    assert n_removed == [0, len(LONG_TEXT), 0, 0, 0]


def test_near_dedup_groups_long_text_with_its_duplicate(spark, long_dir):
    groups_df = queries.near_duplicates(spark, long_dir)
    assert collect_by_doc_id(groups_df, "component_id") == [0, 0, 2, 3, 4]


def test_mixing_counts_all_words(spark, long_dir):
    sizes = collect_by_doc_id(queries.source_mix(spark, long_dir), "size")
    assert sizes == [NUM_WORDS, NUM_WORDS + 1, 1, NUM_WORDS, 0]


def test_pieces_cover_text_without_gaps(spark, long_dir):
    pieces_by_doc = queries.packed_sequences(spark, long_dir).groupBy("doc_id")
    totals = collect_rows(
        pieces_by_doc.agg(F.sum("length"), F.max(F.col("start") + F.col("length")))
    )
    assert len(totals) == len(TEXTS) and all(
        total == end >= NUM_WORDS for _, total, end in totals
    )


def test_unclosed_boilerplate_tags_use_memory_linear_in_depth():
    depth = 40_000
    tracemalloc.start()
    try:
        lines = text_lines("<div class=comment>reply" * depth)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert furniture_depth(lines[-1][1]) == depth and peak_bytes < 1000 * depth
