"""Tests for content-defined line chunking and chunk deduplication."""

from collections import Counter, defaultdict
from itertools import product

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
from webindex.llm.line_dedup import (
    ChunkingConfig,
    drop_repeated_chunks,
    line_chunks,
    remove_repeated_chunks,
)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(hash_lines=3, min_lines=4)]
)
def test_chunks_cover_text_without_gaps_or_overlap(spark, chunking):
    text = generate_text(0, 6000)
    chunks = (
        line_chunks(create_documents_df(spark, [(1, text)]), chunking)
        .orderBy("first_line")
        .collect()
    )
    assert "\n".join(row.chunk for row in chunks) == text
    assert min(row.n_lines for row in chunks) >= chunking.min_lines
    assert 500 / len(chunks) == pytest.approx(2 * chunking.min_lines - 1, rel=0.2)


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = generate_text("passage", 480)
    unique_parts = {
        offset: (generate_text(offset, 12 * offset), generate_text(f"end {offset}", 24))
        for offset in range(1, 30)
    }
    rows = [
        (offset, f"{head}\n{passage}\n{tail}")
        for offset, (head, tail) in unique_parts.items()
    ]
    for row in remove_repeated_chunks(create_documents_df(spark, rows)).collect():
        head, tail = unique_parts[row.doc_id]
        assert row.text.startswith(head) and row.text.endswith(tail)
        assert (
            row.n_removed_lines == 0 if row.doc_id == 1 else row.n_removed_lines >= 30
        )


@pytest.mark.parametrize(
    "gap", ["\n\n", "\r\n\r\n", "\n \n\t\n\n"], ids=["one", "crlf", "three"]
)
def test_detects_duplicate_passage_with_blank_lines(spark, gap):
    paragraphs = generate_text("passage", 480).split("\n")
    passage = gap.join(paragraphs)
    rows = [
        (1, passage),
        (2, passage),
        (3, gap.join(["", "My own words", passage, "The end"])),
    ]
    texts = dict(
        collect_rows(
            remove_repeated_chunks(create_documents_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
    )
    assert (texts[1], texts[2]) == (passage, "")
    assert texts[3].startswith(f"{gap}My own words") and texts[3].endswith("The end")
    assert sum(paragraph in texts[3] for paragraph in paragraphs) <= 10


@pytest.mark.parametrize("gap", ["\n", "\n\n"], ids=["single", "double"])
def test_fully_removes_short_duplicate_passages_at_any_offset(spark, gap):
    rows, expected = [], {}
    for length, offset, n_trailing in product(range(2, 6), range(8), range(3)):
        doc_id = len(rows)
        passage = generate_text(f"passage {length}", 12 * length).split("\n")
        unique_lines = generate_text(doc_id, 12 * (offset + n_trailing)).splitlines()
        rows.append(
            (doc_id, gap.join(unique_lines[:offset] + passage + unique_lines[offset:]))
        )
        # A blank line belongs to the preceding line, even if that leaves it at the end of the text.
        expected[doc_id] = gap.join(unique_lines or passage) + (
            gap[1:] if offset and not n_trailing else ""
        )
    deduped_df = remove_repeated_chunks(create_documents_df(spark, rows))
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == expected


def test_removes_every_excerpt_of_duplicated_text(spark):
    lines = generate_text("source", 144).split("\n")
    rows = [(doc_id, "\n".join(lines)) for doc_id in (-2, -1)]
    rows += [
        (start, "\n".join([f"own {start}", *lines[start : start + 2]]))
        for start in range(11)
    ]
    texts = dict(
        collect_rows(
            remove_repeated_chunks(create_documents_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
    )
    assert texts == {-2: rows[0][1], -1: ""} | {
        start: f"own {start}" for start in range(11)
    }


def find_repeated_pair_lines(rows) -> dict[int, set[int]]:
    """Find by brute force each document's lines covered by a duplicate pair of non-blank lines."""
    first_occurrence_ends = {}
    removed_lines = defaultdict(set)
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [i for i, line in enumerate(lines) if tokenize_words(line)] + [
            len(lines)
        ]
        for first, last, end in zip(non_blank, non_blank[1:], non_blank[2:]):
            pair = tuple(lines[first : last + 1])
            if first_occurrence_ends.setdefault(pair, (doc_id, last)) < (doc_id, first):
                removed_lines[doc_id].update(range(first, end))
    return removed_lines


def test_line_dedup_query_removes_only_later_occurrences(spark, sample_dir):
    chunks_df = line_chunks(queries.load(spark, sample_dir, "documents"))
    seen = set()
    removed_lines = find_repeated_pair_lines(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    for row in chunks_df.orderBy("doc", "first_line").collect():
        if row.chunk in seen:
            removed_lines[row.doc].update(
                range(row.first_line, row.first_line + row.n_lines)
            )
        seen.add(row.chunk)
    expected = set()
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        lines = text.split("\n")
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines[doc_id]
        )
        expected.add((doc_id, len(lines), len(removed_lines[doc_id]), deduped_text))
    assert (
        any(removed_lines.values())
        and set(collect_rows(queries.line_dedup(spark, sample_dir))) == expected
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: F.lit(0) if str(cols[0]) == "chunk" else original_xxhash64(*cols),
    )
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")])
    )
    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == {
        1: "a\nb",
        2: "c\nd",
        3: "",
    }


def test_edge_case_rows(spark):
    single_line_rows = [
        (20, "one line"),
        (21, "one line"),
        (22, "one line\n\n"),
        (23, "one line\n\n"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, odd_rows() + single_line_rows)
    )
    deduped_df = drop_repeated_chunks(docs)
    assert deduped_df.columns == docs.columns
    before = Counter(collect_rows(docs))
    after = Counter(collect_rows(deduped_df))
    assert Counter(row[0] for row in (before - after).elements()) == Counter(
        [7, 7, 11, None]
    )
    ((doc_id, text, _, _, n_chars, *_),) = after - before
    assert n_chars == len(text)
    assert (
        doc_id == 11
        and text.startswith(generate_text("opening", 30))
        and text.count("\n") < 12
    )


def test_null_text_empty_text_and_empty_input(spark):
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, [(1, None), (2, "")])
    )
    assert set(collect_rows(deduped_df["text", "n_lines", "n_removed_lines"])) == {
        (None, 0, 0),
        ("", 1, 0),
    }
    assert remove_repeated_chunks(create_documents_df(spark, [])).count() == 0


def test_identical_lines_are_chunked_consistently_at_any_offset(spark):
    repeated_lines = "\nsubscribe now" * 41
    passage = (
        f"{generate_text('before', 240)}{repeated_lines}\n{generate_text('after', 240)}"
    )
    rows = [
        (offset, f"{generate_text(offset, 12 * offset)}\n{passage}")
        for offset in range(1, 5)
    ]
    texts = dict(
        collect_rows(
            remove_repeated_chunks(create_documents_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
    )
    assert 2 <= texts.pop(1).count("subscribe now") < 10
    assert not any("subscribe now" in text for text in texts.values())
