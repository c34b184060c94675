"""Test tokenization against the reference tokenizer, and packing invariants and bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.samples import (
    create_documents_df,
    odd_rows,
    read_rows,
    with_conflicting_columns,
)
from webindex.errors import OptionError
from webindex.llm import queries
from webindex.llm.genetic import Island
from webindex.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from webindex.llm.tokens import (
    CachingEncoder,
    get_default_tokenizer_path,
    tokenize_documents,
)

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000aéß1.😀",
    "'s",
    "'",
    "  ",
    "<|endoftext|>",
]


def expected_pieces(rows, max_length: int):
    """Yield (doc_id, piece, start, length, token ID bytes) using the reference tokenizer."""
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            start = max(0, end - max_length)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = (
        Path(get_default_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_packed_sequences_query(spark, sample_dir):
    pieces = list(
        expected_pieces(read_rows(sample_dir, "documents", "doc_id", "text"), 1024)
    )
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert sorted(row[:5] for row in collect_rows(packed_df)) == sorted(
        (*row[:4], crc32(row[4])) for row in pieces
    )
    assert (
        count_valid_sequences(packed_df, 1024)
        <= 1.01 * sum(row[3] for row in pieces) / 1024
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces_df = tokenize_documents(
        with_conflicting_columns(create_documents_df(spark, odd_rows())),
        get_default_tokenizer_path(),
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 64, EvolutionConfig(shard_size=8)
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df)["sequence_id", "ids"]))
    assert count_valid_sequences(packed_df, 64) == len(sequences)
    actual = Counter(
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    assert actual == Counter(expected_pieces(odd_rows(), 64))


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                create_documents_df(spark, []), get_default_tokenizer_path()
            )
        ).count()
        == 0
    )
    with pytest.raises(OptionError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (10,), (11,)], "length long"), 10
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, 60)
    medium = rng.integers(250, 260, 60)
    lengths = np.sort(np.concatenate([large, medium, 1000 - large - medium]))[::-1]
    island = Island(lengths, 1000, rng)
    population = island.found(4)
    best = island.evolve(population, 4, 600)[0]
    assert (
        math.ceil(lengths.sum() / 1000)
        <= island.cost(best)[0]
        < island.cost(population[0])[0]
    )
    assert np.bincount(best, lengths).max() <= 1000
