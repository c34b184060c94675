"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from webindex.errors import OptionError
from webindex.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    counts_to_offsets,
    slice_batches,
)
from webindex.llm.columns import text_or_empty
from webindex.llm.workspace import ship_code

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Limits on the per-worker token id cache: number of fragments and length of each fragment.
MAX_CACHED_FRAGMENTS = 1_000_000
MAX_CACHED_FRAGMENT_LENGTH = 48

SPACES, PUNCTUATION = b" \n", b"!#$%&*,.:;?"
# Non-ASCII whitespace, plus the zero-width characters that some regexes treat as whitespace.
UNICODE_WHITESPACE = (
    "\u0085\u00a0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def get_default_tokenizer_path(directory: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize documents into (doc_id, piece, start, length, ids) chunks.

    ``ids`` holds little-endian 32-bit integers. Each document is encoded as its tokens followed by
    ``end_id``. Documents longer than ``max_length`` are split into chunks of that length, of which
    only the first may be shorter. The vocabulary file is only needed on the driver.

    Null or empty text produces only ``end_id``. Each row is chunked independently, even if its id
    is null or duplicated. Other columns are ignored. Empty input produces no rows.
    """
    if max_length < 1:
        raise OptionError("a piece needs room for at least one token")
    ship_code(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, definition, max_length, end_id), TOKEN_CHUNK_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches them per distinct word.

    A byte-level tokenizer never merges across a boundary where whitespace follows non-whitespace or
    punctuation follows a letter, so texts are split into fragments at those boundaries. For any
    other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(token.rstrip or token.single_word for token in added_tokens)
            and all(
                set(token.content.encode()).isdisjoint(SPACES + PUNCTUATION)
                for token in added_tokens
            )
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        fragment_token_ids = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flatten_bytes(
            pa.array(fragment_token_ids, pa.large_binary()).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_FRAGMENTS:
            self._known.clear()
        results = list(map(self._known.get, fragments))
        for miss_indices in batched(
            [index for index, ids in enumerate(results) if ids is None], 256
        ):
            words = [fragments[index] for index in miss_indices]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            for index, word, (start, end) in zip(
                miss_indices, words, pairwise(offsets.tolist())
            ):
                results[index] = ids[start:end]
                if len(word) <= MAX_CACHED_FRAGMENT_LENGTH:
                    self._known[word] = results[index]
        return results


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte positions at which text can be split safely.

    These are spaces or newlines after a character that cannot be whitespace, and punctuation after
    an ASCII letter.
    """
    # Lookup table indexed by the last two bytes of a character.
    may_be_space = np.zeros((256, 256), bool)
    may_be_space[:, : ord(" ") + 1] = True
    for space in UNICODE_WHITESPACE:
        may_be_space[tuple(space.encode()[-2:])] = True
    is_space, is_punctuation, is_letter = (
        np.isin(np.arange(256), list(charset))
        for charset in (SPACES, PUNCTUATION, ascii_letters.encode())
    )
    positions = np.flatnonzero(data <= max(SPACES + PUNCTUATION))
    prev2, prev1, current = (
        data.take(positions - lag, mode="clip") for lag in (2, 1, 0)
    )
    return positions[
        is_space[current] & ~may_be_space[prev2, prev1]
        | is_punctuation[current] & is_letter[prev1]
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _tokenize_and_chunk(
    definition: Broadcast, max_length: int, end_id: int, batches: Batches
) -> Batches:
    encoder = _get_encoder(definition.value)
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_offsets = counts_to_offsets(-(-token_counts // max_length))
        row_indices = offsets_to_segment_ids(chunk_offsets)
        chunk_indices = np.arange(len(row_indices))
        ends = (
            token_counts[row_indices]
            - (chunk_offsets[row_indices + 1] - chunk_indices - 1) * max_length
        )
        lengths = np.minimum(ends, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": (chunk_indices - chunk_offsets[row_indices]).astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], end_id), counts_to_offsets(lengths)
                ),
            }
        )
