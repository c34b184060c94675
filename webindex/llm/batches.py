"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about two megabytes of text. No text is divided."""
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(starts // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """One batch per group, from batches that are sorted by integer keys."""
    parts, current = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*columns)):
            key = [column[start] for column in columns]
            if parts and key != current:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, end - start))
            current = key
    if parts:
        yield pa.concat_batches(parts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Zero followed by the cumulative sums: the bounds of consecutive parts of these sizes."""
    return np.cumulative_sum(np.asarray(counts), dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_leading_true(matrix: np.ndarray) -> np.ndarray:
    """How many entries at the start of each row are true."""
    return np.pad(matrix, ((0, 0), (0, 1))).argmin(axis=1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end, and the bounds of each."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of consecutive parts of a flat array, one value each."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive parts of a flat array, one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end, as places in a vocabulary."""

    vocabulary: pa.Array
    entries: np.ndarray
    bounds: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word, never zero, that is the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return np.maximum(hashes, 1)[self.entries]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    bounds = counts_to_offsets(is_word)[
        counts_to_offsets(pieces.value_lengths().to_numpy())
    ]
    encoded = flat.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], bounds
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on all others."""
    for shift in (32, 29):
        values = (values ^ (values >> shift)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """A polynomial hash of each row of well-mixed 64-bit values."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes *= HASH_MULTIPLIER
        hashes += column
    return mix64(hashes)


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` consecutive values as a row, without copying."""
    count = max(0, len(values) - width + 1)
    return np.ndarray((count, width), values.dtype, values, strides=values.strides * 2)
