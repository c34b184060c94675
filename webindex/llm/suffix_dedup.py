"""Exact substring deduplication across documents, using a distributed sparse suffix array.

1. Each window of the minimum length selects an *anchor* position based only on its content, so
   identical windows select the same one. Only suffixes that start at an anchor (about one in
   fifteen) are needed, and only if their prefix occurs more than once. Neither filter misses a
   duplicate.
2. The suffixes are range-partitioned into equally sized buckets using sampled splitters.
3. Each bucket is sorted with multikey quicksort. Duplicates are then detected from the common
   prefixes of adjacent suffixes and of their left contexts.
4. Suffixes that share a prefix with a splitter may have duplicates in other buckets. Their first
   occurrences in each bucket are compared across buckets, so one substring can span many buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm import spans
from webindex.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    flatten_bytes,
    count_leading_true,
    row_hashes,
    run_offsets,
    mix64,
    slice_batches,
    sliding_windows,
)
from webindex.llm.columns import KEY_COLUMNS, select_keyed_texts
from webindex.llm.probing import Fingerprints, find_matching_positions
from webindex.llm.records import RecordTable, write_records
from webindex.llm.workspace import (
    SaveFn,
    hint_shuffle_hash,
    ship_code,
    store,
    working_tables,
)

# This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Small enough that offsets within a chunk fit in 16 bits and its arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WindowConfig:
    """Dimensions of a ``length``-byte window, whose anchor is at most ``reach`` bytes in."""

    length: int

    @property
    def seed(self) -> int:
        """Length of the k-mers that are hashed to select the anchor."""
        return min(7, self.length - 1)

    @property
    def reach(self) -> int:
        return (self.length - self.seed + 1) // 2 - 1

    @property
    def lead(self) -> int:
        """Number of bytes, starting at the anchor, that are guaranteed to be inside the window."""
        return self.length - self.reach

    @property
    def layout(self) -> np.dtype:
        """Record dtype whose raw bytes sort by suffix. ``before`` is the reversed left context."""
        suffix = ("suffix", "u1", (self.length,))
        before = ("before", "u1", (self.reach,))
        # Big-endian fields make identical suffixes of a text sort by position.
        position_fields = [(name, f">{dtype}") for name, dtype in spans.POSITION_FIELDS]
        return np.dtype([suffix, *position_fields, before])


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings that also occur in an earlier document.

    Returns (doc_id, n_bytes, spans, kept) for every row, where ``spans`` holds the maximal byte
    ranges removed and ``kept`` the remaining bytes. A byte is removed if it is part of a substring
    of ``min_bytes`` bytes that also occurs in a document with a smaller id. Substrings are matched
    against the original input and never cross documents. ``kept`` is binary because a span boundary
    may split a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort
    last. Rows with the same id are not deduplicated against each other. Other columns are ignored.
    Long texts are searched in full, and empty input produces no rows.
    """
    if not 2 <= min_bytes <= CHUNK_SIZE:
        raise OptionError(f"min_bytes must be between 2 and {CHUNK_SIZE}")
    ship_code(docs.sparkSession)
    geometry = WindowConfig(min_bytes)
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as save:
        positions = save(
            find_matching_positions(
                texts, partial(_compute_anchor_fingerprints, geometry)
            )
        )
        texts_with_anchors = texts.join(hint_shuffle_hash(positions), KEY_COLUMNS)
        suffixes = write_records(
            texts_with_anchors,
            partial(_build_suffix_records, geometry),
            geometry.layout,
            save,
        )
        span_edges = store(_find_duplicate_spans(suffixes, geometry, save))
    texts_with_spans = select_keyed_texts(docs, F.col("doc_id").cast("long")).join(
        hint_shuffle_hash(span_edges), KEY_COLUMNS, "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_duplicate_spans,
        f"doc_id long, n_bytes long, spans {spans.SPANS_TYPE}, kept binary",
    )


def select_anchors(
    data: np.ndarray, offsets: np.ndarray, geometry: WindowConfig
) -> np.ndarray:
    """Return the anchor positions of all windows that fit within a text, using mod-minimizers.

    A window's anchor is the offset of its k-mer with the smallest hash, modulo ``reach + 1``
    (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    period = geometry.reach + 1
    is_valid_start = np.ones(len(data), bool)
    invalid_starts = (offsets[1:, None] - np.arange(1, geometry.length)).ravel()
    is_valid_start[invalid_starts[invalid_starts >= 0]] = False
    padded = np.pad(data, (0, geometry.length + 8))
    kmers = np.ndarray(len(data) + 2 * period, "<u8", padded, strides=(1,))
    # Shift the multiplier so that bytes beyond the k-mer do not affect the hash.
    multiplier = HASH_MULTIPLIER << np.uint64(64 - 8 * geometry.seed)
    chunk_positions = np.arange(CHUNK_SIZE + 2 * period, dtype=np.uint32)
    is_anchor = np.zeros(len(padded), bool)
    for start in range(0, len(data), CHUNK_SIZE):
        count = min(CHUNK_SIZE, len(data) - start)
        hashes = ~kmers[start : start + count + 2 * period - 1] * multiplier
        packed_keys = (hashes >> 48).astype(np.uint32) << 16 | chunk_positions[
            : len(hashes)
        ]
        minimizers = _sliding_minimum(packed_keys, 2 * period) & 0xFFFF
        minimizers -= (minimizers - chunk_positions[:count] >= period) * np.uint32(
            period
        )
        is_anchor[start:][minimizers[is_valid_start[start : start + count]]] = True
    return np.flatnonzero(is_anchor)


def multikey_ranks(strings: np.ndarray, ranks: np.ndarray | None = None) -> np.ndarray:
    """Rank each row of bytes by the number of smaller rows, using multikey quicksort.

    Each partition is split three ways around the current eight bytes of a random pivot, and only
    rows equal to the pivot advance to the next eight (Bentley and Sedgewick, 1997). All partitions
    are split in one vectorized step. If ``ranks`` from a previous sort key are given, only their
    ties are broken.
    """
    keys = _to_uint64_keys(strings)
    count = len(strings)
    ranks = np.zeros(count, np.int64) if ranks is None else ranks.copy()
    rows = np.arange(count)
    depth = np.zeros(count, np.int64)
    priorities = np.random.default_rng(0).permutation(count)
    row_by_priority = np.argsort(priorities)
    while len(rows):
        partition = ranks[rows]
        max_priority = np.zeros(count, np.int64)
        np.maximum.at(max_priority, partition, priorities[rows])
        key = keys[rows, depth]
        pivot = keys[row_by_priority[max_priority[partition]], depth]
        side = (key >= pivot).astype(np.int64) + (key > pivot)
        sizes = np.bincount(3 * partition + side, minlength=3 * count)
        ranks[rows] = (
            partition
            + (side > 0) * sizes[3 * partition]
            + (side > 1) * sizes[3 * partition + 1]
        )
        depth += side == 1
        is_tied = (sizes[3 * partition + side] > 1) & (depth < keys.shape[1])
        rows, depth = rows[is_tied], depth[is_tied]
    return ranks


def _compute_anchor_fingerprints(
    geometry: WindowConfig, texts: pa.Array
) -> Fingerprints:
    data, offsets = flatten_bytes(texts)
    anchors = select_anchors(data, offsets, geometry)
    hashes = row_hashes(
        mix64(_to_uint64_keys(sliding_windows(data, geometry.lead)[anchors]))
    )
    return Fingerprints(offsets, anchors, hashes, np.ones(len(anchors), bool))


def _build_suffix_records(
    geometry: WindowConfig, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    reach, (data, offsets) = geometry.reach, flatten_bytes(batch["text"])
    for records, context in spans.extract_context_windows(
        batch, data, offsets, geometry.layout, reach, PADDING, reach + geometry.length
    ):
        records["suffix"], records["before"] = (
            context[:, reach:],
            context[:, :reach][:, ::-1],
        )
        yield records


def _find_duplicate_spans(
    suffixes: RecordTable, geometry: WindowConfig, save: SaveFn
) -> DataFrame:
    bytes_dtype = f"S{suffixes.layout.itemsize}"
    sample = np.sort(suffixes.sample().view(bytes_dtype))
    quantiles = [
        part[-1] for part in np.array_split(sample, suffixes.slots)[:-1] if len(part)
    ]
    splitters = suffixes.blocks.sparkSession.sparkContext.broadcast(
        np.array(quantiles, bytes_dtype)
    )

    def assign_buckets(records: np.ndarray) -> np.ndarray:
        return np.searchsorted(splitters.value, records.view(bytes_dtype))

    def process_bucket(
        bucket: int, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        boundaries = splitters.value[max(0, bucket - 1) : bucket + 1].view(
            records.dtype
        )
        return _find_bucket_duplicates(records, boundaries, geometry)

    return spans.find_duplicate_ranges(
        suffixes, assign_buckets, process_bucket, geometry.length, ["doc"], save
    )


def _find_bucket_duplicates(
    records: np.ndarray, boundaries: np.ndarray, geometry: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's duplicate ranges and its candidate windows for cross-bucket matching."""
    ranks = multikey_ranks(np.hstack([records["suffix"], records["before"]]))
    _, unique_indices, suffix_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    suffix = records["suffix"][unique_indices]
    before = records["before"][unique_indices]
    doc_ids = records["doc"].astype(np.int64)
    min_doc_ids = _min_by_group(suffix_ids, doc_ids)
    suffix_lengths = count_leading_true(suffix != PADDING)
    context_lengths = count_leading_true(before != PADDING)
    on_boundary = np.zeros(len(unique_indices), bool)
    for splitter in boundaries["suffix"]:
        on_boundary |= count_leading_true(suffix == splitter) >= geometry.lead
    boundary_rows, chain_extents = _collapse_overlapping_suffixes(
        records, suffix_ids, on_boundary[suffix_ids], geometry.length
    )

    is_duplicate = np.zeros((geometry.reach + 1, len(records)), bool)
    candidates = []
    for left_len, substring_ids in enumerate(
        _assign_substring_ids(suffix, before, geometry)
    ):
        right_len = geometry.length - left_len
        in_bounds = ((context_lengths >= left_len) & (suffix_lengths >= right_len))[
            suffix_ids
        ]
        is_duplicate[left_len] = in_bounds & (
            _min_by_group(substring_ids, min_doc_ids)[substring_ids][suffix_ids]
            < doc_ids
        )
        is_first = in_bounds[boundary_rows] & ~is_duplicate[left_len, boundary_rows]
        first_occurrences = records[boundary_rows[is_first]]
        parts = [
            first_occurrences["before"][:, :left_len][:, ::-1],
            first_occurrences["suffix"][:, :right_len],
        ]
        candidates.append(
            spans.build_candidate_windows(
                first_occurrences, left_len, np.hstack(parts), chain_extents[is_first]
            )
        )
    return spans.build_duplicate_ranges(
        records, is_duplicate.T, geometry.length
    ), np.concatenate(candidates)


def _collapse_overlapping_suffixes(
    records: np.ndarray, suffix_ids: np.ndarray, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row and extent of each chain of identical, overlapping suffixes in a text.

    In a long run of one character, every position is an anchor and they all form a single chain.
    """
    rows = np.flatnonzero(mask)
    columns = np.array(
        [records[name][rows] for name in ("position", *KEY_COLUMNS)]
        + [suffix_ids[rows]]
    )
    order = np.lexsort(columns)
    position, *group_keys = columns[:, order]
    offsets = run_offsets(np.cumsum(np.diff(position, prepend=0) > length), *group_keys)
    return rows[order[offsets[:-1]]], position[offsets[1:] - 1] - position[offsets[:-1]]


def _assign_substring_ids(
    suffix: np.ndarray, before: np.ndarray, geometry: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield ids for the windows that start 0, 1, ... bytes before the sorted suffixes.

    Within each yielded array, identical windows have the same id.
    """
    suffix_lcp = _common_prefix_lengths(suffix)
    is_new_prefix = suffix_lcp < geometry.lead
    prefix_ranks = np.maximum.accumulate(np.arange(len(suffix)) * is_new_prefix)
    context_order = np.argsort(multikey_ranks(before, prefix_ranks))
    context_lcp = _common_prefix_lengths(before[context_order])
    left_ids = np.empty(len(suffix), np.int64)
    for left_len in range(geometry.reach + 1):
        right_ids = np.cumsum(suffix_lcp < geometry.length - left_len)
        left_ids[context_order] = np.cumsum(context_lcp < left_len)
        yield np.unique(right_ids * (len(suffix) + 1) + left_ids, return_inverse=True)[
            1
        ]


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    return np.concatenate([[0], count_leading_true(strings[1:] == strings[:-1])])


def _to_uint64_keys(strings: np.ndarray) -> np.ndarray:
    return (
        np.pad(strings, ((0, 0), (0, 8 - strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_duplicate_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        removed_spans = list(
            map(spans.maximal_spans, batch["edges"].to_numpy(zero_copy_only=False))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(removed_spans, spans.ARROW_SPANS_TYPE),
                "kept": [
                    b"".join(spans.slices_outside_spans(*pair))
                    for pair in zip(texts, removed_spans)
                ],
            }
        )
