"""Deduplicate repeated word sequences, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block.

1. Blocks are indexed by hash and probed with the rolling hash at every word position.
2. Both sides of a hit are shuffled with their surrounding words, partitioned by block hash.
3. For each alignment of a window around the block, a probe is paired with the earliest block that
   has the same window, and the match is extended word by word in both directions. The work is
   therefore linear in the number of hits, regardless of the number of copies. Extensions of
   consecutive hits overlap and merge into maximal repeats.

To avoid skew, hits on hot (very frequent) blocks are salted across all partitions, and the first
occurrences in each partition are compared in a second pass. Words are compared by 64-bit codes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm import spans
from webindex.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    count_leading_true,
    offsets_to_segment_ids,
    row_hashes,
    run_offsets,
    mix64,
    slice_batches,
    split_words,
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

CORPUS_ORDER = [*KEY_COLUMNS, "position"]
# Sentinel that is never used as a word code.
PADDING = 0
# A block is salted if its hits would exceed this fraction of a partition.
HOT_BLOCK_FRACTION = 1 / 8


@dataclass(frozen=True)
class WindowConfig:
    """Window and block sizes in words. A window's first full block starts at most ``reach`` words in."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        return self.block - 1

    @property
    def layout(self) -> np.dtype:
        return np.dtype(
            [*spans.POSITION_FIELDS, ("words", "u8", (self.reach + self.window,))]
        )

    def block_hashes(self, hits: np.ndarray) -> np.ndarray:
        return row_hashes(hits["words"][:, self.reach : self.reach + self.block])


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate word sequences and return (doc_id, n_words, spans, text) for every row.

    ``spans`` holds the maximal word ranges removed, and ``text`` the remaining words joined by
    single spaces. A word is removed if it is part of ``window`` consecutive words that also occur
    earlier, either in a document with a smaller id or in the same document. Windows are matched
    against the original input.

    Null text has no words, and nothing is removed from a text shorter than the window. Null ids sort
    last. Rows with the same id and text are treated as one document and get the same result; other
    rows that share an id are ordered by a hash of their text. Other columns are ignored. Long texts
    are not truncated, and empty input produces empty output.
    """
    if window < 1:
        raise OptionError("a window needs at least one word")
    ship_code(docs.sparkSession)
    geometry = WindowConfig(window)
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as save:
        positions = save(
            find_matching_positions(texts, partial(_compute_fingerprints, geometry))
        )
        matched_texts = texts.join(hint_shuffle_hash(positions), KEY_COLUMNS)
        hits = write_records(
            matched_texts, partial(_build_hit_records, geometry), geometry.layout, save
        )
        edges = store(_find_duplicate_spans(hits, geometry, save))
    texts_with_edges = select_keyed_texts(docs, F.col("doc_id").cast("long")).join(
        hint_shuffle_hash(edges), KEY_COLUMNS, "left"
    )
    return texts_with_edges.mapInArrow(
        _remove_duplicate_spans,
        f"doc_id long, n_words long, spans {spans.SPANS_TYPE}, text string",
    )


def _compute_fingerprints(geometry: WindowConfig, texts: pa.Array) -> Fingerprints:
    """Hash the block at every word position, indexing those at multiples of the block size."""
    words = split_words(texts)
    hashes = row_hashes(sliding_windows(words.codes(), geometry.block))
    positions = np.arange(len(hashes))
    row_indices = offsets_to_segment_ids(words.bounds)[: len(hashes)]
    in_bounds = positions + geometry.block <= words.bounds[1:][row_indices]
    is_block = (positions - words.bounds[row_indices]) % geometry.block == 0
    return Fingerprints(
        words.bounds, positions[in_bounds], hashes[in_bounds], is_block[in_bounds]
    )


def _build_hit_records(
    geometry: WindowConfig, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    words = split_words(batch["text"])
    max_lookback = geometry.reach
    for records, context in spans.extract_context_windows(
        batch,
        words.codes(),
        words.bounds,
        geometry.layout,
        max_lookback,
        PADDING,
        max_lookback + geometry.window,
    ):
        records["words"] = context
        yield records


def _find_duplicate_spans(
    hits: RecordTable, geometry: WindowConfig, save: SaveFn
) -> DataFrame:
    num_partitions, sample = hits.slots, hits.sample()
    sampled_hashes, counts = np.unique(
        geometry.block_hashes(sample), return_counts=True
    )
    # This threshold allows at most eight hot blocks per partition.
    hot_blocks = sampled_hashes[
        counts > max(1, HOT_BLOCK_FRACTION * len(sample) / num_partitions)
    ]
    hot_blocks_broadcast = hits.blocks.sparkSession.sparkContext.broadcast(hot_blocks)

    def assign_partitions(records: np.ndarray) -> np.ndarray:
        block_hashes = geometry.block_hashes(records)
        salt = mix64(
            (records["doc"] ^ records["variant"] ^ records["position"]).view(np.uint64)
        )
        return (
            np.where(
                np.isin(block_hashes, hot_blocks_broadcast.value), salt, block_hashes
            )
            % num_partitions
        )

    def compare_hits(_: int, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _extend_matches(
            _deduplicate_and_sort_hits(records), hot_blocks_broadcast.value, geometry
        )

    return spans.find_duplicate_ranges(
        hits, assign_partitions, compare_hits, 8 * geometry.window, CORPUS_ORDER, save
    )


def _deduplicate_and_sort_hits(hits: np.ndarray) -> np.ndarray:
    """Return one hit per document position, sorted in corpus order."""
    sort_keys = [hits[name] for name in reversed(CORPUS_ORDER)]
    order = np.lexsort(sort_keys)
    return hits.take(order[run_offsets(*[column[order] for column in sort_keys])[:-1]])


def _extend_matches(
    hits: np.ndarray, hot_blocks: np.ndarray, geometry: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's duplicate ranges and, as candidates, its first-seen hot-block windows."""
    words = hits["words"]
    max_lookback = geometry.reach
    window = geometry.window
    is_block = hits["position"] % geometry.block == 0
    is_salted = np.isin(geometry.block_hashes(hits), hot_blocks)
    lookbacks = np.arange(max_lookback + 1)
    is_duplicate = np.zeros((len(hits), max_lookback + 1), bool)
    candidates = []
    for start, hashes in enumerate(_rolling_hashes(words, window)):
        lookback = max_lookback - start
        in_bounds = (words[:, start] != PADDING) & (
            words[:, start + window - 1] != PADDING
        )
        probes, blocks = _match_probes_to_blocks(
            hashes, in_bounds & ~is_duplicate[:, lookback], in_bounds & is_block
        )
        probe_words = words[probes]
        is_equal = (probe_words == words[blocks]) & (probe_words != PADDING)
        left = count_leading_true(is_equal[:, :max_lookback][:, ::-1])
        right = count_leading_true(is_equal[:, max_lookback:])
        is_duplicate[probes] |= (lookbacks <= left[:, None]) & (
            window - lookbacks <= right[:, None]
        )
        first_occurrences = hits[is_salted & in_bounds & ~is_duplicate[:, lookback]]
        contents = first_occurrences["words"][:, start : start + window]
        candidates.append(
            spans.build_candidate_windows(first_occurrences, lookback, contents)
        )
    return spans.build_duplicate_ranges(hits, is_duplicate, window), np.concatenate(
        candidates
    )


def _match_probes_to_blocks(
    hashes: np.ndarray, is_probe: np.ndarray, is_indexed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each probe with the earliest preceding block with the same hash, dropping unmatched probes."""
    probes = np.flatnonzero(is_probe)
    blocks = np.flatnonzero(is_indexed)
    if not len(blocks):
        return blocks, blocks
    unique_hashes, first_indices = np.unique(hashes[blocks], return_index=True)
    candidate_blocks = blocks[
        first_indices.take(np.searchsorted(unique_hashes, hashes[probes]), mode="clip")
    ]
    is_match = (candidate_blocks < probes) & (
        hashes[candidate_blocks] == hashes[probes]
    )
    return probes[is_match], candidate_blocks[is_match]


def _rolling_hashes(words: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield every row's rolling hash of ``width`` words, one start offset at a time."""
    outgoing_multiplier = np.uint64(pow(int(HASH_MULTIPLIER), width, 1 << 64))
    hashes = np.zeros(len(words), np.uint64)
    for end, column in enumerate(words.T, 1):
        hashes = hashes * HASH_MULTIPLIER + column
        if end > width:
            hashes -= words[:, end - width - 1] * outgoing_multiplier
        if end >= width:
            yield hashes


def _remove_duplicate_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        removed_spans = list(
            map(spans.maximal_spans, batch["edges"].to_numpy(zero_copy_only=False))
        )
        word_counts, deduplicated_texts = [], []
        for text, ranges in zip(texts, removed_spans):
            words = text.split()
            word_counts.append(len(words))
            deduplicated_texts.append(
                b" ".join(
                    chain.from_iterable(spans.slices_outside_spans(words, ranges))
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "spans": pa.array(removed_spans, spans.ARROW_SPANS_TYPE),
                "text": pa.array(deduplicated_texts, pa.string()),
            }
        )
