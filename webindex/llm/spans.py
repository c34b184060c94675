"""Find, group and merge the duplicate ranges to remove from each text.

Each task emits the ranges it has confirmed as duplicates. Candidate ranges whose duplicates may be
in other partitions are emitted with their content and resolved in a second, much smaller shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from webindex.llm.batches import (
    Batches,
    to_list_array,
    run_offsets,
    mix64,
    sliding_windows,
)
from webindex.llm.columns import KEY_COLUMNS, KEY_SCHEMA
from webindex.llm.records import PARCELS, RECORDS_PER_BLOCK, ShuffleChannel, RecordTable
from webindex.llm.workspace import SaveFn

POSITION_FIELDS = [("doc", "i8"), ("variant", "i8"), ("position", "i4")]
RANGE_DTYPE = np.dtype([*POSITION_FIELDS, ("length", "i4")])

SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def extract_context_windows(
    batch: pa.RecordBatch,
    symbols: np.ndarray,
    bounds: np.ndarray,
    dtype: np.dtype,
    lookback: int,
    padding: int,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of records with :data:`POSITION_FIELDS` set for each of the batch's ``positions``.

    Each record is paired with a context window of ``width`` symbols that starts ``lookback`` symbols
    before its position. Anything outside the text is filled with ``padding``.
    """
    padded = np.insert(symbols, np.repeat(bounds, width), padding)
    row_indices = batch["positions"].value_parent_indices().to_numpy()
    positions = batch["positions"].flatten().to_numpy()
    for start in range(0, len(positions), RECORDS_PER_BLOCK):
        block_rows, block_positions = (
            values[start : start + RECORDS_PER_BLOCK]
            for values in (row_indices, positions)
        )
        records = np.empty(len(block_rows), dtype)
        for name in KEY_COLUMNS:
            records[name] = batch[name].to_numpy()[block_rows]
        records["position"] = block_positions
        yield records, sliding_windows(padded, width)[
            bounds[block_rows] + (block_rows + 1) * width + block_positions - lookback
        ]


def build_duplicate_ranges(
    records: np.ndarray, is_duplicate: np.ndarray, length: int
) -> np.ndarray:
    """Build the ranges to remove from a mask of duplicate windows.

    ``is_duplicate[i, n]`` flags the window that starts n symbols before record i. A record's windows
    overlap, so they merge into a single range.
    """
    has_duplicate = is_duplicate.any(axis=1)
    min_lookback = is_duplicate[has_duplicate].argmax(axis=1)
    max_lookback = (
        is_duplicate.shape[1] - 1 - is_duplicate[has_duplicate, ::-1].argmax(axis=1)
    )
    return _build_ranges(
        records.compress(has_duplicate),
        max_lookback,
        max_lookback - min_lookback + length,
        RANGE_DTYPE,
    )


def build_candidate_windows(
    records: np.ndarray,
    lookback: int,
    contents: np.ndarray,
    extra_length: np.ndarray | int = 0,
) -> np.ndarray:
    """Build candidate windows that start ``lookback`` symbols before each record.

    ``contents`` has one row per window. A window may also represent overlapping copies of itself
    that extend its range by ``extra_length``.
    """
    dtype = _range_dtype_with_content(contents.shape[1] * contents.itemsize)
    ranges = _build_ranges(records, lookback, contents.shape[1] + extra_length, dtype)
    ranges["content"] = contents.ravel().view(dtype["content"])
    return ranges


def find_duplicate_ranges(
    table: RecordTable,
    partitioner: Callable[[np.ndarray], np.ndarray],
    compare: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]],
    content_bytes: int,
    order_by: list[str],
    save: SaveFn,
) -> DataFrame:
    """Return (doc, variant, edges), where ``edges`` alternates the start and end of each range.

    Records are shuffled with ``partitioner``. For each partition, ``compare`` returns confirmed
    duplicates (:func:`build_duplicate_ranges`) and candidates (:func:`build_candidate_windows`).
    A candidate is a duplicate if an identical one precedes it in ``order_by`` order.
    """
    document_channel = ShuffleChannel(RANGE_DTYPE, table.slots)
    content_channel = ShuffleChannel(
        _range_dtype_with_content(content_bytes), table.slots
    )

    def partition_by_document(ranges: np.ndarray) -> pa.RecordBatch:
        doc_hashes = mix64((ranges["doc"] ^ ranges["variant"]).view(np.uint64))
        return document_channel.send(ranges, doc_hashes % document_channel.slots)

    def find_local_duplicates(partition_id: int, records: np.ndarray) -> Batches:
        confirmed, candidates = compare(partition_id, records)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, candidates["content"].tolist()), np.uint64
        )
        candidate_batch = content_channel.send(
            candidates, hashes % content_channel.slots
        )
        for batch, is_confirmed in (partition_by_document(confirmed), True), (
            candidate_batch,
            False,
        ):
            yield batch.append_column("is_sure", np.full(len(batch), is_confirmed))

    def resolve_candidates(_: int, candidates: np.ndarray, __: list) -> Batches:
        candidates = candidates.take(
            np.lexsort([candidates[name] for name in reversed(["content", *order_by])])
        )
        bounds = run_offsets(candidates["content"])
        is_duplicate = candidates[order_by] != np.repeat(
            candidates[order_by][bounds[:-1]], np.diff(bounds)
        )
        yield partition_by_document(
            candidates.compress(is_duplicate)[list(RANGE_DTYPE.names)].astype(
                RANGE_DTYPE
            )
        )

    local_results = save(
        table.shuffle(partitioner, find_local_duplicates, f"{PARCELS}, is_sure boolean")
    )
    resolved = content_channel.deliver(
        local_results.filter("NOT is_sure"), resolve_candidates, PARCELS
    )
    duplicates = local_results.filter("is_sure").drop("is_sure").union(resolved)
    return document_channel.deliver(
        duplicates, _group_ranges_by_document, f"{KEY_SCHEMA}, edges array<int>"
    )


def _range_dtype_with_content(content_bytes: int) -> np.dtype:
    return np.dtype([*RANGE_DTYPE.descr, ("content", f"S{content_bytes}")])


def _build_ranges(records: np.ndarray, lookback, length, dtype: np.dtype) -> np.ndarray:
    ranges = np.empty(len(records), dtype)
    for name in KEY_COLUMNS:
        ranges[name] = records[name]
    ranges["position"], ranges["length"] = records["position"] - lookback, length
    return ranges


def _group_ranges_by_document(_: int, ranges: np.ndarray, __: list) -> Batches:
    ranges = ranges.take(np.lexsort([ranges[name] for name in KEY_COLUMNS]))
    bounds = run_offsets(*[ranges[name] for name in KEY_COLUMNS])
    edges = np.column_stack([ranges["position"], ranges["position"] + ranges["length"]])
    keys = [ranges[name][bounds[:-1]] for name in KEY_COLUMNS]
    yield pa.record_batch(
        [*keys, to_list_array(edges.ravel(), 2 * bounds)], [*KEY_COLUMNS, "edges"]
    )


def maximal_spans(edges: np.ndarray | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into sorted (start, end) spans."""
    if edges is None:
        return []
    starts = np.sort(edges[0::2])
    ends = np.sort(edges[1::2])
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def slices_outside_spans(
    values: Sequence, spans: list[tuple[int, int]]
) -> Iterator[Sequence]:
    """Yield the slices of ``values`` not covered by ``spans``, which must be sorted."""
    previous_end = 0
    for start, end in spans:
        yield values[previous_end:start]
        previous_end = end
    yield values[previous_end:]


def total_span_length(column_name: str) -> Column:
    """Sum the lengths of the spans in a :data:`SPANS_TYPE` column."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        column_name, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
