"""Find text positions with duplicate fingerprints using a distributed hash probe.

Each batch of texts sends each distinct fingerprint only once, which avoids hot keys, and gets back
the ones that matched. An entry takes about six bytes because it references an offset in its batch
rather than a document. Fingerprints are truncated for the shuffle: there are no false negatives,
but callers must compare the matched content to rule out false positives.
"""

import pickle
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from webindex.llm.batches import Batches, to_list_array, run_offsets, slice_batches
from webindex.llm.columns import KEY_COLUMNS, KEY_SCHEMA
from webindex.llm.records import (
    PARCELS,
    ShuffleChannel,
    build_shuffle_batch,
    get_task_bytes,
)
from webindex.llm.workspace import compute_num_partitions

ENTRY_BYTES_PER_TEXT_BYTE = 2

RESPONSE_DTYPE = np.dtype([("batch", "u8"), ("place", "u4")])
ENTRY_DTYPE = np.dtype([*RESPONSE_DTYPE.descr, ("value", "u4"), ("flags", "u1")])
INDEXED, REPEATED = 1, 2


class Fingerprints(NamedTuple):
    """Fingerprints at ascending offsets ``places`` in concatenated texts split by ``bounds``."""

    bounds: np.ndarray
    places: np.ndarray
    values: np.ndarray
    indexed: np.ndarray


def find_matching_positions(
    texts: DataFrame, fingerprint: Callable[[pa.Array], Fingerprints]
) -> DataFrame:
    """Return (doc, variant, positions) of repeated fingerprints that are indexed at least once."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = texts.sparkSession
    num_slots = compute_num_partitions(
        spark, total_bytes * ENTRY_BYTES_PER_TEXT_BYTE, get_task_bytes(spark)
    )
    request_channel = ShuffleChannel(ENTRY_DTYPE, num_slots)
    response_channel = ShuffleChannel(RESPONSE_DTYPE, num_slots)
    # Sort so that a retried task produces the same batches.
    entries = texts.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_send_probes, fingerprint, request_channel), PARCELS
    )
    answers = request_channel.deliver(
        entries, partial(_match_probes, response_channel), PARCELS
    )
    matches = response_channel.deliver(
        answers, _resolve_positions, f"{KEY_SCHEMA}, positions array<int>"
    )
    return matches.dropDuplicates(KEY_COLUMNS)


def _send_probes(
    fingerprint: Callable[[pa.Array], Fingerprints],
    channel: ShuffleChannel,
    batches: Batches,
) -> Batches:
    """Send each batch's entries, and route its directory to the slot that gets its responses."""
    for batch in slice_batches(batches):
        keys = [batch[batch_id].to_numpy() for batch_id in KEY_COLUMNS]
        fingerprints = fingerprint(batch["text"])
        batch_id, offsets = xxh3_64_intdigest(
            np.concatenate(keys)
        ), fingerprints.places.astype(np.uint32)
        first_idx, flags = _merge_duplicates(
            fingerprints.values, fingerprints.indexed.astype(np.uint8) * INDEXED
        )
        is_first = first_idx == np.arange(len(first_idx))
        values = fingerprints.values[is_first]
        entries = np.empty(len(values), ENTRY_DTYPE)
        entries["batch"], entries["place"] = batch_id, offsets[is_first]
        entries["value"], entries["flags"] = values, flags[is_first]
        yield channel.send(entries, (values >> 32) % channel.slots)
        directory = pickle.dumps(
            (
                batch_id,
                keys,
                fingerprints.bounds,
                offsets[~is_first],
                offsets[first_idx[~is_first]],
            )
        )
        yield build_shuffle_batch(
            [batch_id % channel.slots], note=[zstandard.compress(directory, 1)]
        )


def _match_probes(
    channel: ShuffleChannel, slot: int, entries: np.ndarray, directories: list[bytes]
) -> Batches:
    """Send each batch the offsets of its matched entries in this slot, and forward directories."""
    _, flags = _merge_duplicates(entries["value"].copy(), entries["flags"])
    answers = entries.compress(flags == INDEXED | REPEATED)[
        list(RESPONSE_DTYPE.names)
    ].astype(RESPONSE_DTYPE)
    yield channel.send(answers, answers["batch"] % channel.slots)
    yield build_shuffle_batch([slot] * len(directories), note=directories)


def _resolve_positions(
    _: int, answers: np.ndarray, directories: list[bytes]
) -> Batches:
    """Convert matched batch offsets into positions within each document."""
    for directory in directories:
        batch_id, keys, bounds, duplicate_offsets, first_offsets = pickle.loads(
            zstandard.decompress(directory)
        )
        is_matched = np.zeros(bounds[-1], bool)
        is_matched[answers["place"][answers["batch"] == batch_id]] = True
        is_matched[duplicate_offsets] = is_matched[first_offsets]
        offsets = np.flatnonzero(is_matched)
        list_offsets = np.searchsorted(offsets, bounds)
        positions = (offsets - np.repeat(bounds[:-1], np.diff(list_offsets))).astype(
            np.int32
        )
        matches = pa.record_batch(
            [*keys, to_list_array(positions, list_offsets)], [*KEY_COLUMNS, "positions"]
        )
        yield matches.filter(np.diff(list_offsets) > 0)


def _merge_duplicates(
    values: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's first index and its flags merged across all of its occurrences."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = sorted_values[1:] == sorted_values[:-1]
    is_duplicate[:-1] |= is_duplicate[1:]
    duplicate_idx = order[is_duplicate]
    run_bounds = run_offsets(sorted_values[is_duplicate])
    run_starts = run_bounds[:-1]
    run_lengths = np.diff(run_bounds)
    first_idx = np.arange(len(values), dtype=np.uint32)
    flags = flags.copy()
    first_idx[duplicate_idx] = np.repeat(
        np.minimum.reduceat(duplicate_idx, run_starts), run_lengths
    )
    flags[duplicate_idx] = np.repeat(
        np.bitwise_or.reduceat(flags[duplicate_idx], run_starts) | REPEATED, run_lengths
    )
    return first_idx, flags
