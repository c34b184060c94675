"""Shuffle billions of small fixed-width records as compressed blocks instead of individual rows.

Spark's per-row overhead exceeds the size of such a record. Each task therefore emits one block of
records per destination partition (slot), and Spark's shuffle handles transfer, spilling and fault
recovery. With too many partitions the blocks would shrink to single records, so the shuffle then
runs in multiple hops, one for every factor of 512 in the partition count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.llm.batches import Batches, run_offsets, slice_batches
from webindex.llm.workspace import SaveFn, compute_num_partitions
from webindex.sources.scratch import save_with_metrics

RECORDS_PER_BLOCK = 20_000
FAN_OUT = 512

# Target bytes of records per task. A task needs about ten times this much memory.
TASK_BYTES_SETTING = "spark.webindex.llm.taskBytes"
TASK_BYTES = 24 << 20

# The sample is only used for load balancing and does not affect results.
SAMPLE_RATE = 1 / 128
SAMPLES_PER_TASK = 64
MAX_SAMPLES = 2_000_000

# Shuffle row schema. ``onward`` holds the final destinations of a block that needs another hop.
# ``note`` is an opaque payload that is passed through unchanged.
PARCELS = "slot int, block binary, onward binary, note binary"
DESTINATION = np.dtype([("slot", "u4")])


def get_task_bytes(spark: SparkSession) -> int:
    """Return the session's value for :data:`TASK_BYTES_SETTING`."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))


def pack(records: np.ndarray) -> bytes:
    """Compress records in columnar order, grouping the bytes of 32-bit fields by significance."""
    fields = []
    for name in records.dtype.names:
        raw = np.ascontiguousarray(records[name]).view(np.uint8)
        fields.append(
            (
                raw.reshape(-1, 4).T if records.dtype[name].itemsize == 4 else raw
            ).tobytes()
        )
    return zstandard.compress(b"".join(fields), 1)


def unpack_records(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decompress any number of packed blocks into a single record array."""
    blocks = list(blocks)
    counts = [zstandard.frame_content_size(block) // dtype.itemsize for block in blocks]
    rows = np.empty((sum(counts), dtype.itemsize), np.uint8)
    for block, block_rows in zip(blocks, np.split(rows, np.cumsum(counts, dtype=int))):
        raw = np.frombuffer(zstandard.decompress(block), np.uint8)
        for field_dtype, offset in dtype.fields.values():
            width = field_dtype.itemsize
            column = raw[offset * len(block_rows) : (offset + width) * len(block_rows)]
            block_rows[:, offset : offset + width] = (
                column.reshape(4, -1).T
                if width == 4
                else column.reshape(len(block_rows), width)
            )
    return rows.reshape(-1).view(dtype)


def build_shuffle_batch(partition_ids, **payloads: list[bytes]) -> pa.RecordBatch:
    """Build a batch with the :data:`PARCELS` schema, filling omitted payload columns with nulls."""
    columns = {"slot": pa.array(partition_ids, pa.int32())}
    for name in ("block", "onward", "note"):
        columns[name] = pa.array(
            payloads.get(name, [None] * len(partition_ids)), pa.binary()
        )
    return pa.record_batch(columns)


@dataclass(frozen=True)
class ShuffleChannel:
    """Shuffles records of dtype ``layout`` into ``slots`` partitions, each handled by one task."""

    layout: np.dtype
    slots: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def send(
        self, records: np.ndarray, destinations: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack records into blocks for their destination or next hop. Must run inside a task."""
        stride, destinations = self._strides()[hop], destinations.astype(np.uint32)
        # A hop's partition range index fits in 16 bits, which lets NumPy use radix sort.
        order = np.argsort((destinations // stride).astype(np.uint16), kind="stable")
        range_starts = destinations[order] // stride * stride
        bounds = run_offsets(range_starts)
        groups = [order[start:end] for start, end in pairwise(bounds)]
        range_starts = range_starts[bounds[:-1]]
        blocks = [pack(records.take(indices)) for indices in groups]
        if stride == 1:
            return build_shuffle_batch(range_starts, block=blocks)
        range_offsets = TaskContext.get().partitionId() % np.minimum(
            stride, self.slots - range_starts
        )
        packed_destinations = [
            pack(destinations[indices].view(DESTINATION)) for indices in groups
        ]
        return build_shuffle_batch(
            range_starts + range_offsets, block=blocks, onward=packed_destinations
        )

    def deliver(
        self,
        blocks_df: DataFrame,
        process: Callable[[int, np.ndarray, list[bytes]], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle blocks and call ``process(partition_id, records, notes)`` per non-empty partition."""

        def forward(hop: int, batches: Batches) -> Batches:
            payloads = _collect_payloads(batches)
            yield build_shuffle_batch(
                [TaskContext.get().partitionId()] * len(payloads["note"]),
                note=payloads["note"],
            )
            records = unpack_records(payloads["block"], self.layout)
            yield self.send(
                records, unpack_records(payloads["onward"], DESTINATION)["slot"], hop
            )

        def receive(batches: Batches) -> Batches:
            payloads = _collect_payloads(batches)
            partition_id = TaskContext.get().partitionId()
            if payloads["block"] or payloads["note"]:
                yield from process(
                    partition_id,
                    unpack_records(payloads.pop("block"), self.layout),
                    payloads["note"],
                )

        for hop in range(1, len(self._strides())):
            blocks_df = blocks_df.repartitionById(self.slots, "slot").mapInArrow(
                partial(forward, hop), PARCELS
            )
        return blocks_df.repartitionById(self.slots, "slot").mapInArrow(receive, schema)

    def _strides(self) -> list[int]:
        """Return the size of the partition ranges that each hop routes to."""
        strides = [1]
        while strides[0] * self.fan_out < self.slots:
            strides.insert(
                0, min(strides[0] * self.fan_out, math.ceil(self.slots / self.fan_out))
            )
        return strides


def _collect_payloads(batches: Batches) -> dict[str, list[bytes]]:
    payloads = {"block": [], "onward": [], "note": []}
    for batch in batches:
        for name, values in payloads.items():
            values += batch[name].drop_null().to_pylist()
    return payloads


@dataclass(frozen=True)
class RecordTable:
    """Records in a working table. ``slots`` is the partition count for the target task size."""

    blocks: DataFrame
    layout: np.dtype
    count: int
    slots: int

    def sample(self) -> np.ndarray:
        """Collect a random sample of about 64 records per partition, up to :data:`MAX_SAMPLES`."""
        target_size = min(SAMPLES_PER_TASK * self.slots, MAX_SAMPLES)
        fraction = min(1.0, target_size / max(1.0, self.count * SAMPLE_RATE))
        sampled_rows = (
            self.blocks.select(F.explode("sample")).sample(fraction, seed=0).collect()
        )
        return np.frombuffer(b"".join(row[0] for row in sampled_rows), self.layout)

    def shuffle(
        self,
        partitioner: Callable[[np.ndarray], np.ndarray],
        process: Callable[[int, np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        """Repartition the records with ``partitioner`` and apply ``process`` to each partition."""
        channel = ShuffleChannel(self.layout, self.slots)
        task_bytes = get_task_bytes(self.blocks.sparkSession)

        def partition_blocks(batches: Batches) -> Batches:
            for batch in batches:
                cumulative_bytes = (
                    np.cumsum(batch["count"].to_numpy()) * channel.layout.itemsize
                )
                for start, end in pairwise(run_offsets(cumulative_bytes // task_bytes)):
                    records = unpack_records(
                        batch["block"][start:end].to_pylist(), channel.layout
                    )
                    yield channel.send(records, partitioner(records))

        blocks_df = self.blocks.select("count", "block").mapInArrow(
            partition_blocks, PARCELS
        )
        return channel.deliver(
            blocks_df,
            lambda partition_id, records, _: process(partition_id, records),
            schema,
        )


def write_records(
    texts: DataFrame,
    build_records: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    dtype: np.dtype,
    save: SaveFn,
) -> RecordTable:
    """Apply ``build_records`` to batches of rows with a ``text`` column and save the packed blocks."""

    def encode_blocks(batches: Batches) -> Batches:
        rng = np.random.default_rng(0)
        for batch in slice_batches(batches):
            for records in build_records(batch):
                sample = records[rng.random(len(records)) < SAMPLE_RATE]
                yield pa.record_batch(
                    {
                        "count": [len(records)],
                        "block": [pack(records)],
                        "sample": pa.array(
                            [[record.tobytes() for record in sample]],
                            pa.list_(pa.binary()),
                        ),
                    }
                )

    encoded = texts.mapInArrow(
        encode_blocks, "count long, block binary, sample array<binary>"
    )
    blocks, metrics = save_with_metrics(save, encoded, count=F.sum("count"))
    count = metrics["count"] or 0
    num_partitions = compute_num_partitions(
        texts.sparkSession, count * dtype.itemsize, get_task_bytes(texts.sparkSession)
    )
    return RecordTable(blocks, dtype, count, num_partitions)
