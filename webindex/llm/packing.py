"""Bin-pack document pieces into training sequences with an island-model genetic algorithm.

Pieces are sorted by length and assigned to shards round-robin, so each shard has about the same
length distribution as the full dataset. Each shard is evolved on several islands, which are
separate groups in a Spark job. Between epochs, a shuffle migrates each island's best packing to the
next island. The search uses only lengths; tokens are shuffled once, when the pieces are joined to
their placements.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.llm.batches import from_matrix, to_matrix
from webindex.llm.columns import unpack_row, pack_row
from webindex.llm.genetic import Island
from webindex.llm.workspace import (
    ship_code,
    store,
    compute_num_partitions,
    working_tables,
)
from webindex.operators.skew import with_window_columns
from webindex.sources.scratch import save_with_metrics

ISLANDS_PER_TASK = 64
POPULATION_SCHEMA = "shard long, island long, lengths array<long>, packing array<int>, bins long, spread double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Per-shard genetic algorithm settings. ``children`` is the offspring per island and epoch."""

    shard_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 30
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_size, self.islands, self.epochs, self.population) < 1:
            raise OptionError(
                "shard size, islands, epochs and population must be positive"
            )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Return ``pieces`` with a ``sequence_id`` and an ``offset``, contiguous from 0 per sequence.

    No shard uses more sequences than best-fit decreasing would. Duplicate rows are packed
    separately. Raises ``OptionError`` if a ``length`` is null or not between 1 and ``capacity``.
    Output columns overwrite input columns of the same name. Empty input returns no rows.
    """
    ship_code(pieces.sparkSession)
    length = F.col("length").cast("long")
    items, metrics = save_with_metrics(
        store,
        pieces.select(
            pack_row(), length, F.monotonically_increasing_id().alias("item")
        ),
        partial=F.count_if(length < capacity),
        unfit=F.count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["unfit"]:
        raise OptionError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )
    partial_items = items.filter(length < capacity)
    full_items = items.filter(length == capacity)
    num_shards = max(1, math.ceil(metrics["partial"] / config.shard_size))
    with working_tables(pieces.sparkSession) as save:
        shards = save(_assign_shards(partial_items, num_shards))
        placements = store(
            _assign_sequence_offsets(
                shards.join(
                    _evolve_packings(shards, num_shards, capacity, config), "shard"
                )
            )
        )
    full_sequences = full_items.withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    packed = partial_items.join(placements, "item").unionByName(full_sequences)
    return unpack_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences (sequence_id, ids, doc_ids, offsets)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_shards(items: DataFrame, num_shards: int) -> DataFrame:
    """Shard items round-robin and return (shard, lengths, items), sorted by length descending."""
    ranked = with_window_columns(
        items.select("length", "item"), None, ["length", "item"]
    )
    members = F.sort_array(F.collect_list(F.struct("length", "item")), asc=False).alias(
        "members"
    )
    shards = ranked.groupBy((F.col("position") % num_shards).alias("shard")).agg(
        members
    )
    return shards.selectExpr(
        "shard", "members.length AS lengths", "members.item AS items"
    )


def _evolve_packings(
    shards: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return (shard, packing) with each shard's best packing across islands."""
    individuals = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        "lengths",
        F.lit(None).cast("array<int>").alias("packing"),
    )
    # Islands are small but CPU-intensive, so Spark must not coalesce partitions by size.
    num_partitions = compute_num_partitions(
        shards.sparkSession, num_shards * config.islands, ISLANDS_PER_TASK
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_step(epoch, capacity, config), POPULATION_SCHEMA
        )
    best_packing = F.min(F.struct("bins", "spread", "packing"))["packing"]
    return individuals.groupBy("shard").agg(best_packing.alias("packing"))


def _make_epoch_step(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(individuals: pa.Table) -> pa.Table:
        shard = individuals["shard"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = to_matrix(individuals["lengths"])[0]
        packings = individuals["packing"]
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        if packings.null_count:
            population = island.found(config.population)
        else:
            # Sort so that task retries are deterministic regardless of input row order.
            population = sorted(to_matrix(packings), key=np.ndarray.tobytes)
        population = island.evolve(population, config.population, config.children)
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % config.islands
        ]
        population.append(population[0])
        bins, spreads = zip(*map(island.cost, population))
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": target_islands,
                "lengths": from_matrix(np.tile(lengths, (len(target_islands), 1))),
                "packing": from_matrix(np.array(population, np.int32)),
                "bins": bins,
                "spread": spreads,
            }
        )

    return evolve_island


def _assign_sequence_offsets(packed_shards: DataFrame) -> DataFrame:
    """Return (item, sequence_id, offset), using each sequence's first item as its id."""
    exploded = packed_shards.select(
        "shard", F.inline(F.arrays_zip("items", "lengths", "packing"))
    )
    bin_window = Window.partitionBy("shard", "packing").orderBy("items")
    return exploded.select(
        F.col("items").alias("item"),
        F.first("items").over(bin_window).alias("sequence_id"),
        (F.sum("lengths").over(bin_window) - F.col("lengths")).alias("offset"),
    )
