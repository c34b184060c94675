"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact verification.

Only connected components are needed, so the pairs within a group are never enumerated.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the bucket leader it shares the most bands with. This connects a group
   of mutually similar documents in time linear in its size.
3. Buckets that still contain several components are split into tiles, where all sketches from
   different components are compared. The resulting candidate links connect nodes into clusters.
4. Clusters are tiled the same way, this time with their texts, and candidates are verified exactly.

Each tile emits at most a spanning forest, and bucket sizes are not capped.
"""

import operator
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.llm.batches import Batches, groups, slice_batches, to_matrix
from webindex.llm.columns import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    unpack_row,
    pack_row,
)
from webindex.llm.components import find_connected_components, relabel, find_roots
from webindex.llm.minhash import (
    SKETCH_WORDS,
    Similarity,
    shingle_sets,
    compute_signatures,
)
from webindex.llm.workspace import (
    SaveFn,
    hint_shuffle_hash,
    ship_code,
    store,
    working_tables,
)
from webindex.operators.skew import skew_join

# A tile is a pair of blocks. Each block holds about this many nodes, or fewer for long texts.
NODES_PER_BLOCK = 500
TEXT_BYTES_PER_NODE = 8_000
TILE = ["group", "low", "high"]

SIGNED = (
    f"{KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, "
    "bands array<long>, sketch array<long>"
)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, doc, variant, n_shingles, component_id, kept) for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. Every link is verified on the full sets of 64-bit shingle hashes. The false negative
    rate is about 1 in 100,000 for pairs exactly at the threshold, and far lower above it.

    Null and blank texts have no shingles and never match. Null ids sort last, so ``component_id``
    is null only if every id in the group is null. Rows with the same id and text are treated as one
    document and get the same result; other rows that share an id are separate documents, ordered by
    text hash. Other columns are ignored. Long texts are compared in full, and empty input returns
    no rows.
    """
    ship_code(docs.sparkSession)
    texts = select_keyed_texts(docs, F.col("doc_id").cast("long"))
    with working_tables(docs.sparkSession) as save:
        signatures = save(
            texts.mapInArrow(partial(_compute_signature_batches, similarity), SIGNED)
        )
        distinct_signatures = signatures.filter("n_shingles > 0").dropDuplicates(
            ["digest"]
        )
        nodes = save(
            distinct_signatures.withColumn("node", F.monotonically_increasing_id())
        )
        components = _cluster_signatures(nodes, texts.drop("doc_id"), similarity, save)
        labelled = save(
            signatures.drop("bands", "sketch")
            .join(components, "digest", "left")
            .drop("digest")
        )
        min_key = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
        canonical_docs = (
            labelled.filter("component IS NOT NULL").groupBy("component").agg(min_key)
        )
        canonical_key = F.coalesce("first", F.struct(*KEY_COLUMNS, "doc_id"))
        return store(
            skew_join(labelled, canonical_docs, "component", "left").select(
                "doc_id",
                *KEY_COLUMNS,
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == F.struct(*KEY_COLUMNS, "doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, unchanged, from each group found by :func:`near_duplicate_groups`."""
    canonical_docs = near_duplicate_groups(docs, similarity).filter("kept")
    distinct_docs = docs.select(*document_key(), pack_row()).dropDuplicates(KEY_COLUMNS)
    return unpack_row(
        distinct_docs.join(hint_shuffle_hash(canonical_docs), KEY_COLUMNS, "left_semi")
    )


def _compute_signature_batches(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        id_columns = {name: batch[name] for name in [*KEY_COLUMNS, "doc_id"]}
        yield pa.record_batch(
            id_columns | compute_signatures(batch["text"], similarity)
        )


def _cluster_signatures(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, save: SaveFn
) -> DataFrame:
    """Assign each node to a connected component and return (digest, component)."""
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    buckets = node_bands.groupBy("group").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    members = save(
        skew_join(node_bands, buckets.filter("size > 1").drop("size"), "group")
    )
    colliding_nodes = nodes.select("node", "sketch", *KEY_COLUMNS).join(
        members, "node", "left_semi"
    )
    candidates = save(
        texts.join(hint_shuffle_hash(colliding_nodes), KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
        .dropDuplicates(["node"])
    )

    roots = find_roots(
        save(_link_to_bucket_leaders(members, candidates, similarity)), save
    )
    singletons = candidates.drop("text").withColumn("component", F.col("node"))
    node_components = save(relabel(singletons, roots, "component"))

    member_sketches = save(members.drop("root").join(node_components, "node"))
    candidate_links = save(
        _find_links_by_tile(
            member_sketches, F.lit(1), partial(_find_candidate_links, similarity)
        )
    )
    linked_nodes = candidate_links.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    clustered = relabel(
        linked_nodes.withColumn("group", F.col("node")),
        find_connected_components(candidate_links, save),
        "group",
    )

    with_texts = clustered.join(node_components, "node").join(
        candidates["node", "text"], "node"
    )
    weight = F.ceil(F.octet_length("text") / TEXT_BYTES_PER_NODE)
    verified_links = save(
        _find_links_by_tile(
            save(with_texts), weight, partial(_find_verified_links, similarity)
        )
    )
    all_nodes = relabel(
        nodes.select("digest", F.col("node").alias("component")), roots, "component"
    )
    return relabel(
        all_nodes, find_connected_components(verified_links, save), "component"
    )


def _link_to_bucket_leaders(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, root) for nodes that match the bucket leader they share the most bands with."""
    shared_bands = members.filter("node != root").groupBy("node", "root").count()
    best_root = F.min_by("root", F.struct(-F.col("count"), "root")).alias("root")
    node_data = candidates.select("node", "sketch", "text")
    pairs = shared_bands.groupBy("node").agg(best_root).join(node_data, "node")
    pairs = pairs.join(node_data.toDF("root", "root_sketch", "root_text"), "root")
    hamming_distances = [
        F.bit_count(F.col("sketch")[word].bitwiseXOR(F.col("root_sketch")[word]))
        for word in range(SKETCH_WORDS)
    ]
    candidate_pairs = pairs.filter(
        reduce(operator.add, hamming_distances) <= similarity.max_sketch_distance
    )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingles = [
                shingle_sets(batch[name], similarity.shingle_words)
                for name in ("text", "root_text")
            ]
            yield batch.select(["node", "root"]).filter(
                list(map(similarity.links, *shingles))
            )

    return candidate_pairs.drop("sketch", "root_sketch").mapInArrow(
        verify_pairs, "node long, root long"
    )


def _find_links_by_tile(
    members: DataFrame,
    weight: Column,
    find_links: Callable[[pa.RecordBatch], Iterator[tuple]],
) -> DataFrame:
    """Apply ``find_links`` to tiles covering all cross-component pairs and return links (a, b).

    The largest component in each group gets dedicated blocks, which are not paired with each other.
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum(weight).alias("weight")
    )
    layouts = component_weights.groupBy("group").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil(F.max("weight") / NODES_PER_BLOCK).alias("large_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / NODES_PER_BLOCK).alias(
            "small_blocks"
        ),
    )
    small_blocks = F.col("small_blocks")
    large_blocks = F.col("large_blocks")
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest, small_blocks + F.pmod(node_hash, large_blocks)
    ).otherwise(F.pmod(node_hash, small_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, small_blocks).otherwise(small_blocks + large_blocks) - 1,
    )
    replicated = skew_join(members, layouts.filter(small_blocks > 0), "group").select(
        *members.columns,
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    partitioned = replicated.withColumns(tile_keys).repartition(*TILE)
    tiles = partitioned.sortWithinPartitions(*TILE, "block", "node")

    def search_tiles(batches: Batches) -> Batches:
        links = (link for tile in groups(batches, TILE) for link in find_links(tile))
        yield pa.record_batch(
            list(np.fromiter(links, (np.int64, 2)).T.copy()), ["a", "b"]
        )

    return tiles.mapInArrow(search_tiles, "a long, b long")


def _find_candidate_links(
    similarity: Similarity, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield enough links between nodes to connect every pair that passes the sketch filter."""
    nodes = tile["node"].to_numpy()
    for left, right in _spanning_pairs(tile, nodes.copy(), similarity, lambda *_: True):
        yield nodes[left], nodes[right]


def _find_verified_links(
    similarity: Similarity, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield links between components, each verified exactly on a pair of their documents."""
    shingles = list(shingle_sets(tile["text"], similarity.shingle_words))
    labels = tile["component"].to_numpy()

    def is_link(left: int, right: int) -> bool:
        return similarity.links(shingles[left], shingles[right])

    for left, right in _spanning_pairs(tile, labels.copy(), similarity, is_link):
        yield labels[left], labels[right]


def _spanning_pairs(
    tile: pa.RecordBatch,
    labels: np.ndarray,
    similarity: Similarity,
    predicate: Callable[[int, int], bool],
) -> Iterator[tuple[int, int]]:
    """Yield row pairs that pass the sketch filter and ``predicate`` and are not yet connected."""
    sketches = to_matrix(tile["sketch"]).view(np.uint64)
    component = tile["component"].to_numpy()
    block = tile["block"].to_numpy()
    second_block_start = int(np.searchsorted(block, block[-1]))
    for left in range(second_block_start or len(tile) - 1):
        remaining = slice(max(second_block_start, left + 1), None)
        is_disconnected = (labels[remaining] != labels[left]) & (
            component[remaining] != component[left]
        )
        candidates = remaining.start + np.flatnonzero(is_disconnected)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(axis=1)
        for right in candidates[distances <= similarity.max_sketch_distance].tolist():
            if labels[right] != labels[left] and predicate(left, right):
                labels[labels == labels[right]] = labels[left]
                yield left, right
