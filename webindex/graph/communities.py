"""Louvain community detection for densely interlinked sites, such as topic clusters and link farms.

Each host moves to the neighbouring community with the highest modularity gain. Communities are then
contracted into nodes and the process repeats (Blondel et al., "Fast unfolding of communities in
large networks", 2008). Modularity discounts the links expected from degree alone, so a heavily
linked portal does not merge the whole graph into one community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webindex.operators.links import count_links_by_host_pair
from webindex.operators.loop import PartitionedEdges, iterating
from webindex.operators.skew import skew_join
from webindex.sources.scratch import materialize, save_with_metrics

# Moving all nodes at once would make neighbours oscillate between communities.
MOVE_FRACTION = 0.7
# Once a level has improved modularity, stop it after this many sweeps with no gain.
MAX_STALLED_SWEEPS = 2


def host_communities(pages: DataFrame) -> DataFrame:
    """Return (host, community, community_size, internal_share) for every host in the link graph.

    Each community is identified by its smallest host. ``internal_share`` is the fraction of its
    hosts' link endpoints whose opposite endpoint is also in the community. A small community with a
    share near 1 is likely a link ring. A host with no cross-host links forms a singleton community
    with a null share.

    Iterates until no merge of two communities would increase modularity.
    """
    host_pairs = materialize(count_links_by_host_pair(pages))
    cross_host = host_pairs.filter(F.col("src") != F.col("dst"))
    edges = _sum_edge_weights(
        cross_host.union(cross_host.select("dst", "src", "links"))
    )
    members = (
        host_pairs.select(F.col("dst").alias("host"), F.col("dst").alias("id"))
        .dropna()
        .distinct()
    )
    for level in count():
        assignments = _move_nodes(edges, level)
        if assignments is None:
            break
        members = skew_join(members, assignments, "id", "left").select(
            "host", F.coalesce("community", "id").alias("id")
        )
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, assignments.toDF(endpoint, f"{endpoint}_community"), endpoint
            )
        edges = _sum_edge_weights(
            edges.select("src_community", "dst_community", "links")
        )

    members = materialize(members)
    internal_links = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("links")).otherwise(0)
    )
    shares = edges.groupBy(F.col("src").alias("id")).agg(
        (internal_links / F.sum("links")).alias("internal_share")
    )
    summaries = members.groupBy("id").agg(
        F.min("host").alias("community"), F.count("*").alias("community_size")
    )
    return skew_join(members, summaries.join(shares, "id", "left"), "id").drop("id")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    renamed = edges.toDF("src", "dst", "links")
    return materialize(renamed.groupBy("src", "dst").agg(F.sum("links").alias("links")))


def _move_nodes(edges: DataFrame, level: int) -> DataFrame | None:
    """Run local moving on a symmetric graph and return (id, community), or None if no move helps.

    A sweep that does not increase modularity is discarded and retried with half as many moves.
    This eventually leaves a single move, which is guaranteed to increase modularity.
    """
    degrees = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("links").alias("degree")
    )
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    is_self_loop = F.col("src") == F.col("dst")
    links = edges.filter(~is_self_loop).union(degrees.select("id", "id", F.lit(0)))
    weighted_edges, graph_metrics = save_with_metrics(
        materialize,
        skew_join(links, degrees.toDF("dst", "dst_degree"), "dst"),
        edges=F.count("*"),
        volume=F.sum(F.when(is_self_loop, F.col("dst_degree"))),
    )
    with iterating(edges.sparkSession, graph_metrics["edges"]) as loop:
        partitioned_edges = PartitionedEdges(
            loop, weighted_edges, graph_metrics["edges"]
        )

        def evaluate_sweep(nodes: DataFrame, sweep: int) -> tuple[DataFrame, dict]:
            proposals = _propose_moves(
                partitioned_edges,
                _with_community_volumes(nodes, loop.partitions),
                graph_metrics["volume"] or 1,
            )
            random_key = F.xxhash64("id", F.lit(level), F.lit(sweep)) / 2.0**64 + 0.5
            keyed_proposals = proposals.withColumn(
                "lot", F.when(F.col("wish").isNotNull(), random_key)
            )
            return save_with_metrics(
                loop.store,
                keyed_proposals,
                merit=F.sum("merit"),
                first_lot=F.min("lot"),
            )

        nodes, metrics = evaluate_sweep(degrees.withColumn("community", F.col("id")), 0)
        improved, stalled_sweeps = False, 0
        for sweep in count(1):
            if metrics["first_lot"] is None or (
                improved and stalled_sweeps >= MAX_STALLED_SWEEPS
            ):
                break
            move_threshold = max(
                MOVE_FRACTION / 2**stalled_sweeps, metrics["first_lot"]
            )
            community = F.coalesce(
                F.when(F.col("lot") <= move_threshold, F.col("wish")), "community"
            )
            new_nodes, new_metrics = evaluate_sweep(
                nodes.select("id", "degree", community.alias("community")), sweep
            )
            if new_metrics["merit"] > metrics["merit"]:
                nodes, metrics, improved = new_nodes, new_metrics, True
            elif move_threshold == metrics["first_lot"]:
                break
            else:
                stalled_sweeps += 1
        return loop.finish(nodes.select("id", "community")) if improved else None


def _propose_moves(
    edges: PartitionedEdges, nodes: DataFrame, total_volume: int
) -> DataFrame:
    """Return (id, degree, community, wish, merit), where ``wish`` is a better community or null.

    The ``merit`` values sum to modularity, up to a constant offset and scale factor. They are
    integers so that rounding error cannot be mistaken for an improvement.
    """
    is_self_loop = F.col("src") == F.col("dst")
    candidates = (
        edges.carry(nodes)
        .groupBy(F.col("dst").alias("id"), "dst_degree", "community", "volume")
        .agg(
            F.sum("links").alias("links"),
            F.bool_or(is_self_loop).alias("is_own"),
            F.bool_or(F.expr("degree = volume AND src > dst")).alias("is_later_loner"),
        )
        .withColumnRenamed("dst_degree", "degree")
    )

    def modularity_score(volume: Column) -> Column:
        links, degree = (
            F.col(name).cast("decimal(18, 0)") for name in ("links", "degree")
        )
        return links * total_volume - degree * volume

    is_current = F.col("is_own")
    volume = F.col("volume")
    gain = modularity_score(volume - F.when(is_current, F.col("degree")).otherwise(0))
    candidate = F.struct(
        gain.alias("gain"),
        "community",
        "volume",
        modularity_score(volume).alias("merit"),
    )
    best = candidates.groupBy("id", "degree").agg(
        F.max(F.when(is_current, candidate)).alias("stay"),
        F.max(candidate).alias("free"),
        F.max(F.when(~F.col("is_later_loner"), candidate)).alias("bound"),
    )
    # Between two singleton communities, only the node with the larger id may move, to prevent swaps.
    best_move = F.when(
        F.col("stay.volume") == F.col("degree"), F.col("bound")
    ).otherwise(F.col("free"))
    proposed_community = F.when(
        best_move["gain"] > F.col("stay.gain"), best_move["community"]
    )
    return best.select(
        "id", "degree", "stay.community", proposed_community.alias("wish"), "stay.merit"
    )


def _with_community_volumes(nodes: DataFrame, num_salts: int) -> DataFrame:
    """Add the total degree of each node's community, salted because one may contain most nodes."""
    salted = nodes.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(num_salts)))
    volume = (
        F.sum(F.sum("degree")).over(Window.partitionBy("community")).alias("volume")
    )
    return salted.join(
        salted.groupBy("community", "salt").agg(volume), ["community", "salt"]
    )
