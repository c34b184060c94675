"""Link graph reachability: crawl depth from the start URLs, and supporter counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.operators.link_graph import LinkGraph, link_graph, build_link_graph
from webindex.operators.loop import CHECKPOINT_EVERY
from webindex.operators.skew import skew_join
from webindex.sources.scratch import checkpoint, materialize, save_with_metrics

# Sketches of 2^10 registers take at most 1 KB and have a standard error of 3%.
SUPPORTER_SKETCH_BITS = 10

# Most of the web is within this many hops of any start URL.
FIRST_PRUNING_DEPTH = 8


def crawl_depths(pages: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return (url, depth, via_url): the fewest hops from a start URL and the smallest parent URL.

    Runs a breadth-first search until the frontier is empty. Each time the depth doubles, the graph
    is pruned to the edges into unvisited nodes, so deep levels scan only the remaining subgraph.
    """
    full_graph = remaining_graph = build_link_graph(pages)
    start_nodes = full_graph.nodes.join(
        start_urls.select("url").distinct(), "url", "left_semi"
    )
    null_via_url = F.lit(None).cast("string").alias("via_url")
    frontier = materialize(
        start_nodes.select("id", null_via_url, F.lit(0).alias("depth"))
    )
    results = [frontier]
    depths = range(1, FIRST_PRUNING_DEPTH + 1)
    while True:
        with remaining_graph.pinned() as graph:
            visited, is_finished = _search(graph, frontier, depths)
        results.append(visited.filter(F.col("depth") >= depths.start))
        if is_finished:
            return full_graph.named(reduce(DataFrame.union, results)).select(
                "url", "depth", "via_url"
            )
        frontier = visited.filter(F.col("depth") == depths[-1])
        remaining_graph = _unvisited_subgraph(remaining_graph, visited, depths[-1])
        depths = range(depths.stop, 2 * depths[-1] + 1)


def _search(
    graph: LinkGraph, frontier: DataFrame, depths: range
) -> tuple[DataFrame, bool]:
    """Run BFS over ``depths`` and return (visited nodes including ``frontier``, is_finished)."""
    visited = frontier
    for depth in depths:
        neighbours = (
            graph.nodes.join(frontier, "id", "left_semi")
            .select(F.explode("targets").alias("id"), "url")
            .groupBy("id")
            .agg(F.min("url").alias("via_url"), F.lit(depth).alias("depth"))
        )
        frontier, metrics = save_with_metrics(
            checkpoint, neighbours.join(visited, "id", "left_anti"), new=F.count("*")
        )
        if not metrics["new"]:
            break
        visited = frontier.union(visited)
        if depth % CHECKPOINT_EVERY == 0:
            visited = checkpoint(visited.repartition("id"))
    return graph.loop.finish(visited), not metrics["new"]


def _unvisited_subgraph(graph: LinkGraph, visited: DataFrame, depth: int) -> LinkGraph:
    """Keep only edges into unvisited nodes from other unvisited nodes or the frontier at ``depth``."""
    links = graph.nodes.join(
        visited.filter(F.col("depth") < depth), "id", "left_anti"
    ).select("id", "url", F.explode("targets").alias("target"))
    nodes, counts = save_with_metrics(
        materialize,
        skew_join(
            links, visited.select(F.col("id").alias("target")), "target", "left_anti"
        )
        .groupBy("id", "url")
        .agg(F.collect_list("target").alias("targets")),
        node_count=F.count("*"),
        link_count=F.zeroifnull(F.sum(F.size("targets"))),
    )
    return LinkGraph(nodes, **counts)


def supporter_counts(pages: DataFrame, distance: int = 3) -> DataFrame:
    """Count the other nodes that reach each URL in at most d hops, as ``within_d`` columns.

    ``within_1`` is exact. Larger distances are estimated by propagating HyperLogLog sketches (Boldi,
    Rosa and Vigna, "HyperANF", 2011), so the supporter sets are never materialized.
    """
    with link_graph(pages) as graph:
        # Each node also sends to itself to carry its own sketch and counts into the next iteration.
        receiver = F.explode(F.array_union("targets", F.array("id"))).alias("receiver")
        count_cols = ["within_1"]
        sketches = (
            graph.nodes.select("id", receiver)
            .groupBy("receiver")
            .agg(
                F.hll_sketch_agg("id", SUPPORTER_SKETCH_BITS).alias("sketch"),
                (F.count("*") - 1).alias("within_1"),
            )
            .withColumnRenamed("receiver", "id")
        )
        is_self_message = F.col("receiver") == F.col("id")
        for hops in range(2, distance + 1):
            estimate = F.greatest(F.hll_sketch_estimate("sketch") - 1, count_cols[-1])
            sketches = (
                graph.nodes.join(sketches, "id")
                .select("id", receiver, "sketch", *count_cols)
                .groupBy("receiver")
                .agg(
                    F.hll_union_agg("sketch").alias("sketch"),
                    *[
                        F.max(F.when(is_self_message, F.col(name))).alias(name)
                        for name in count_cols
                    ],
                )
                .withColumnRenamed("receiver", "id")
                .withColumn(f"within_{hops}", estimate)
            )
            count_cols.append(f"within_{hops}")
        return graph.loop.finish(graph.named(sketches).select("url", *count_cols))
