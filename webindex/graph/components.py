"""Connected and strongly connected components, with no limit on path length.

Both algorithms propagate the minimum node id along edges. Ids are hashes and therefore randomly
ordered, which keeps the number of phases logarithmic.
"""

import operator
from collections.abc import Collection
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.operators.link_graph import LinkGraph, build_link_graph
from webindex.operators.loop import PartitionedEdges, IterationContext, iterating
from webindex.operators.skew import skew_join
from webindex.sources.scratch import checkpoint, materialize, save_with_metrics

HOPS_PER_CHECK = 5
# Labels still changing after this many convergence checks are on long chains and get shortcut edges.
SHORTCUT_THRESHOLD = 3
MIN_ID = -(1 << 63)


def connected_components(pages: DataFrame) -> DataFrame:
    """Return (url, component, component_size), ignoring link direction.

    Each component is identified by its smallest URL. Each phase contracts nodes that share the same
    minimum id within a few hops, so the remaining graph shrinks geometrically, even along a chain.
    """
    graph = build_link_graph(pages)
    edges = graph.edges()
    edge_count = graph.link_count
    phase_labels = []
    while edge_count:
        with iterating(pages.sparkSession, 2 * edge_count) as loop:
            propagation = _MinLabelPropagation(
                loop, edges, edge_count, along="label", against="label"
            )
            labels_changed = propagation.spread()
        phase_labels.append(propagation.labels.select("id", "label"))
        if not labels_changed:
            break
        cross_edges = _join_endpoint_labels(edges, phase_labels[-1]).filter(
            F.col("src_label") != F.col("dst_label")
        )
        low = F.least("src_label", "dst_label")
        high = F.greatest("src_label", "dst_label")
        edges, edge_count = _materialize_edges(cross_edges.select(low, high).distinct())
    members = _label_all_nodes(
        graph,
        reduce(_resolve_merged_labels, reversed(phase_labels), _empty_labels(graph)),
    )
    return skew_join(members, _summarize_components(members), "label").drop(
        "id", "label"
    )


def strong_components(pages: DataFrame) -> DataFrame:
    """Return (url, component, component_size, is_sink) for the strongly connected components.

    A sink component has at least one internal link and no outgoing links, so it traps rank.
    """
    graph = build_link_graph(pages)
    members = _label_all_nodes(graph, _compute_scc_labels(graph))
    links = graph.nodes.join(
        members.select("id", F.col("label").alias("own")), "id"
    ).select("own", F.explode("targets").alias("id"))
    sinks = (
        skew_join(links.distinct(), members.select("id", "label"), "id")
        .groupBy("own")
        .agg(F.bool_and(F.col("label") == F.col("own")).alias("is_sink"))
        .withColumnRenamed("own", "label")
    )
    summaries = (
        _summarize_components(members)
        .join(sinks, "label", "left")
        .fillna(False, "is_sink")
    )
    return skew_join(members, summaries, "label").drop("id", "label")


class _MinLabelPropagation:
    """Initialize each node's labels to its own id and update them to the minimum id received.

    The ``along`` label propagates forward along edges and the ``against`` label backward; they may
    be the same label. Each edge has a boolean column per label indicating whether it propagates
    that label. Only nodes whose labels changed in the previous hop send them to their neighbours.
    """

    def __init__(
        self,
        loop: IterationContext,
        edges: DataFrame,
        edge_count: int,
        along: str,
        against: str,
    ):
        self._loop = loop
        self._names = sorted({along, against})
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        links = F.array(
            self._route("src", "dst", [along]), self._route("dst", "src", [against])
        )
        # Self-loops preserve each node's labels from one hop to the next.
        self_loops = nodes.select(
            F.inline(F.array(self._route("id", "id", self._names)))
        )
        self._routes = [
            PartitionedEdges(
                loop, edges.select(F.inline(links)).union(self_loops), 2 * edge_count
            )
        ]
        self._fronts: list[DataFrame] = []
        partitioned_self_loops = self._routes[0].rows.filter(
            F.col("src") == F.col("dst")
        )
        self.labels = partitioned_self_loops.select(
            *[F.col("src").alias(name) for name in ("id", *self._names)],
            F.lit(True).alias("moved"),
        )

    def spread(self) -> bool:
        """Propagate labels a few hops, checkpoint them, and return whether the last hop changed any."""
        is_self_loop = F.col("src") == F.col("dst")
        min_labels = {
            name: F.min(F.when(F.col(f"carries_{name}"), F.col(name)))
            for name in self._names
        }
        decreased = [
            label < F.min(F.when(is_self_loop, F.col(name)))
            for name, label in min_labels.items()
        ]
        agg_exprs = [label.alias(name) for name, label in min_labels.items()]
        agg_exprs.append(reduce(operator.or_, decreased).alias("moved"))
        should_send = is_self_loop | F.col("moved")
        receiver = F.col("dst").alias("id")
        for hop in range(1, HOPS_PER_CHECK + 1):
            messages = reduce(
                DataFrame.union, [edges.carry(self.labels) for edges in self._routes]
            )
            self.labels = messages.filter(should_send).groupBy(receiver).agg(*agg_exprs)
            if len(self._routes) > 1 and hop < HOPS_PER_CHECK:
                # Truncate lineage: each hop reads the labels twice, which would double the plan.
                self.labels = checkpoint(self.labels, eager=False)
        self.labels, metrics = save_with_metrics(
            checkpoint, self.labels, moving=F.count_if("moved")
        )
        self._fronts.append(self.labels.filter("moved"))
        return metrics["moving"] > 0

    def add_shortcuts(self) -> None:
        """Add shortcut edges from each label's origin node to its frontier at every check so far.

        A smaller label that reaches the origin node then covers the same distance within one check,
        so the distance covered along a chain grows geometrically.
        """
        shortcuts = F.array(*[self._route(name, "id", [name]) for name in self._names])
        shortcut_edges = reduce(DataFrame.union, self._fronts).select(
            F.inline(shortcuts)
        )
        stored = self._loop.store(shortcut_edges.filter(F.col("src") != F.col("dst")))
        self._routes[1:] = [PartitionedEdges(self._loop, stored, stored.count())]

    def _route(self, src: str, dst: str, label_names: Collection[str]) -> Column:
        label_flags = [
            F.lit(name in label_names).alias(f"carries_{name}") for name in self._names
        ]
        return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), *label_flags)


def _compute_scc_labels(graph: LinkGraph) -> DataFrame:
    """Return (id, label) for at least every node in a multi-node strongly connected component.

    If a node's minimum ancestor id equals its minimum descendant id, the node is on a cycle with
    that id and its component is resolved. Nodes that differ in either minimum are in different
    components, so the edges between them can be pruned before the next phase.
    """
    edges = graph.edges()
    edge_count = graph.link_count
    labels = _empty_labels(graph)
    pivot = _select_pivot(graph)
    is_resolved = F.col("ancestor") == F.col("descendant")
    while edge_count:
        min_ids = _min_reachable_ids(edges, edge_count, pivot)
        labels = labels.union(min_ids.filter(is_resolved).select("id", "ancestor"))
        composite_label = F.struct("ancestor", "descendant").alias("label")
        labeled_edges = _join_endpoint_labels(
            edges, min_ids.filter(~is_resolved).select("id", composite_label)
        )
        remaining_edges = labeled_edges.filter(F.col("src_label") == F.col("dst_label"))
        edges, edge_count = _materialize_edges(remaining_edges.select("src", "dst"))
        pivot = MIN_ID
    return labels


def _select_pivot(graph: LinkGraph) -> int:
    """Select a node likely to be in the giant component, so that the first phase removes it."""
    in_degrees = graph.edges().groupBy(F.col("dst").alias("id")).count()
    nodes_with_outlinks = graph.nodes.filter(F.size("targets") > 0).select("id")
    pivot = F.coalesce(F.max_by("id", "count"), F.lit(MIN_ID))
    return in_degrees.join(nodes_with_outlinks, "id").agg(pivot).first()[0]


def _min_reachable_ids(edges: DataFrame, edge_count: int, pivot: int) -> DataFrame:
    """Return (id, ancestor, descendant) with each node's minimum ancestor and descendant ids.

    The pivot is treated as the smallest id by swapping it with ``MIN_ID`` during propagation.
    """

    def swap_pivot(name: str) -> Column:
        node = F.col(name)
        swap = F.when(node == pivot, MIN_ID).when(node == MIN_ID, pivot)
        return swap.otherwise(node).alias(name)

    edges = edges.select(swap_pivot("src"), swap_pivot("dst"))
    with iterating(edges.sparkSession, 2 * edge_count) as loop:
        propagation = _MinLabelPropagation(
            loop, edges, edge_count, along="ancestor", against="descendant"
        )
        for num_checks in count(1):
            if not propagation.spread():
                break
            if num_checks >= SHORTCUT_THRESHOLD:
                propagation.add_shortcuts()
    return propagation.labels.select(
        *[swap_pivot(name) for name in ("id", "ancestor", "descendant")]
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = save_with_metrics(
        materialize, edges.toDF("src", "dst"), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _empty_labels(graph: LinkGraph) -> DataFrame:
    return graph.nodes.select("id", F.col("id").alias("label")).limit(0)


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping edges with an unlabeled endpoint."""
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return edges


def _resolve_merged_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve an earlier phase's labels using the final labels of the following phase."""
    merged = skew_join(earlier, later.toDF("label", "final"), "label", "left")
    return merged.select("id", F.coalesce("final", "label").alias("label"))


def _label_all_nodes(graph: LinkGraph, labels: DataFrame) -> DataFrame:
    """Return (id, url, label) for all nodes, treating unlabeled nodes as singleton components."""
    return materialize(
        graph.named(labels).withColumn("label", F.coalesce("label", "id"))
    )


def _summarize_components(members: DataFrame) -> DataFrame:
    return members.groupBy("label").agg(
        F.min("url").alias("component"), F.count("*").alias("component_size")
    )
