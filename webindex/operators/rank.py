"""PageRank with a fixed number of iterations.

There are two variants. By default, a page's rank is the damped sum of its incoming contributions,
and a page with no inlinks stays unranked. With teleportation, every page also gets a base rank.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.errors import OptionError
from webindex.functions.ranks import (
    DAMPING,
    INITIAL_RANK,
    apply_damping,
    apply_damping_with_teleport,
    rank_contribution,
)
from webindex.operators.link_graph import LinkGraph, link_graph
from webindex.sources.scratch import checkpoint


@dataclass(frozen=True)
class PageRankConfig:
    """PageRank parameters. ``initial`` is the default for null ranks in every iteration."""

    iterations: int = 9
    damping: float = DAMPING
    initial: float = INITIAL_RANK
    teleport: bool = False

    def __post_init__(self) -> None:
        if self.iterations < 1 or not 0 <= self.damping <= 1 or self.initial < 0:
            raise OptionError(
                f"need iterations >= 1, damping in [0, 1] and initial >= 0: {self}"
            )

    def next_rank(self) -> Column:
        """Compute a node's next rank from its contribution ``total`` and stored ``rank``."""
        if self.teleport:
            return apply_damping_with_teleport("total", self.damping)
        return F.coalesce(apply_damping("total", self.damping), "rank")


DEFAULT_CONFIG = PageRankConfig()
TELEPORT_CONFIG = PageRankConfig(iterations=10, teleport=True)


def init_rank(pages: DataFrame, initial: float = INITIAL_RANK) -> DataFrame:
    """Fill null ranks with ``initial``. Existing ranks are kept so that reruns warm-start."""
    return pages.withColumn("rank", F.coalesce("rank", F.lit(initial)))


def scatter_rank(nodes: DataFrame, contribution: Column | None = None) -> DataFrame:
    """Emit the source ``url``, target ``id`` and rank contribution (``share``) for each link."""
    contribution = (
        rank_contribution("rank", "out_degree")
        if contribution is None
        else contribution
    )
    return nodes.select(
        "url", F.explode("targets").alias("id"), contribution.alias("share")
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum contributions into a ``total`` per target. Map-side aggregation handles hot targets."""
    return contributions.groupBy("id").agg(F.sum("share").alias("total"))


def open_ranking_graph(pages: DataFrame) -> AbstractContextManager[LinkGraph]:
    """Open the link graph with stored out-degrees and ranks, pruning page text and anchors."""
    return link_graph(_with_rank_column(pages), keep=("out_degree", "rank"))


def iterate_ranks(
    graph: LinkGraph, config: PageRankConfig, keep_all: bool = False
) -> Iterator[DataFrame]:
    """Yield the nodes with their ``rank`` after each iteration, using one shuffle per iteration.

    Set ``keep_all`` when reading intermediate iterations, to checkpoint each and avoid recomputing.
    """
    ranked = graph.nodes
    next_rank = config.next_rank()
    contribution = rank_contribution(
        F.coalesce("rank", F.lit(config.initial)), "out_degree"
    )
    end_iteration = checkpoint if keep_all else graph.loop.advance
    for _ in range(config.iterations):
        totals = end_iteration(sum_contributions(scatter_rank(ranked, contribution)))
        ranked = graph.nodes.join(totals, "id", "left").withColumn("rank", next_rank)
        yield ranked


def compute_ranks(
    pages: DataFrame, config: PageRankConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the final (url, rank) for every page and link target."""
    with open_ranking_graph(pages) as graph:
        *_, ranked = iterate_ranks(graph, config)
        return graph.loop.finish(ranked.select("url", "rank"))


def upsert_ranks(
    pages: DataFrame, ranks: DataFrame, complete: bool = False
) -> DataFrame:
    """Upsert ranks into the page table, inserting a rank-only row for each new URL.

    Set ``complete`` if ``ranks`` covers every page; the result then stays partitioned by URL.
    """
    updates = ranks.select("url", F.col("rank").alias("new_rank"))
    merged = _with_rank_column(pages).join(
        updates, "url", "right" if complete else "full"
    )
    return merged.withColumn("rank", F.coalesce("new_rank", "rank")).drop("new_rank")


def pagerank(pages: DataFrame, config: PageRankConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return the pages with updated ranks, plus a rank-only row per uncrawled link target."""
    return upsert_ranks(pages, compute_ranks(pages, config), complete=True)


def _with_rank_column(pages: DataFrame) -> DataFrame:
    if "rank" in pages.columns:
        return pages
    return pages.withColumn("rank", F.lit(None).cast("double"))
