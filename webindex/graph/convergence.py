"""PageRank computed to a guaranteed error bound rather than for a fixed number of iterations.

The exact ranks solve x = b + Mx, where b is the teleport term and M distributes damped rank evenly
over each page's outlinks. The error of an estimate is the sum of M^k r over all k, where
r = b + Mx - x is its residual, while the exact ranks are the sum of M^k b. So once no residual
exceeds a given fraction of the teleport term, no rank's relative error exceeds that fraction.

Only nodes with a residual above this threshold add it to their rank and propagate it (McSherry,
"A uniform approach to accelerated PageRank computation", 2005). Most nodes soon become inactive,
so the many late iterations required by closed cycles shuffle very little data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.errors import ConvergenceError, OptionError
from webindex.functions.ranks import (
    DAMPING,
    INITIAL_RANK,
    apply_damping_with_teleport,
    teleport_probability,
)
from webindex.operators.link_graph import LinkGraph, link_graph
from webindex.operators.loop import CHECKPOINT_EVERY
from webindex.operators.rank import init_rank, scatter_rank, sum_contributions
from webindex.sources.scratch import checkpoint, save_with_metrics


def converged_ranks(
    pages: DataFrame,
    tolerance: float,
    damping: float = DAMPING,
    max_iterations: int = 500,
) -> DataFrame:
    """Return (url, rank) for every node, within the relative ``tolerance`` of its exact rank.

    The input ``rank`` column is only the initial estimate; a good one speeds up convergence.
    """
    with link_graph(pages, keep=["rank"]) as graph:
        return iterate_to_convergence(graph, tolerance, damping, max_iterations)


def iterate_to_convergence(
    graph: LinkGraph,
    tolerance: float,
    damping: float = DAMPING,
    max_iterations: int = 500,
) -> DataFrame:
    """Compute :func:`converged_ranks` on a graph that already has node ids and is pinned."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise OptionError("need a damping in [0, 1) and a positive tolerance")
    is_active = F.abs("residual") > tolerance * teleport_probability(damping)
    state = _initialize_state(graph, damping)
    for _ in range(max_iterations // CHECKPOINT_EVERY + 1):
        state, metrics = save_with_metrics(
            checkpoint, state, unsettled=F.count_if(is_active)
        )
        if not metrics["unsettled"]:
            rank = (F.col("rank") + F.col("residual")).alias("rank")
            return graph.loop.finish(graph.named(state).select("url", rank))
        state = _push_residuals(graph, state, is_active, damping)
    raise ConvergenceError(
        f"{metrics['unsettled']} ranks have not settled within {max_iterations} iterations"
    )


def surfer_probabilities(
    pages: DataFrame,
    tolerance: float = 0.001,
    damping: float = DAMPING,
    max_iterations: int = 500,
) -> DataFrame:
    """Return (url, rank) as random-surfer probabilities, with teleportation from dangling nodes.

    Teleporting from dangling nodes raises every node's teleport term equally. These ranks are thus
    proportional to those without it, and one final normalization replaces a global sum in every
    iteration. A rank and the sum may err in opposite directions, so each gets about half of the
    tolerance.
    """
    cold_start_pages = pages.withColumn("rank", F.lit(INITIAL_RANK))
    ranks = converged_ranks(
        cold_start_pages, tolerance / (2 + tolerance), damping, max_iterations
    )
    return ranks.withColumn("rank", F.col("rank") / ranks.agg(F.sum("rank")).scalar())


def _initialize_state(graph: LinkGraph, damping: float) -> DataFrame:
    """Return the initial (id, rank, residual) for all nodes."""
    nodes = init_rank(graph.nodes).withColumn("out_degree", F.size("targets"))
    residual = apply_damping_with_teleport("total", damping) - F.col("rank")
    with_contributions = nodes.join(
        sum_contributions(scatter_rank(nodes)), "id", "left"
    )
    return with_contributions.select("id", "rank", residual.alias("residual"))


def _push_residuals(
    graph: LinkGraph, state: DataFrame, is_active: Column, damping: float
) -> DataFrame:
    """Propagate the residuals of active nodes for a few iterations and return the updated state.

    Only active nodes and the nodes their residuals reach are processed. Each sends its first
    message to itself, containing its accumulated rank gain and any residual that it retains.
    """
    residual = F.col("residual")
    is_self_message = F.col("place") == 0
    pushed = F.when(is_active, residual).otherwise(0.0)
    retained = F.when(is_active, 0.0).otherwise(residual)
    receivers = F.concat(
        F.array("id"), F.when(is_active, F.col("targets")).otherwise(F.array())
    )
    exploded_receivers = F.posexplode(receivers).alias("place", "receiver")
    receiver = F.col("receiver").alias("id")
    agg_exprs = [
        F.sum(
            F.when(is_self_message, retained).otherwise(
                residual * damping / F.col("degree")
            )
        ).alias("residual"),
        F.sum(F.when(is_self_message, F.col("gain") + pushed).otherwise(0.0)).alias(
            "gain"
        ),
    ]

    links = graph.nodes.select("id", "targets", F.size("targets").alias("degree"))
    updates = state.filter(is_active).select("id", "residual", F.lit(0.0).alias("gain"))
    for _ in range(CHECKPOINT_EVERY):
        updates = (
            links.join(updates, "id")
            .select("*", exploded_receivers)
            .groupBy(receiver)
            .agg(*agg_exprs)
        )
    return state.join(updates.toDF("id", "arrived", "gain"), "id", "left").select(
        "id",
        (F.col("rank") + F.zeroifnull("gain")).alias("rank"),
        (retained + F.zeroifnull("arrived")).alias("residual"),
    )
