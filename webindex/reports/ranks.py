"""Reports on PageRank contributions, distribution and convergence."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import link_urls
from webindex.functions.ranks import apply_damping
from webindex.functions.urls import address_of, host_of
from webindex.operators import rank
from webindex.operators.skew import with_window_columns, skew_join, top_n_per_group

ALL_HOSTS = ""


def compute_link_contributions(pages: DataFrame) -> DataFrame:
    """Return each link's rank contribution in the next iteration as (source_url, url, share)."""
    source_pages = rank.init_rank(pages).withColumn("targets", link_urls("outlinks"))
    return rank.scatter_rank(source_pages).toDF("source_url", "url", "share")


def get_top_contributors(pages: DataFrame, limit: int = 3) -> DataFrame:
    """Return each link target's top contributing pages and its rank after the next iteration."""
    top_contributors = top_n_per_group(
        compute_link_contributions(pages),
        "url",
        [F.desc("share"), "source_url"],
        limit,
        sources=F.count("*"),
        next_rank=apply_damping(F.sum("share")),
    )
    return top_contributors.select(
        "url", "position", "source_url", "share", "sources", "next_rank"
    )


def compute_rank_percentiles(pages: DataFrame) -> DataFrame:
    """Return each ranked URL's position, percentile and cumulative share of rank from the top."""
    ranked = pages.select("url", "rank").filter(F.col("rank").isNotNull())
    rank_counts = (
        ranked.groupBy("rank")
        .count()
        .withColumn("mass", F.col("rank") * F.col("count"))
    )
    higher_count = F.col("running_count") - F.col("count")
    percentiles = with_window_columns(
        rank_counts, None, [F.desc("rank")], sums=["count", "mass"]
    ).select(
        "rank",
        (higher_count + 1).alias("standing"),
        ((F.col("total_count") - higher_count) / F.col("total_count")).alias(
            "percentile"
        ),
        F.try_divide("running_mass", "total_mass").alias("cumulative_share"),
    )
    return skew_join(ranked, percentiles, "rank").select("url", *percentiles.columns)


def rank_quantiles(
    pages: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact rank quantiles as (host, percent, urls, rank); host '' is the whole table.

    Equal ranks are pre-aggregated, and a large group's running counts are spread over many tasks.
    """
    host_key = F.explode(F.array(host_of("url"), F.lit(ALL_HOSTS))).alias("host")
    rank_counts = (
        pages.select(host_key, "rank").dropna().groupBy("host", "rank").count()
    )
    quantile_position = F.greatest(
        F.ceil(F.col("total_count") * F.col("percent") / 100), F.lit(1)
    )
    last_position = F.col("running_count")
    return (
        with_window_columns(rank_counts, "host", ["rank"], sums=["count"])
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(
            quantile_position.between(last_position - F.col("count") + 1, last_position)
        )
        .select("host", "percent", F.col("total_count").alias("urls"), "rank")
    )


def build_iteration_report(
    pages: DataFrame, config: rank.PageRankConfig = rank.DEFAULT_CONFIG
) -> DataFrame:
    """Report rank assigned, rank change and loss to dangling nodes per iteration (``round_no``)."""
    with rank.open_ranking_graph(pages) as graph:
        states = [
            rank.init_rank(nodes, config.initial)
            for nodes in (
                graph.nodes,
                *rank.iterate_ranks(graph, config, keep_all=True),
            )
        ]
        rank_delta = F.abs(F.col("rank") - F.col("before"))
        metrics = {
            "total_rank": F.sum(F.when(F.col("total").isNotNull(), F.col("rank"))),
            "total_change": F.sum(rank_delta),
            "max_change": F.max(rank_delta),
            "dead_end_rank": F.sum(F.when(F.size("targets") == 0, F.col("before"))),
        }
        metric_columns = [
            F.zeroifnull(metric).alias(name) for name, metric in metrics.items()
        ]
        iteration_stats = [
            current.join(
                previous.select("id", F.col("rank").alias("before")), "id"
            ).agg(F.lit(iteration).alias("round_no"), *metric_columns)
            for iteration, (previous, current) in enumerate(pairwise(states), start=1)
        ]
        return graph.loop.finish(reduce(DataFrame.unionByName, iteration_stats))


def find_url_variants(pages: DataFrame) -> DataFrame:
    """Find addresses stored under multiple URL variants, with the variants' combined rank."""
    sort_key = F.struct(F.col("rank").isNull(), -F.col("rank"), "url")
    return (
        pages.groupBy(address_of("url").alias("address"))
        .agg(
            F.count("*").alias("spellings"),
            F.min(sort_key)["url"].alias("preferred_url"),
            F.sum("rank").alias("total_rank"),
        )
        .filter(F.col("address").isNotNull() & (F.col("spellings") > 1))
    )
