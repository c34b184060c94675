"""Additional link analysis scores: topic-sensitive PageRank, TrustRank, host rank and HITS."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.ranks import (
    DAMPING,
    INITIAL_RANK,
    apply_damping_with_teleport,
    teleport_probability,
)
from webindex.operators.labels import get_latest_labels
from webindex.operators.link_graph import LinkGraph, link_graph
from webindex.operators.links import count_links_by_host_pair
from webindex.operators.loop import PartitionedEdges, iterating
from webindex.operators.rank import sum_contributions
from webindex.operators.skew import skew_join
from webindex.sources.scratch import checkpoint, materialize, save_with_metrics

# Number of topics propagated in one pass, each as a column of the same message.
TOPICS_PER_PASS = 32
# Number of iterations between checkpointing and normalizing the HITS scores.
SCALE_EVERY = 4


def topic_ranks(
    pages: DataFrame,
    start_urls: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Return topic-sensitive PageRank (topic, url, score) for nodes reached from the start URLs."""
    with link_graph(pages) as graph:
        topic_urls = (
            start_urls.filter(F.col("topic").isNotNull())
            .select("url", "topic")
            .distinct()
        )
        seeds = checkpoint(graph.nodes.join(topic_urls, "url").select("id", "topic"))
        ranks = topic_urls.select("topic", "url", F.lit(0.0).alias("score")).limit(0)
        for seed_counts in batched(
            seeds.groupBy("topic").count().toLocalIterator(), TOPICS_PER_PASS
        ):
            ranks = ranks.union(
                _rank_topics(graph, seeds, dict(seed_counts), iterations, damping)
            )
        return ranks


def trust_ranks(
    pages: DataFrame, reviews: DataFrame, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return each node's ``rank`` and the part contributed by pages last labelled as not spam."""
    trusted = get_latest_labels(reviews, "is_spam").filter(~F.col("is_spam"))
    with link_graph(pages) as graph:
        personalization = graph.nodes.join(trusted, "url", "left").select(
            "id",
            F.lit(1.0).alias("rank"),
            F.col("is_spam").isNotNull().cast("double").alias("trusted_rank"),
        )
        scores = graph.named(
            _personalized_pagerank(graph, personalization, iterations, damping)
        )
        trusted_share = (F.col("trusted_rank") / F.col("rank")).alias("trusted_share")
        return graph.loop.finish(
            scores.select("url", "rank", "trusted_rank", trusted_share)
        )


def host_ranks(
    pages: DataFrame, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return host-level PageRank (host, rank) with teleportation, weighting edges by link count."""
    host_pairs = materialize(count_links_by_host_pair(pages))
    cross_host = host_pairs.filter(F.col("src") != F.col("dst"))
    out_degrees = cross_host.groupBy("src").agg(F.sum("links").alias("outgoing"))
    weight = (F.col("links") / F.col("outgoing")).alias("weight")
    weighted_edges = skew_join(cross_host, out_degrees, "src").select(
        "src", "dst", weight
    )
    weighted_edges, metrics = save_with_metrics(
        materialize, weighted_edges, edges=F.count("*")
    )

    with iterating(pages.sparkSession, metrics["edges"]) as loop:
        edges = PartitionedEdges(loop, weighted_edges, metrics["edges"])
        rank = apply_damping_with_teleport("total", damping)
        message = F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias(
            "share"
        )
        ranked_edges = edges.rows.withColumn("rank", F.lit(INITIAL_RANK))
        for _ in range(iterations):
            totals = loop.advance(sum_contributions(ranked_edges.select(*message)))
            ranked_edges = edges.carry(totals, "left").withColumn("rank", rank)
        hosts = host_pairs.select(F.col("dst").alias("id")).dropna().distinct()
        return loop.finish(
            hosts.join(totals, "id", "left").select("id", rank).toDF("host", "rank")
        )


def hub_and_authority_scores(pages: DataFrame, iterations: int = 10) -> DataFrame:
    """Return HITS scores (url, hub, authority), each normalized to sum to 1 (Kleinberg, 1999).

    Normalization does not change the direction of the score vectors, so it only runs at
    checkpoints, which is often enough to prevent overflow.
    """
    with link_graph(pages) as graph:
        reversed_edges = graph.nodes.select(
            F.explode("targets").alias("src"), F.col("id").alias("dst")
        )
        backlinks = PartitionedEdges(graph.loop, reversed_edges, graph.link_count)
        contribution = F.col("total").alias("share")
        target_id = F.explode("targets").alias("id")
        source_id = F.col("dst").alias("id")
        hubs = graph.nodes.select("id", F.lit(1.0).alias("total"))
        for iteration in range(1, iterations + 1):
            messages = graph.nodes.join(hubs, "id").select(target_id, contribution)
            authorities = sum_contributions(messages)
            if (iterations - iteration) % SCALE_EVERY == 0:
                authorities = _normalize_totals(authorities)
            hubs = sum_contributions(
                backlinks.carry(authorities).select(source_id, contribution)
            )
        scores = graph.named(_normalize_totals(hubs).toDF("id", "hub"))
        scores = scores.join(authorities.toDF("id", "authority"), "id", "left")
        return graph.loop.finish(scores.select("url", "hub", "authority").fillna(0.0))


def _normalize_totals(totals: DataFrame) -> DataFrame:
    checkpointed, metrics = save_with_metrics(checkpoint, totals, whole=F.sum("total"))
    return checkpointed.withColumn("total", F.col("total") / (metrics["whole"] or 1.0))


def _rank_topics(
    graph: LinkGraph,
    seeds: DataFrame,
    seed_counts: dict[str, int],
    iterations: int,
    damping: float,
) -> DataFrame:
    score_cols = {topic: f"score_{i}" for i, topic in enumerate(seed_counts)}
    personalization = (
        seeds.filter(F.col("topic").isin(*score_cols))
        .groupBy("id")
        .agg(
            *[
                (F.count_if(F.col("topic") == t) / seed_counts[t]).alias(score_cols[t])
                for t in score_cols
            ]
        )
    )
    scores = graph.named(
        _personalized_pagerank(graph, personalization, iterations, damping), "inner"
    )
    by_topic = F.map_from_arrays(F.lit(list(score_cols)), F.array(*score_cols.values()))
    unpivoted = graph.loop.finish(scores).select(
        F.explode(by_topic).alias("topic", "score"), "url"
    )
    return unpivoted.filter(F.col("score") > 0).select("topic", "url", "score")


def _personalized_pagerank(
    graph: LinkGraph, personalization: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run personalized PageRank for each teleport vector (column) in ``personalization``.

    Nodes that no score has reached yet have no row and send no messages.
    """
    score_cols = [name for name in personalization.columns if name != "id"]
    scores = checkpoint(personalization)
    teleports = scores.select(
        "id", *[(F.col(c) * teleport_probability(damping)).alias(c) for c in score_cols]
    )
    senders = graph.nodes.filter(F.size("targets") > 0).select("id", "targets")
    contributions = [
        (F.col(name) * damping / F.size("targets")).alias(name) for name in score_cols
    ]
    target_id = F.explode("targets").alias("id")
    totals = [F.sum(name).alias(name) for name in score_cols]
    for _ in range(iterations):
        messages = (
            senders.join(scores, "id")
            .select("targets", *contributions)
            .select(target_id, *score_cols)
        )
        scores = graph.loop.advance(
            messages.unionByName(teleports).groupBy("id").agg(*totals)
        )
    return scores
