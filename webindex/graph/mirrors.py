"""Detect mirror sites: pairs of hosts that link to nearly the same external URLs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.operators.links import get_cross_host_links
from webindex.operators.skew import skew_join
from webindex.sources.scratch import materialize

BANDS = 48
# Maximum probability that a pair exactly at the similarity threshold matches in no LSH band.
FALSE_NEGATIVE_RATE = 0.005
HOSTS_PER_BLOCK = 128


def mirror_hosts(
    pages: DataFrame, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Return (host_a, host_b, shared_targets, similarity) for pairs at or above the threshold.

    Similarity is the exact Jaccard index of the hosts' external target sets. Hosts with identical
    sets are always matched, and are deduplicated to one representative for comparison with others.
    Other candidates come from MinHash LSH, with a false negative rate of at most 1 in 200.
    """
    links = materialize(
        get_cross_host_links(pages)
        .select(F.col("source_host").alias("host"), "dst")
        .distinct()
    )
    hosts = materialize(_with_representatives(links, min_targets))
    representatives = hosts.filter(F.col("host") == F.col("representative"))
    target_sets = skew_join(links, representatives.select("host"), "host", "left_semi")

    union_size = F.col("a_size") + F.col("b_size") - F.col("shared_targets")
    similar_pairs = (
        _count_shared_targets(candidate_pairs(target_sets, threshold), links)
        .select(
            "a",
            "b",
            "shared_targets",
            (F.col("shared_targets") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    group_pairs = similar_pairs.union(
        representatives.select("host", "host", "size", F.lit(1.0))
    )
    pairs = _expand_member_pairs(
        group_pairs, hosts.select("representative", "host").toDF("group", "member")
    )
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("host_a"),
        F.greatest("one", "other").alias("host_b"),
        "shared_targets",
        "similarity",
    )


def candidate_pairs(target_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (a, a_size, b, b_size) for hosts that match in an LSH band, with a_size <= b_size.

    ``target_sets`` contains one (host, dst) row per host and target.
    """
    min_band_match_prob = 1 - FALSE_NEGATIVE_RATE ** (1 / BANDS)
    rows_per_band = max(
        1, math.floor(math.log(min_band_match_prob) / math.log(min(threshold, 0.9)))
    )
    minhashes = [
        F.min(F.xxhash64("band", F.lit(row), "target")) for row in range(rows_per_band)
    ]
    member = F.struct(F.count("*").alias("size"), "host").alias("member")
    buckets = materialize(
        target_sets.select("host", F.xxhash64("dst").alias("target"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .groupBy("host", "band")
        .agg(F.xxhash64(*minhashes).alias("group"), member)
        .select("group", "member")
    )
    shared_buckets = (
        buckets.groupBy("group")
        .count()
        .filter("count > 1")
        .selectExpr("group a", "group b")
    )
    members = materialize(
        skew_join(buckets, shared_buckets.selectExpr("a AS group"), "group")
    )
    return (
        _expand_member_pairs(shared_buckets, members)
        .filter(
            (F.col("one") < F.col("other"))
            & (F.col("one.size") / F.col("other.size") >= threshold)
        )
        .selectExpr(
            "one.host a", "one.size a_size", "other.host b", "other.size b_size"
        )
        .distinct()
    )


def _with_representatives(links: DataFrame, min_targets: int) -> DataFrame:
    """Return (host, size, representative), with one representative per target set fingerprint."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "dst")) for seed in (1, 2)]
    hosts = (
        links.groupBy("host")
        .agg(F.count("*").alias("size"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("size") >= min_targets)
    )
    representatives = hosts.groupBy("fingerprint").agg(
        F.min("host").alias("representative")
    )
    return skew_join(hosts, representatives, "fingerprint").drop("fingerprint")


def _expand_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each group pair (a, b) to the cross product of its members, as ``one`` and ``other``.

    Groups are split into blocks, and block pairs are repartitioned before being exploded, so the
    work for a large group is distributed across many tasks.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / HOSTS_PER_BLOCK).alias("blocks")
    )
    blocks = (
        skew_join(members, block_counts, "group")
        .groupBy("group", F.pmod(F.xxhash64("member"), "blocks"))
        .agg(F.collect_list("member"))
    )
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_blocks = skew_join(blocks.toDF("a", "a_block", "ones"), pairs, "a")
    return (
        skew_join(left_blocks, blocks.toDF("b", "b_block", "others"), "b")
        .repartition(partitions, "a", "a_block", "b", "b_block")
        .select(*pairs.columns, "others", F.explode("ones").alias("one"))
        .select(*pairs.columns, "one", F.explode("others").alias("other"))
    )


def _count_shared_targets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Count each pair's shared targets by looking up the smaller target set in the larger one."""
    probes = skew_join(links.toDF("a", "dst"), candidates, "a")
    return (
        probes.join(links.toDF("b", "dst"), ["b", "dst"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_targets"))
    )
