"""Reports on stored links: consistency, degrees and anchor text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webindex.functions.links import link_count
from webindex.functions.text import normal_anchor, or_empty
from webindex.operators.clean import filter_crawled
from webindex.operators.links import DIRECTIONS, explode_links, count_links_by_url
from webindex.operators.skew import (
    skew_join,
    get_shuffle_partitions,
    top_n_per_group,
    with_salt_counts,
)
from webindex.sources.scratch import materialize, save_with_metrics


def derived_inlinks(pages: DataFrame) -> DataFrame:
    """Derive (url, source_url, anchor) inlinks for the URLs in ``pages`` by inverting outlinks."""
    links = explode_links(pages).toDF("source_url", "url", "anchor")
    return skew_join(links, pages.select("url"), "url", "left_semi")


def reconcile_inlinks(pages: DataFrame, derived: DataFrame) -> DataFrame:
    """Reconcile crawler-supplied inlinks with those derived from outlinks."""
    supplied = explode_links(pages, "in").toDF("source_url", "url", "anchor")
    crawled = filter_crawled(pages).select(F.col("url").alias("source_url"))
    joined = _join_links_by_source(
        derived.select("source_url", "url", or_empty("anchor").alias("derived_anchor")),
        supplied.select(
            "source_url", "url", or_empty("anchor").alias("supplied_anchor")
        ),
        crawled,
    )
    state = (
        F.when(F.col("derived_anchor") == F.col("supplied_anchor"), "confirmed")
        .when(F.col("derived_anchor") != F.col("supplied_anchor"), "anchor_differs")
        .when(F.col("derived_anchor").isNotNull(), "not_supplied")
        .when(F.col("source_crawled"), "contradicted")
        .otherwise("unverifiable")
    )
    return joined.select(
        "url", "source_url", state.alias("state"), "derived_anchor", "supplied_anchor"
    )


def build_link_profiles(pages: DataFrame) -> DataFrame:
    """Return each page's inlink, outlink and reciprocal link counts, degree drift and graph role."""
    links_out = F.zeroifnull("sent")
    links_in = F.zeroifnull("received")
    self_links = F.zeroifnull("self_links")
    has_outlinks = links_out > self_links
    has_inlinks = links_in > self_links
    role = (
        F.when(has_outlinks & has_inlinks, "connected")
        .when(has_outlinks, "orphan")
        .when(has_inlinks, "dead_end")
        .otherwise("isolated")
    )
    return pages.join(count_links_by_url(explode_links(pages)), "url", "left").select(
        "url",
        links_out.alias("links_out"),
        links_in.alias("links_in"),
        (self_links > 0).alias("self_link"),
        (F.zeroifnull("returned") - self_links).alias("mutual_links"),
        (links_out - F.col("out_degree")).alias("degree_drift"),
        role.alias("role"),
    )


def compute_degree_distribution(pages: DataFrame) -> DataFrame:
    """Count nodes per direction and degree, along with the fraction having at least that degree."""
    partial_degrees = pages.select(
        "url", link_count("outlinks").alias("out"), F.lit(0).alias("in")
    ).union(explode_links(pages).select("dst", F.lit(0), F.lit(1)))
    histogram = (
        partial_degrees.groupBy("url")
        .agg(*[F.sum(direction).alias(direction) for direction in DIRECTIONS])
        .unpivot([], list(DIRECTIONS), "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("nodes"))
    )
    # m edges give at most about sqrt(2m) distinct degrees, so the window partitions stay small.
    window = Window.partitionBy("direction")
    cumulative_share = F.sum("nodes").over(window.orderBy(F.desc("degree"))) / F.sum(
        "nodes"
    ).over(window)
    return histogram.withColumn("share_at_least", cumulative_share)


def get_top_anchors(pages: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most frequent anchor texts for each target URL, excluding self-links."""
    anchor_counts = (
        explode_links(pages)
        .filter(F.col("src") != F.col("dst"))
        .groupBy(F.col("dst").alias("url"), normal_anchor("anchor").alias("anchor"))
        .agg(F.count("*").alias("links"))
        .filter(F.col("anchor").isNotNull())
    )
    order_by = [F.desc("links"), "anchor"]
    top_anchors = top_n_per_group(
        anchor_counts, "url", order_by, limit, anchored_links=F.sum("links")
    )
    return top_anchors.select("url", "position", "anchor", "links", "anchored_links")


def frequent_anchors(pages: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return (anchor, links, total_links) for anchors on at least ``min_share`` of anchored links.

    Counts are exact. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    anchors = (
        explode_links(pages).select(normal_anchor("anchor").alias("anchor")).dropna()
    )
    anchor_counts = anchors.groupBy("anchor").agg(F.count("*").alias("links"))
    counts, metrics = save_with_metrics(
        materialize, anchor_counts, total=F.sum("links")
    )
    counts = counts.withColumn("total_links", F.lit(metrics["total"]).cast("long"))
    return counts.filter(F.col("links") / F.col("total_links") >= min_share)


def _join_links_by_source(
    derived: DataFrame, supplied: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Full outer join derived and supplied links, adding ``source_crawled`` to the supplied ones.

    Regular joins would shuffle the supplied links twice, by source and by (source, target) pair.
    A window partitioned by source covers both join keys with a single shuffle and sort.
    """
    base_window = Window.partitionBy("piece_hash", "source_url").orderBy("url")
    pair_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    source_window = base_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = _union_and_partition_by_source(derived, supplied, crawled).select(
        "*",
        F.collect_list("derived_anchor").over(pair_window).alias("derived_anchors"),
        F.count("supplied_anchor").over(pair_window).alias("times_supplied"),
        F.count_if(_is_page_row())
        .over(source_window)
        .cast("int")
        .alias("times_crawled"),
    )
    is_supplied = F.isnotnull("supplied_anchor")
    is_derived_only = F.isnotnull("derived_anchor") & (F.col("times_supplied") == 0)
    anchors = F.when(is_supplied, F.col("derived_anchors")).otherwise(
        F.array("derived_anchor")
    )
    crawled_flags = F.when(
        is_supplied, F.array_repeat(F.lit(True), F.col("times_crawled"))
    )
    # Preserve join semantics: emit one row for each match of a supplied link.
    return (
        windowed.filter(is_supplied | is_derived_only)
        .withColumn("derived_anchor", F.explode_outer(anchors))
        .withColumn("source_crawled", F.explode_outer(crawled_flags))
    )


def _union_and_partition_by_source(
    derived: DataFrame, supplied: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Union the inputs and repartition by ``piece_hash``, the hash of the source URL and salt.

    A source's derived links all come from one row, but any number of pages may list it as an
    inlink. Such skewed sources are salted by ``url``, and their ``crawled`` rows are replicated
    to every salt bucket.
    """
    unioned = derived.unionByName(supplied, allowMissingColumns=True)
    unioned = unioned.unionByName(crawled, allowMissingColumns=True)
    all_salts = F.sequence(F.lit(0), F.col("pieces") - 1)
    row_salt = F.array(F.pmod(F.hash("url"), "pieces"))
    # Hashes sort faster than URLs but do not compress, so add the column after the shuffle.
    partition_hash = F.xxhash64("source_url", "piece")
    return (
        with_salt_counts(unioned, "source_url", counted=supplied)
        .withColumn(
            "piece", F.explode(F.when(_is_page_row(), all_salts).otherwise(row_salt))
        )
        # This shuffle replaces two, so double the partition count to keep tasks small.
        .repartition(2 * get_shuffle_partitions(unioned), partition_hash)
        .withColumn("piece_hash", partition_hash)
    )


def _is_page_row() -> Column:
    """Return a predicate matching unioned rows that represent a crawled page rather than a link."""
    return F.isnull("derived_anchor") & F.isnull("supplied_anchor")
