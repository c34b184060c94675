"""Host-level reports: pages, ranks and cross-host links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webindex.functions.links import link_count, link_urls
from webindex.functions.urls import host_of
from webindex.operators.clean import filter_crawled
from webindex.operators.links import get_cross_host_links
from webindex.operators.skew import top_n_per_group

# HLL sketches with 2^13 registers have a standard error of about 1%, and are exact for small sets.
BACKLINK_SKETCH_BITS = 13


def summarize_hosts(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate URL, fetched page, indexed URL and link counts and rank statistics per host."""
    internal_links = F.filter(
        link_urls("outlinks"), lambda target: host_of(target) == F.col("host")
    )
    url_stats = _with_host(pages).select(
        "url",
        "host",
        "rank",
        F.col("title").isNotNull().alias("crawled"),
        link_count("outlinks").alias("links"),
        F.size(internal_links).alias("internal_links"),
    )
    indexed_urls = index.select("url", F.lit(True).alias("indexed")).distinct()
    return (
        url_stats.join(indexed_urls, "url", "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("urls"),
            F.count_if("crawled").alias("pages"),
            F.count("indexed").alias("indexed_urls"),
            F.sum("links").alias("links"),
            F.sum("internal_links").alias("internal_links"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("best_rank"),
        )
    )


def aggregate_host_links(pages: DataFrame) -> DataFrame:
    """Count links, distinct source and target pages, and reverse links per host pair."""
    host_columns = ("source_host", "target_host")
    host_edges = (
        get_cross_host_links(pages)
        .groupBy(*host_columns)
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("src").alias("source_pages"),
            F.count_distinct("dst").alias("target_pages"),
        )
    )
    pair_total = F.sum("links").over(
        Window.partitionBy(F.least(*host_columns), F.greatest(*host_columns))
    )
    return host_edges.withColumn("reverse_links", pair_total - F.col("links"))


def estimate_host_backlinks(pages: DataFrame) -> DataFrame:
    """Estimate the distinct external pages and hosts linking to each host using HyperLogLog."""
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(column, BACKLINK_SKETCH_BITS)).alias(
            name
        )
        for name, column in (("linking_pages", "src"), ("linking_hosts", "source_host"))
    ]
    return (
        get_cross_host_links(pages)
        .groupBy(F.col("target_host").alias("host"))
        .agg(*estimates)
    )


def get_top_pages_per_host(pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` fetched pages by rank for each host."""
    ranked_pages = _with_host(filter_crawled(pages)).filter(F.col("rank").isNotNull())
    top_pages = top_n_per_group(ranked_pages, "host", [F.desc("rank"), "url"], limit)
    return top_pages.select("host", "position", "url", "title", "rank")


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn("host", host_of("url")).filter(F.col("host").isNotNull())
