"""Explode link maps into edge rows and aggregate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.urls import host_of

DIRECTIONS = ("out", "in")


def explode_links(pages: DataFrame, direction: str = "out") -> DataFrame:
    """Explode the pages' outlinks ('out') or inlinks ('in') into (src, dst, anchor) rows."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    page_col, neighbor_col = ("src", "dst") if direction == "out" else ("dst", "src")
    return pages.select(
        F.col("url").alias(page_col),
        F.explode(f"{direction}links").alias(neighbor_col, "anchor"),
    ).select("src", "dst", "anchor")


def build_edge_table(pages: DataFrame) -> DataFrame:
    """Union outlinks and inlinks into one edge table with a ``direction`` column."""
    outgoing, incoming = (
        explode_links(pages, direction).select(F.lit(direction).alias("direction"), "*")
        for direction in DIRECTIONS
    )
    return outgoing.unionByName(incoming)


def explode_links_with_hosts(pages: DataFrame) -> DataFrame:
    """Explode outlinks into (src, source_host, dst, anchor, target_host). Hosts may be null."""
    return (
        pages.select(
            F.col("url").alias("src"), host_of("url").alias("source_host"), "outlinks"
        )
        .select("src", "source_host", F.explode("outlinks").alias("dst", "anchor"))
        .withColumn("target_host", host_of("dst"))
    )


def get_cross_host_links(pages: DataFrame) -> DataFrame:
    """Return the outlinks whose source and target hosts differ."""
    return explode_links_with_hosts(pages).filter(
        F.col("source_host") != F.col("target_host")
    )


def count_links_by_host_pair(pages: DataFrame) -> DataFrame:
    """Return (src, dst, links) per host pair. Hosts may be null; each appears as a ``dst``."""
    links = explode_links_with_hosts(pages).select(
        "source_host", "target_host", F.lit(1)
    )
    page_hosts = pages.select(host_of("url").alias("host")).select(
        "host", "host", F.lit(0)
    )
    host_pairs = links.union(page_hosts).toDF("src", "dst", "links")
    return host_pairs.groupBy("src", "dst").agg(F.sum("links").alias("links"))


def count_links_by_url(links: DataFrame) -> DataFrame:
    """Count each URL's distinct ``sent``, ``received``, ``returned`` (mutual) and self-links."""
    endpoints = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias(
        "high"
    )
    pairs = links.groupBy(*endpoints).agg(
        F.bool_or(F.col("src") <= F.col("dst")).alias("upward"),
        F.bool_or(F.col("src") >= F.col("dst")).alias("downward"),
    )

    def select_by_endpoint(low_col: str, high_col: str) -> Column:
        return F.when(F.col("url") == F.col("low"), F.col(low_col)).otherwise(
            F.col(high_col)
        )

    return (
        pairs.withColumn("url", F.explode(F.array_distinct(F.array("low", "high"))))
        .groupBy("url")
        .agg(
            F.count_if(select_by_endpoint("upward", "downward")).alias("sent"),
            F.count_if(select_by_endpoint("downward", "upward")).alias("received"),
            F.count_if(F.col("upward") & F.col("downward")).alias("returned"),
            F.count_if(F.col("low") == F.col("high")).alias("self_links"),
        )
    )
