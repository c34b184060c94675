"""Find and purge records that upserts never delete: stale postings and pages that are gone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import remove_links
from webindex.functions.text import trim_keyword
from webindex.operators.clean import rekey_by_url
from webindex.operators.links import DIRECTIONS, build_edge_table
from webindex.operators.skew import skew_join
from webindex.schemas import STATUS_FETCHED, STATUS_GONE, REDIRECT_STATUSES


def classify_postings(index: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each posting's ``current_keyword`` and a ``verdict``: 'current' or why it is stale."""
    current_pages = pages.select(
        "url",
        F.col("rank").isNotNull().alias("ranked"),
        F.nullif(trim_keyword("keyword"), F.lit("")).alias("current_keyword"),
    )
    verdict = (
        F.when(F.col("ranked").isNull(), "page_missing")
        .when(~F.col("ranked"), "no_rank")
        .when(F.col("current_keyword").isNull(), "no_keyword")
        .when(F.col("current_keyword") != F.col("keyword"), "keyword_changed")
        .otherwise("current")
    )
    return skew_join(index, current_pages, "url", "left").select(
        *index.columns, verdict.alias("verdict"), "current_keyword"
    )


def get_url_states(crawl: DataFrame) -> DataFrame:
    """Return each attempted URL's ``state``, by precedence: 'fetched', 'gone', 'redirected'."""
    min_status = F.min("status")
    state = F.when(min_status == STATUS_FETCHED, "fetched").when(
        min_status == STATUS_GONE, "gone"
    )
    return (
        rekey_by_url(
            crawl.filter(
                F.col("status").isin(STATUS_FETCHED, STATUS_GONE, *REDIRECT_STATUSES)
            )
        )
        .groupBy("url")
        .agg(state.otherwise("redirected").alias("state"))
    )


def find_gone_urls(crawl: DataFrame) -> DataFrame:
    """Return the URLs that the crawler reports as gone and has not fetched under any row key."""
    return get_url_states(crawl).filter(F.col("state") == "gone").select("url")


def purge_pages(pages: DataFrame, gone_urls: DataFrame) -> DataFrame:
    """Remove gone URLs from the page table, along with all links to or from them.

    Degrees are recomputed for modified link maps; ``outlinks_removed`` and ``inlinks_removed``
    count the deleted entries. Only link URLs are joined with ``gone_urls``, so each collected
    list is bounded by its page's link count.
    """
    is_outgoing = F.col("direction") == "out"
    page_links = build_edge_table(pages).select(
        "direction",
        F.when(is_outgoing, F.col("src")).otherwise(F.col("dst")).alias("page"),
        F.when(is_outgoing, F.col("dst")).otherwise(F.col("src")).alias("url"),
    )
    dead_links = (
        skew_join(page_links, gone_urls, "url", "left_semi")
        .groupBy("page")
        .agg(
            *[
                F.collect_list(
                    F.when(F.col("direction") == direction, F.col("url"))
                ).alias(f"{direction}_lost")
                for direction in DIRECTIONS
            ]
        )
        .withColumnRenamed("page", "url")
    )
    purged = pages.join(gone_urls, "url", "left_anti").join(dead_links, "url", "left")
    for direction in DIRECTIONS:
        purged = _remove_purged_links(
            purged, f"{direction}links", f"{direction}_degree", f"{direction}_lost"
        )
    return purged


def purge_postings(index: DataFrame, gone_urls: DataFrame) -> DataFrame:
    """Remove the postings of gone URLs from the index."""
    return skew_join(index, gone_urls, "url", "left_anti").select(*index.columns)


def _remove_purged_links(
    pages: DataFrame, links_col: str, degree_col: str, purged_col: str
) -> DataFrame:
    num_removed = F.coalesce(F.array_size(purged_col), F.lit(0))
    return pages.withColumns(
        {
            links_col: F.when(
                num_removed > 0, remove_links(links_col, purged_col)
            ).otherwise(F.col(links_col)),
            degree_col: F.when(
                num_removed > 0, F.size(links_col) - num_removed
            ).otherwise(F.col(degree_col)),
            f"{links_col}_removed": num_removed,
        }
    ).drop(purged_col)
