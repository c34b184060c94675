"""Crawl validation and table maintenance jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from webindex import schemas
from webindex.operators import upkeep
from webindex.operators.clean import LINK_MAP_COLUMNS, classify_crawl_rows
from webindex.operators.index import sort_index
from webindex.plans.update import UpdateResult
from webindex.reports import links
from webindex.sources.scratch import materialize
from webindex.sources.snapshots import publish, publishing
from webindex.sources.tables import scan_crawl, scan_index, scan_pages


def validate_crawl(
    spark: SparkSession, crawl: str, quarantine: str, counts: str
) -> UpdateResult:
    """Quarantine the full rows that cleaning rejects, and count and report all rows' verdicts."""
    is_rejected = F.col("verdict") != "kept"
    payload_cols = {
        name: F.when(is_rejected, F.col(name))
        for name in ("title", "content", *LINK_MAP_COLUMNS)
    }
    classified_df = materialize(
        classify_crawl_rows(scan_crawl(spark, crawl)).withColumns(payload_cols)
    )
    with publishing() as publication:
        quarantine_snapshot = publication.write(
            classified_df.filter(is_rejected), quarantine
        )
        publication.write(classified_df.groupBy("verdict").count(), counts)
    return UpdateResult(
        quarantine_snapshot,
        classified_df.select("row_key", "base_url", "verdict", "kept_row_key"),
    )


def prune_index(
    spark: SparkSession, postings: str, pages: str, output: str | None = None
) -> UpdateResult:
    """Delete postings that no longer match their page, and report each posting's verdict."""
    classified_df = upkeep.classify_postings(
        scan_index(spark, postings), scan_pages(spark, pages)
    )
    current_df = classified_df.filter(F.col("verdict") == "current").select(
        *schemas.INDEX_SCHEMA.names
    )
    return UpdateResult(
        publish(sort_index(current_df), output or postings),
        classified_df.drop("rank", "content"),
    )


def purge_gone(
    spark: SparkSession,
    crawl: str,
    pages: str,
    postings: str,
    pages_output: str | None = None,
    index_output: str | None = None,
) -> UpdateResult:
    """Atomically remove URLs with status gone from the page table, its link maps and the index.

    The report lists the degrees, removed links and posting count of each remaining page.
    """
    pages_df = scan_pages(spark, pages)
    index_df = scan_index(spark, postings)
    gone_urls_df = materialize(upkeep.find_gone_urls(scan_crawl(spark, crawl)))
    remaining_pages_df = upkeep.purge_pages(pages_df, gone_urls_df)
    with publishing() as publication:
        snapshot = publication.write(
            remaining_pages_df.select(*schemas.PAGES_SCHEMA.names),
            pages_output or pages,
        )
        remaining_postings_df = sort_index(
            upkeep.purge_postings(index_df, gone_urls_df)
        )
        publication.write(remaining_postings_df, index_output or postings)
    report_df = remaining_pages_df.join(
        index_df.groupBy("url").count(), "url", "left"
    ).select(
        "url",
        "out_degree",
        "in_degree",
        "outlinks_removed",
        "inlinks_removed",
        F.zeroifnull("count").alias("postings"),
    )
    return UpdateResult(snapshot, report_df)


def derive_inlinks(spark: SparkSession, pages: str, output: str) -> UpdateResult:
    """Publish inlinks derived from all outlinks, and reconcile them with the crawler's inlinks."""
    pages_df = scan_pages(spark, pages)
    snapshot = publish(links.derived_inlinks(pages_df), output)
    return UpdateResult(snapshot, links.reconcile_inlinks(pages_df, snapshot.read()))
