"""Index build jobs: the clean, rank, keyword and index stages, individually and end to end."""

from pyspark.sql import DataFrame, SparkSession

from webindex.operators import clean, index, keywords
from webindex.operators.rank import (
    DEFAULT_CONFIG,
    PageRankConfig,
    compute_ranks,
    pagerank,
    upsert_ranks,
)
from webindex.plans.update import UpdateResult
from webindex.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    validate_output_paths,
    publish,
    publishing,
)
from webindex.sources.tables import scan_crawl, scan_index, scan_pages

KEYWORD_RULES = {
    "url": keywords.extract_keywords,
    "anchor": keywords.extract_anchor_keywords,
}


def clean_pages(spark: SparkSession, crawl: str, output: str) -> Snapshot:
    """Publish the fetched pages of a crawl as a new page table."""
    return publish(clean.clean_crawl(scan_crawl(spark, crawl)), output)


def merge_crawl(
    spark: SparkSession, crawl: str, pages: str, output: str | None = None
) -> UpdateResult:
    """Upsert the fetched pages of a crawl into the page table and report each URL's action."""
    existing_pages = scan_pages(spark, pages)
    crawl_df = scan_crawl(spark, crawl)
    snapshot = publish(
        clean.upsert_pages(existing_pages, clean.clean_crawl(crawl_df)), output or pages
    )
    return UpdateResult(snapshot, clean.classify_page_upserts(existing_pages, crawl_df))


def rank_pages(
    spark: SparkSession,
    pages: str,
    output: str | None = None,
    rule: PageRankConfig = DEFAULT_CONFIG,
) -> Snapshot:
    """Run PageRank, warm-starting from the stored ranks, and publish the updated page table."""
    validate_output_paths(spark, output or pages)
    return publish(pagerank(scan_pages(spark, pages), rule), output or pages)


def renew_keywords(
    spark: SparkSession,
    pages: str,
    output: str | None = None,
    keyword_rule: str = "url",
) -> Snapshot:
    """Recompute the keyword of every eligible page and publish the updated page table."""
    return publish(
        KEYWORD_RULES[keyword_rule](scan_pages(spark, pages)), output or pages
    )


def index_pages(spark: SparkSession, pages: str, output: str) -> Snapshot:
    """Publish a new index, sorted by key, from the page table's keywords and ranks."""
    return publish(
        index.sort_index(index.build_index(scan_pages(spark, pages))), output
    )


def merge_index(
    spark: SparkSession, pages: str, postings: str, output: str | None = None
) -> UpdateResult:
    """Upsert the page table's postings into the index and report each posting's action."""
    existing_index = scan_index(spark, postings)
    pages_df = scan_pages(spark, pages)
    with publishing() as txn:
        return _write_merged_index(txn, existing_index, pages_df, output or postings)


def build_all(
    spark: SparkSession,
    crawl: str,
    pages_output: str,
    index_output: str,
    rule: PageRankConfig = DEFAULT_CONFIG,
    keyword_rule: str = "url",
) -> Snapshot:
    """Run a full build of the page table and the index from a crawl.

    The page text is shuffled once per table. Both tables are published in one transaction, and
    the index snapshot is returned.
    """
    validate_output_paths(spark, pages_output, index_output)
    with_keywords = KEYWORD_RULES[keyword_rule]
    ranked_pages = pagerank(clean.clean_crawl(scan_crawl(spark, crawl)), rule)
    with publishing() as txn:
        pages_df = txn.write(with_keywords(ranked_pages), pages_output).read()
        return txn.write(index.sort_index(index.build_index(pages_df)), index_output)


def refresh_all(
    spark: SparkSession,
    crawl: str,
    pages: str,
    postings: str,
    pages_output: str | None = None,
    index_output: str | None = None,
    rule: PageRankConfig = DEFAULT_CONFIG,
    keyword_rule: str = "url",
) -> UpdateResult:
    """Merge a new crawl into the page table and the index, and report each posting's action."""
    validate_output_paths(spark, pages_output or pages, index_output or postings)
    with_keywords = KEYWORD_RULES[keyword_rule]
    existing_pages = scan_pages(spark, pages)
    existing_index = scan_index(spark, postings)
    fetched_pages = clean.clean_crawl(scan_crawl(spark, crawl))
    ranks = compute_ranks(clean.upsert_pages(existing_pages, fetched_pages), rule)
    # Upsert ranks first so that both upserts share one shuffle of the existing page text.
    ranked_pages = clean.upsert_pages(
        upsert_ranks(existing_pages, ranks, complete=True), fetched_pages
    )
    with publishing() as txn:
        updated_pages = txn.write(
            with_keywords(ranked_pages), pages_output or pages
        ).read()
        return _write_merged_index(
            txn, existing_index, updated_pages, index_output or postings
        )


def _write_merged_index(
    txn: SnapshotTransaction, existing_index: DataFrame, pages: DataFrame, output: str
) -> UpdateResult:
    """Write the merged index, storing ``action`` only so the report needs no second join."""
    merged = index.upsert_index(existing_index, index.build_index(pages))
    snapshot = txn.write(index.sort_index(merged), output)
    report = snapshot.read()
    snapshot.schema = merged.drop("action").schema
    return UpdateResult(snapshot, report)
