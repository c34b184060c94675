"""Build the inverted index from pages, with one (keyword, url, rank, content) row per posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions.text import or_empty, trim_keyword
from webindex.operators.clean import upsert_action
from webindex.operators.skew import with_window_columns, skew_join

POSTING_KEY = ["keyword", "url"]


def filter_indexable(pages: DataFrame) -> DataFrame:
    """Return the pages that have both a keyword and a rank."""
    return pages.filter(F.col("keyword").isNotNull() & F.col("rank").isNotNull())


def project_postings(pages: DataFrame, *keep: str) -> DataFrame:
    """Return one posting per page, keyed by its entire trimmed keyword phrase."""
    return pages.select(
        trim_keyword("keyword").alias("keyword"),
        "url",
        "rank",
        or_empty("content").alias("content"),
        *keep,
    )


def drop_blank_keywords(postings: DataFrame) -> DataFrame:
    """Drop postings with an empty keyword."""
    return postings.filter(F.col("keyword") != "")


def build_index(pages: DataFrame, *keep: str) -> DataFrame:
    """Build postings for all indexable pages, including any extra columns listed in ``keep``."""
    return drop_blank_keywords(project_postings(filter_indexable(pages), *keep))


def upsert_index(stored: DataFrame, postings: DataFrame) -> DataFrame:
    """Upsert postings by keyword and URL, recording the ``action`` taken. Nothing is deleted."""
    action = upsert_action(F.col("old.rank").isNotNull(), F.col("new.rank").isNotNull())
    return (
        stored.alias("old")
        .join(postings.alias("new"), POSTING_KEY, "full")
        .select(
            *POSTING_KEY,
            F.coalesce("new.rank", "old.rank").alias("rank"),
            F.coalesce("new.content", "old.content").alias("content"),
            action.alias("action"),
        )
    )


def range_partition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort rows so that output files are sorted and have disjoint key ranges."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def sort_index(postings: DataFrame) -> DataFrame:
    """Sort the index by keyword and URL. A hot keyword may span several files."""
    return range_partition_and_sort(postings, *POSTING_KEY)


def add_posting_positions(postings: DataFrame) -> DataFrame:
    """Return each posting's keyword, URL and rank, with its global ``position`` in the index."""
    numbered = with_window_columns(
        postings.select(*POSTING_KEY, "rank"), None, POSTING_KEY
    )
    return numbered.drop("group_size")


def group_postings(postings: DataFrame) -> DataFrame:
    """Return one (keyword, page_count, best_rank, postings) row per keyword.

    Each posting list is sorted by URL. Spark limits a row to 2 GB, so use
    :func:`group_postings_into_blocks` if a keyword may exceed that.
    """
    return postings.groupBy("keyword").agg(
        *_keyword_aggregates(), _collect_sorted_postings()
    )


def group_postings_into_blocks(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Like :func:`group_postings`, but return one row per ``block`` of about ``block_bytes``.

    Concatenating a keyword's lists in ``block`` order gives its full sorted posting list, and every
    row includes the keyword-level totals. No single task or record holds all pages of a hot keyword.
    """
    with_size = postings.withColumn(
        "size", F.octet_length("url") + F.octet_length("content")
    )
    block = F.floor((F.col("running_size") - F.col("size")) / block_bytes).alias(
        "block"
    )
    with_running_size = with_window_columns(
        with_size, "keyword", ["url"], sums=["size"]
    )
    blocks = with_running_size.groupBy("keyword", block).agg(_collect_sorted_postings())
    totals = postings.groupBy("keyword").agg(*_keyword_aggregates())
    return skew_join(blocks, totals, "keyword").select(
        *totals.columns, "block", "postings"
    )


def _keyword_aggregates() -> list[Column]:
    return [F.count("*").alias("page_count"), F.max("rank").alias("best_rank")]


def _collect_sorted_postings() -> Column:
    return F.sort_array(F.collect_list(F.struct("url", "rank", "content"))).alias(
        "postings"
    )
