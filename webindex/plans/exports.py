"""Jobs that export the page table and the index for downstream systems."""

from pyspark.sql import SparkSession

from webindex.operators.index import (
    group_postings,
    range_partition_and_sort,
    group_postings_into_blocks,
    sort_index,
)
from webindex.operators.links import build_edge_table
from webindex.search.phrases import build_keyword_completions
from webindex.search.terms import term_index
from webindex.sources.snapshots import Snapshot, publish
from webindex.sources.tables import scan_index, scan_pages


def export_edges(spark: SparkSession, pages: str, output: str) -> Snapshot:
    """Export outlinks and inlinks as an edge table partitioned by ``direction``."""
    return publish(
        build_edge_table(scan_pages(spark, pages)), output, partition_by=["direction"]
    )


def export_sorted_index(spark: SparkSession, postings: str, output: str) -> Snapshot:
    """Export the index as sorted files with disjoint key ranges, so lookups skip most files."""
    return publish(sort_index(scan_index(spark, postings)), output)


def export_grouped_index(
    spark: SparkSession, postings: str, output: str, block_bytes: int | None = None
) -> Snapshot:
    """Export one record per keyword, or size-bounded blocks if ``block_bytes`` is set."""
    index_df = scan_index(spark, postings)
    grouped = (
        group_postings_into_blocks(index_df, block_bytes)
        if block_bytes
        else group_postings(index_df)
    )
    return publish(grouped, output)


def export_term_index(spark: SparkSession, pages: str, output: str) -> Snapshot:
    """Export the positional inverted index, sorted by term and URL."""
    return publish(
        range_partition_and_sort(term_index(scan_pages(spark, pages)), "term", "url"),
        output,
    )


def export_completions(spark: SparkSession, postings: str, output: str) -> Snapshot:
    """Export the autocomplete table that maps prefixes to keywords, sorted by prefix."""
    completions = build_keyword_completions(scan_index(spark, postings))
    return publish(range_partition_and_sort(completions, "prefix", "position"), output)
