"""Jobs that import tables from and export them to a wide-column store via cell dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex import schemas
from webindex.operators import cells
from webindex.operators.index import range_partition_and_sort, sort_index
from webindex.plans.update import UpdateResult
from webindex.sources.scratch import materialize
from webindex.sources.snapshots import Snapshot, publish, publishing
from webindex.sources.tables import scan_cells, scan_index, scan_pages


def import_crawl(spark: SparkSession, dump: str, output: str) -> Snapshot:
    """Import a cell dump of the crawler's table as a typed crawl table."""
    crawl_df = cells.dump_to_rows(scan_cells(spark, dump), cells.CRAWL_LAYOUT)
    return publish(crawl_df.select(*schemas.CRAWL_SCHEMA.names), output)


def import_pages(spark: SparkSession, dump: str, output: str) -> Snapshot:
    """Import a cell dump as a typed page table, including degrees, ranks and keywords."""
    pages_df = cells.cells_to_rows(
        cells.get_latest_cells(scan_cells(spark, dump)), cells.PAGE_LAYOUT
    )
    return publish(pages_df.select(*schemas.PAGES_SCHEMA.names), output)


def import_index(
    spark: SparkSession, dump: str, output: str, quarantine: str
) -> UpdateResult:
    """Import a cell dump of an index as postings, and quarantine malformed cells unchanged."""
    parsed = materialize(cells.cells_to_postings(scan_cells(spark, dump)))
    with publishing() as txn:
        rejected = parsed.filter(~F.col("valid")).select("keyword", "url", "value")
        txn.write(rejected, quarantine)
        postings = sort_index(
            parsed.filter("valid").select(*schemas.INDEX_SCHEMA.names)
        )
        return UpdateResult(txn.write(postings, output), parsed.drop("value"))


def export_pages(spark: SparkSession, pages: str, output: str) -> Snapshot:
    """Export the page table as cells, sorted for bulk loading."""
    return _publish_cells(
        cells.rows_to_cells(scan_pages(spark, pages), cells.PAGE_LAYOUT), output
    )


def export_index(spark: SparkSession, postings: str, output: str) -> Snapshot:
    """Export the index as cells in the search frontend's layout, sorted for bulk loading."""
    return _publish_cells(cells.postings_to_cells(scan_index(spark, postings)), output)


def clean_dump(spark: SparkSession, dump: str, output: str) -> Snapshot:
    """Clean a crawl cell dump and publish it directly as page table cells."""
    return _publish_cells(cells.clean_crawl_dump(scan_cells(spark, dump)), output)


def validate_dump(spark: SparkSession, dump: str, output: str, counts: str) -> Snapshot:
    """Publish the missing and undecodable cells of a crawl dump, with counts per problem type."""
    with publishing() as txn:
        invalid_cells = txn.write(
            cells.find_invalid_crawl_cells(scan_cells(spark, dump)), output
        )
        txn.write(invalid_cells.read().groupBy("problem").count(), counts)
    return invalid_cells


def _publish_cells(cells_df: DataFrame, output: str) -> Snapshot:
    return publish(range_partition_and_sort(cells_df, *cells.CELL_KEY_COLUMNS), output)
