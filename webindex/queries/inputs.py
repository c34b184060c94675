"""Helpers for loading the standard tables from a data directory and formatting query results."""

from pyspark.sql import DataFrame, SparkSession

from webindex import schemas
from webindex.functions.links import sorted_link_entries
from webindex.operators.clean import LINK_MAP_COLUMNS
from webindex.sources.tables import read_table, scan_pages

TABLE_SCHEMAS = {
    "crawl": schemas.CRAWL_SCHEMA,
    "page_store": schemas.PAGES_SCHEMA,
    "index_store": schemas.INDEX_SCHEMA,
    "crawl_cells": schemas.CELLS_SCHEMA,
    "page_cells": schemas.CELLS_SCHEMA,
    "index_cells": schemas.CELLS_SCHEMA,
    "fetch_log": schemas.FETCH_LOG_SCHEMA,
    "search_log": schemas.SEARCH_LOG_SCHEMA,
    "start_urls": schemas.START_URLS_SCHEMA,
    "page_reviews": schemas.PAGE_REVIEWS_SCHEMA,
    "judgments": schemas.JUDGMENTS_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard table and validate its schema."""
    path = get_table_path(data_dir, table_name)
    if table_name == "page_store":
        return scan_pages(spark, path)
    return read_table(spark, path, TABLE_SCHEMAS[table_name])


def with_link_lists(df: DataFrame) -> DataFrame:
    """Convert both link map columns to arrays of entries sorted by URL."""
    return df.withColumns(
        {name: sorted_link_entries(name) for name in LINK_MAP_COLUMNS}
    )
