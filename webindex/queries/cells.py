"""Queries that convert the crawl, pages and index between cell dumps and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.functions.codecs import decode_text
from webindex.plans import cells
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import get_table_path, with_link_lists
from webindex.sources.scratch import new_scratch_path


def clean_crawl_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a crawl cell dump and write the result directly as page table cells."""
    dump_path = get_table_path(data_dir, "crawl_cells")
    return cells.clean_dump(
        spark, dump_path, new_scratch_path(spark, "page-cells")
    ).read()


CLEAN_CRAWL_CELLS_SQL = rf"""
WITH {sql.latest_cells_cte("crawl_cells")},
winners AS (
    SELECT row_key, try(decode(url)) AS url, title, content, oln, iln
    FROM (SELECT row_key, any_value(value) FILTER (cell = 'f:bas') AS url,
                 any_value(value) FILTER (cell = 'p:t') AS title,
                 any_value(value) FILTER (cell = 'p:c') AS content,
                 count_if(family = 'ol')::INT AS oln, count_if(family = 'il')::INT AS iln
          FROM cells GROUP BY row_key
          HAVING bool_or(cell = 'f:st' AND value = '\x00\x00\x00\x02'::BLOB)) wide
    WHERE try(decode(wide.url)) <> ''
    QUALIFY row_number() OVER (PARTITION BY wide.url ORDER BY row_key) = 1)
SELECT url AS row_key, family, qualifier, value
FROM winners JOIN cells USING (row_key) WHERE family IN ('ol', 'il')
UNION ALL SELECT url, 'page', 't', coalesce(title, ''::BLOB) FROM winners
UNION ALL SELECT url, 'page', 'c', coalesce(content, ''::BLOB) FROM winners
UNION ALL SELECT url, 'page', 'oln', oln::BIT::BLOB FROM winners
UNION ALL SELECT url, 'page', 'iln', iln::BIT::BLOB FROM winners"""


def import_crawl_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a versioned cell dump of the crawler's table as typed crawl rows."""
    dump_path = get_table_path(data_dir, "crawl_cells")
    return with_link_lists(
        cells.import_crawl(spark, dump_path, new_scratch_path(spark, "crawl")).read()
    )


def import_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a page table cell dump as typed page rows, ready for a warm start."""
    dump_path = get_table_path(data_dir, "page_cells")
    return with_link_lists(
        cells.import_pages(spark, dump_path, new_scratch_path(spark, "pages")).read()
    )


def import_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an index cell dump as postings, and report which values could not be parsed."""
    output_paths = new_scratch_path(spark, "index"), new_scratch_path(
        spark, "quarantine"
    )
    return cells.import_index(
        spark, get_table_path(data_dir, "index_cells"), *output_paths
    ).report


def export_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored pages into sorted binary cells for a bulk load."""
    pages_path = get_table_path(data_dir, "page_store")
    return cells.export_pages(
        spark, pages_path, new_scratch_path(spark, "page-cells")
    ).read()


EXPORT_PAGE_CELLS_SQL = """
SELECT * FROM (
    SELECT url AS row_key, 'page' AS family,
           unnest(['t', 'c', 'key', 'oln', 'iln', 'rank']) AS qualifier,
           unnest([encode(title), encode(content), encode(keyword), out_degree::BIT::BLOB,
                   in_degree::BIT::BLOB, rank::BIT::BLOB]) AS value
    FROM page_store) WHERE value IS NOT NULL
UNION ALL
SELECT url, family, e.key, encode(coalesce(e.value, ''))
FROM (SELECT url, 'ol' AS family, unnest(map_entries(outlinks)) AS e FROM page_store
      UNION ALL SELECT url, 'il', unnest(map_entries(inlinks)) FROM page_store)"""


def export_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored index as one row per keyword with one ``rank##content`` cell per URL."""
    index_path = get_table_path(data_dir, "index_store")
    cells_df = cells.export_index(
        spark, index_path, new_scratch_path(spark, "index-cells")
    ).read()
    return cells_df.withColumn("payload", decode_text(F.col("value"))).drop("value")


EXPORT_INDEX_CELLS_SQL = f"""
SELECT keyword AS row_key, 'page' AS family, url AS qualifier,
       {sql.payload("rank", "content")} AS payload
FROM index_store"""


def validate_crawl_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and undecodable cells of a crawl dump before it is loaded."""
    output_paths = new_scratch_path(spark, "findings"), new_scratch_path(
        spark, "counts"
    )
    return cells.validate_dump(
        spark, get_table_path(data_dir, "crawl_cells"), *output_paths
    ).read()


VALIDATE_CRAWL_CELLS_SQL = f"""
WITH {sql.latest_cells_cte("crawl_cells")}
SELECT row_key, family, qualifier,
       CASE WHEN cell = 'f:st' AND octet_length(value) <> 4 THEN 'bad_width'
            WHEN cell = 'f:bas' AND octet_length(value) = 0 THEN 'empty'
            WHEN (cell IN ('f:bas', 'p:t', 'p:c') OR family IN ('ol', 'il'))
                 AND try(decode(value)) IS NULL THEN 'bad_utf8' END AS problem,
       octet_length(value)::INT AS value_bytes
FROM cells WHERE problem IS NOT NULL
UNION ALL
SELECT row_key, 'f', qualifier, 'missing', NULL
FROM (SELECT row_key, unnest(['st', 'bas']) AS qualifier FROM cells
      EXCEPT SELECT row_key, qualifier FROM cells WHERE family = 'f')"""
