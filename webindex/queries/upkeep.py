"""Queries for crawl validation, table maintenance and exports to downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from webindex.operators.index import add_posting_positions
from webindex.plans import exports, upkeep
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import get_table_path
from webindex.sources.scratch import new_scratch_path


def validate_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning keeps or quarantines each crawl row, with the rejection reason."""
    output_paths = new_scratch_path(spark, "quarantine"), new_scratch_path(
        spark, "counts"
    )
    return upkeep.validate_crawl(
        spark, get_table_path(data_dir, "crawl"), *output_paths
    ).report


VALIDATE_CRAWL_SQL = """
SELECT row_key, base_url,
       CASE WHEN status IS NULL THEN 'no_status' WHEN status <> 2 THEN 'not_fetched'
            WHEN coalesce(base_url, '') = '' THEN 'no_url'
            WHEN row_key > lowest THEN 'duplicate' ELSE 'kept' END AS verdict,
       CASE WHEN status = 2 AND base_url <> '' THEN lowest END AS kept_row_key
FROM (SELECT *, min(row_key) OVER (PARTITION BY base_url, status) AS lowest FROM crawl)"""


def prune_stale_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete postings whose page is missing, unranked or no longer has that keyword."""
    index_path = get_table_path(data_dir, "index_store")
    pages_path = get_table_path(data_dir, "page_store")
    return upkeep.prune_index(
        spark, index_path, pages_path, new_scratch_path(spark, "index")
    ).report


PRUNE_STALE_POSTINGS_SQL = f"""
SELECT i.keyword, url,
       CASE WHEN p.url IS NULL THEN 'page_missing' WHEN p.rank IS NULL THEN 'no_rank'
            WHEN current_keyword IS NULL THEN 'no_keyword'
            WHEN current_keyword <> i.keyword THEN 'keyword_changed' ELSE 'current' END AS verdict,
       current_keyword
FROM index_store i LEFT JOIN (
    SELECT url, rank, nullif({sql.trim("keyword")}, '') AS current_keyword
    FROM page_store) p USING (url)"""


def purge_gone_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete pages with crawl status "gone" from the page table, link maps and index."""
    input_paths = [
        get_table_path(data_dir, table)
        for table in ("crawl", "page_store", "index_store")
    ]
    output_paths = new_scratch_path(spark, "pages"), new_scratch_path(spark, "index")
    return upkeep.purge_gone(spark, *input_paths, *output_paths).report


PURGE_GONE_PAGES_SQL = f"""
WITH gone AS (
    SELECT coalesce(list(base_url), []) AS urls
    FROM (SELECT base_url FROM crawl WHERE status = 3 AND base_url <> ''
          EXCEPT SELECT base_url FROM crawl WHERE status = 2)),
staying AS (
    SELECT p.*, coalesce(len(list_intersect(map_keys(outlinks), urls)), 0)::INT AS lost_out,
           coalesce(len(list_intersect(map_keys(inlinks), urls)), 0)::INT AS lost_in
    FROM page_store p, gone WHERE NOT list_contains(urls, url))
SELECT url, if(lost_out > 0, {sql.map_size("outlinks")} - lost_out, out_degree) AS out_degree,
       if(lost_in > 0, {sql.map_size("inlinks")} - lost_in, in_degree) AS in_degree,
       lost_out AS outlinks_removed, lost_in AS inlinks_removed,
       (SELECT count(*) FROM index_store i WHERE i.url = staying.url) AS postings
FROM staying"""


def reconcile_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile crawler-supplied inlinks, which keywords depend on, with the inverted outlinks."""
    pages_path = get_table_path(data_dir, "page_store")
    return upkeep.derive_inlinks(
        spark, pages_path, new_scratch_path(spark, "inlinks")
    ).report


RECONCILE_INLINKS_SQL = f"""
WITH {sql.LINKS_CTE},
derived AS (
    SELECT dst AS url, src AS source_url, coalesce(anchor, '') AS derived_anchor
    FROM links WHERE dst IN (SELECT url FROM page_store)),
supplied AS (
    SELECT url, e.key AS source_url, coalesce(e.value, '') AS supplied_anchor
    FROM (SELECT url, unnest(map_entries(inlinks)) AS e FROM page_store))
SELECT url, source_url,
       CASE WHEN supplied_anchor IS NULL THEN 'not_supplied'
            WHEN derived_anchor = supplied_anchor THEN 'confirmed'
            WHEN derived_anchor IS NOT NULL THEN 'anchor_differs'
            WHEN source_url IN (SELECT url FROM page_store WHERE title IS NOT NULL)
            THEN 'contradicted' ELSE 'unverifiable' END AS state,
       derived_anchor, supplied_anchor
FROM derived FULL JOIN supplied USING (url, source_url)"""


def export_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored pages' outlink and inlink maps into an edge table."""
    pages_path = get_table_path(data_dir, "page_store")
    return exports.export_edges(
        spark, pages_path, new_scratch_path(spark, "edges")
    ).read()


EXPORT_LINKS_SQL = """
SELECT 'out' AS direction, url AS src, unnest(map_keys(outlinks)) AS dst,
       unnest(map_values(outlinks)) AS anchor FROM page_store
UNION ALL
SELECT 'in', unnest(map_keys(inlinks)), url, unnest(map_values(inlinks)) FROM page_store"""


def group_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored index into one posting list per keyword."""
    index_path = get_table_path(data_dir, "index_store")
    return exports.export_grouped_index(
        spark, index_path, new_scratch_path(spark, "grouped-index")
    ).read()


GROUP_POSTINGS_SQL = """
SELECT keyword, count(*) AS page_count, max(rank) AS best_rank,
       list({'url': url, 'rank': rank, 'content': content} ORDER BY url) AS postings
FROM index_store GROUP BY keyword"""


def sort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index globally sorted by key, and number its postings in that order."""
    index_path = get_table_path(data_dir, "index_store")
    sorted_index = exports.export_sorted_index(
        spark, index_path, new_scratch_path(spark, "index")
    )
    return add_posting_positions(sorted_index.read())


SORT_INDEX_SQL = """
SELECT keyword, url, rank, row_number() OVER (ORDER BY keyword, url) AS position FROM index_store"""
