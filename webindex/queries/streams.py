"""Streaming queries. Each replays a full archived log in micro-batches, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from webindex.operators.clean import LINK_MAP_COLUMNS
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import get_table_path
from webindex.sources.scratch import new_scratch_path
from webindex.streaming.links import DiscoveryStream, LinkStream
from webindex.streaming.monitoring import CellStream, FetchCountStream, HistoryStream
from webindex.streaming.pages import IndexStream, PageStream, RankStream
from webindex.streaming.replay import replay


def stream_clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming fetches and upsert them into the page table."""
    job = PageStream(
        spark, new_scratch_path(spark, "stream"), get_table_path(data_dir, "page_store")
    )
    return replay(job, get_table_path(data_dir, "fetch_log")).drop(*LINK_MAP_COLUMNS)


STREAM_CLEAN_PAGES_SQL = f"""
WITH {sql.VALID_FETCHES_CTE},
newest AS (
    SELECT url, coalesce(title, '') AS title, coalesce(content, '') AS content,
           {sql.map_size("outlinks")} AS out_degree, {sql.map_size("inlinks")} AS in_degree,
           fetch_id, fetched_at
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT url, coalesce(n.title, s.title) AS title, coalesce(n.content, s.content) AS content,
       coalesce(n.out_degree, s.out_degree) AS out_degree,
       coalesce(n.in_degree, s.in_degree) AS in_degree, rank, keyword, fetch_id, fetched_at
FROM page_store s FULL JOIN newest n USING (url)"""


def stream_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an edge table from incoming fetches, keeping each edge's latest anchor text."""
    return replay(
        LinkStream(spark, new_scratch_path(spark, "stream")),
        get_table_path(data_dir, "fetch_log"),
    )


STREAM_LINK_TABLE_SQL = f"""
WITH {sql.VALID_FETCHES_CTE},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM usable)
SELECT url AS src, e.key AS dst, arg_min(e.value, age) AS anchor, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS sightings, min(age) = 1 AS still_linked
FROM (SELECT url, fetched_at, age, unnest(map_entries(outlinks)) AS e FROM aged) GROUP BY ALL"""


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-fetched pages into the index as they arrive, using their last known rank."""
    store_paths = get_table_path(data_dir, "page_store"), get_table_path(
        data_dir, "index_store"
    )
    job = IndexStream(spark, new_scratch_path(spark, "stream"), *store_paths)
    return replay(job, get_table_path(data_dir, "fetch_log"))


STREAM_INDEX_UPDATES_SQL = f"""
WITH {sql.VALID_FETCHES_CTE},
newest AS (
    SELECT f.keyword, url, rank, coalesce(f.content, '') AS content, fetch_id
    FROM (SELECT *, {sql.trim(sql.URL_KEYWORD)} AS keyword FROM usable) f
    JOIN page_store USING (url) WHERE rank IS NOT NULL AND f.keyword <> ''
    QUALIFY row_number() OVER (
        PARTITION BY f.keyword, url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT * FROM newest
UNION ALL SELECT *, NULL FROM index_store ANTI JOIN newest USING (keyword, url)"""


def stream_crawl_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the crawler's cell writes and maintain the latest state of each crawl row."""
    return replay(
        CellStream(spark, new_scratch_path(spark, "stream")),
        get_table_path(data_dir, "crawl_cells"),
    )


STREAM_CRAWL_CELLS_SQL = f"""
WITH {sql.latest_cells_cte("crawl_cells")}
SELECT row_key, try(decode(url)) AS base_url, {sql.decode_int("code")} AS status,
       out_degree, in_degree, last_written_at,
       coalesce(status = 2 AND base_url <> '', false) AS fetched
FROM (SELECT row_key, any_value(value) FILTER (cell = 'f:bas') AS url,
             any_value(value) FILTER (cell = 'f:st') AS code,
             count_if(family = 'ol')::INT AS out_degree, count_if(family = 'il')::INT AS in_degree,
             max(written_at) AS last_written_at
      FROM cells GROUP BY row_key)"""


def stream_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving fetches by hour and outcome."""
    job = FetchCountStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, get_table_path(data_dir, "fetch_log"))


STREAM_FETCH_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       CASE WHEN status = 2 THEN 'fetched' WHEN status = 3 THEN 'gone'
            WHEN status IN (4, 5) THEN 'redirected' ELSE 'other' END AS outcome,
       count(DISTINCT fetch_id) AS fetches, count(DISTINCT nullif(base_url, '')) AS urls,
       count(DISTINCT fetch_id) FILTER (logged_at > fetched_at + INTERVAL 1 HOUR) AS late_fetches
FROM fetch_log WHERE fetched_at IS NOT NULL GROUP BY ALL"""


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new URLs in incoming outlinks and report whether they were fetched within 24 hours."""
    job = DiscoveryStream(
        spark, new_scratch_path(spark, "stream"), get_table_path(data_dir, "page_store")
    )
    return replay(job, get_table_path(data_dir, "fetch_log"))


STREAM_LINK_DISCOVERY_SQL = f"""
WITH {sql.VALID_FETCHES_CTE},
found AS (
    SELECT target AS url, fetched_at AS discovered_at, base_url AS discovered_on
    FROM (SELECT base_url, fetched_at, fetch_id, unnest(map_keys(outlinks)) AS target FROM usable)
    WHERE target NOT IN (SELECT url FROM page_store)
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY fetched_at, fetch_id) = 1)
SELECT *, (SELECT min(fetched_at) FROM usable
           WHERE usable.url = found.url
             AND fetched_at BETWEEN discovered_at AND discovered_at + INTERVAL 24 HOUR
          ) AS fetched_at
FROM found"""


def stream_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's version history (SCD Type 2) from repeated fetches."""
    job = HistoryStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, get_table_path(data_dir, "fetch_log"))


STREAM_CONTENT_CHANGES_SQL = f"""
WITH {sql.VALID_FETCHES_CTE},
marked AS (
    SELECT *, text IS DISTINCT FROM lag(text) OVER (
               PARTITION BY url ORDER BY fetched_at, fetch_id) AS opens
    FROM (SELECT *, [coalesce(title, ''), coalesce(content, '')] AS text FROM usable)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS run
    FROM marked)
SELECT url, run::INT AS version, any_value(text[1]) AS title, count(*) AS fetches,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY run) AS valid_to
FROM numbered GROUP BY url, run"""


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep ranks within 1% of their exact values as fetches update the link graph."""
    job = RankStream(
        spark, new_scratch_path(spark, "stream"), get_table_path(data_dir, "page_store")
    )
    return replay(job, get_table_path(data_dir, "fetch_log"))
