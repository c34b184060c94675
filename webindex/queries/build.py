"""Index build queries: the four jobs, their reruns on stored tables, and end-to-end builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.operators.keywords import is_keyword_candidate
from webindex.operators.rank import TELEPORT_CONFIG
from webindex.plans import build
from webindex.plans.resumable_rank import rank_with_resume
from webindex.plans.stages import run_stages
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import load, get_table_path, with_link_lists
from webindex.sources.scratch import new_scratch_path


def clean_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the crawl into a page table with one fetched page per URL, plus links and degrees."""
    snapshot = build.clean_pages(
        spark, get_table_path(data_dir, "crawl"), new_scratch_path(spark, "pages")
    )
    return with_link_lists(snapshot.read())


CLEAN_CRAWL_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT url, title, content, out_degree, in_degree,
       {sql.link_list("outlinks")} AS outlinks, {sql.link_list("inlinks")} AS inlinks
FROM fetched"""


def merge_crawl_into_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a re-crawl into the stored pages, merging links and preserving ranks and keywords."""
    crawl_path = get_table_path(data_dir, "crawl")
    pages_path = get_table_path(data_dir, "page_store")
    result = build.merge_crawl(
        spark, crawl_path, pages_path, new_scratch_path(spark, "pages")
    )
    return with_link_lists(result.table.read()).join(result.report, "url")


MERGE_CRAWL_INTO_PAGES_SQL = f"""
WITH {sql.FETCHED_CTE}, {sql.MERGED_CTE}
SELECT * REPLACE ({sql.link_list("outlinks")} AS outlinks, {sql.link_list("inlinks")} AS inlinks)
FROM merged"""


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine PageRank iterations on the stored pages and return the new and stored ranks."""
    snapshot = build.rank_pages(
        spark, get_table_path(data_dir, "page_store"), new_scratch_path(spark, "pages")
    )
    stored_ranks_df = load(spark, data_dir, "page_store").select(
        "url", F.col("rank").alias("stored_rank"), F.lit(False).alias("inserted")
    )
    return (
        snapshot.read()
        .select("url", "rank")
        .join(stored_ranks_df, "url", "left")
        .fillna(True, "inserted")
    )


RANK_PAGES_SQL = f"""
WITH RECURSIVE {sql.rank_steps_cte("page_store", 9, sql.DEFAULT_RANK_EXPR)}
SELECT url, r.rank, s.rank AS stored_rank, s.url IS NULL AS inserted
FROM ranks r LEFT JOIN page_store s USING (url)"""


def rank_pages_teleport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations with teleportation, so that every stored page gets a rank."""
    pages_path = get_table_path(data_dir, "page_store")
    output_path = new_scratch_path(spark, "pages")
    return (
        build.rank_pages(spark, pages_path, output_path, TELEPORT_CONFIG)
        .read()
        .select("url", "rank")
    )


RANK_PAGES_TELEPORT_SQL = f"""
WITH RECURSIVE {sql.rank_steps_cte("page_store", 10, sql.TELEPORT_RANK_EXPR)}
SELECT * FROM ranks"""


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored page's keyword from its title and first inlink URL."""
    return _recompute_keywords(spark, data_dir, "url")


EXTRACT_KEYWORDS_SQL = f"""
SELECT url, coalesce({sql.URL_KEYWORD}, keyword) AS keyword, {sql.IS_KEYWORD_CANDIDATE} AS eligible
FROM page_store"""


def extract_anchor_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored page's keyword from its title and first inbound anchor text."""
    return _recompute_keywords(spark, data_dir, "anchor")


EXTRACT_ANCHOR_KEYWORDS_SQL = f"""
SELECT url, coalesce({sql.ANCHOR_KEYWORD}, keyword) AS keyword, {sql.IS_KEYWORD_CANDIDATE} AS eligible
FROM page_store"""


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the stored pages, mapping keyword to URL, rank and content."""
    pages_path = get_table_path(data_dir, "page_store")
    return build.index_pages(spark, pages_path, new_scratch_path(spark, "index")).read()


BUILD_INDEX_SQL = f"WITH {sql.postings('page_store')} SELECT * FROM postings"


def merge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored pages' postings into the stored index, leaving other postings unchanged."""
    pages_path = get_table_path(data_dir, "page_store")
    index_path = get_table_path(data_dir, "index_store")
    return build.merge_index(
        spark, pages_path, index_path, new_scratch_path(spark, "index")
    ).report


MERGE_INDEX_SQL = f"WITH {sql.postings('page_store')} {sql.UPSERT_POSTINGS_SQL}"


def crawl_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked keyword index from the crawl alone: clean, rank, keyword, index."""
    output_paths = new_scratch_path(spark, "pages"), new_scratch_path(spark, "index")
    return build.build_all(
        spark, get_table_path(data_dir, "crawl"), *output_paths
    ).read()


CRAWL_TO_INDEX_SQL = f"""
WITH RECURSIVE {sql.FETCHED_CTE}, {sql.rank_steps_cte("fetched", 9, sql.DEFAULT_RANK_EXPR)},
described AS (
    SELECT url, {sql.URL_KEYWORD} AS keyword, r.rank, content
    FROM fetched JOIN ranks r USING (url)),
{sql.postings("described")}
SELECT * FROM postings"""


def crawl_to_anchor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index using PageRank with teleportation and readable anchor-text keywords."""
    output_paths = new_scratch_path(spark, "pages"), new_scratch_path(spark, "index")
    return build.build_all(
        spark,
        get_table_path(data_dir, "crawl"),
        *output_paths,
        TELEPORT_CONFIG,
        "anchor",
    ).read()


CRAWL_TO_ANCHOR_INDEX_SQL = f"""
WITH RECURSIVE {sql.FETCHED_CTE}, {sql.rank_steps_cte("fetched", 10, sql.TELEPORT_RANK_EXPR)},
described AS (
    SELECT url, {sql.ANCHOR_KEYWORD} AS keyword, r.rank, content
    FROM fetched JOIN ranks r USING (url)),
{sql.postings("described")}
SELECT * FROM postings"""


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new crawl into the stored pages, re-rank them, and upsert their postings."""
    input_paths = [
        get_table_path(data_dir, table)
        for table in ("crawl", "page_store", "index_store")
    ]
    output_paths = new_scratch_path(spark, "pages"), new_scratch_path(spark, "index")
    return build.refresh_all(spark, *input_paths, *output_paths).report


REFRESH_INDEX_SQL = f"""
WITH RECURSIVE {sql.FETCHED_CTE}, {sql.MERGED_CTE}, {sql.rank_steps_cte("merged", 9, sql.DEFAULT_RANK_EXPR)},
described AS (
    SELECT url, coalesce({sql.URL_KEYWORD}, keyword) AS keyword, r.rank, content
    FROM merged JOIN ranks r USING (url)),
{sql.postings("described")}
{sql.UPSERT_POSTINGS_SQL}"""


def run_stages_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged build, stop after ranking, resume it, and return each stage's row counts."""
    crawl_path = get_table_path(data_dir, "crawl")
    build_dir = new_scratch_path(spark, "build")
    run_stages(spark, crawl_path, build_dir, stop_after="rank")
    return run_stages(spark, crawl_path, build_dir)


RUN_STAGES_WITH_RESTART_SQL = f"""
WITH {sql.FETCHED_CTE},
described AS (
    SELECT url, {sql.URL_KEYWORD} AS keyword, t.rank, content
    FROM fetched FULL JOIN (
        SELECT DISTINCT unnest(map_keys(outlinks)) AS url, 1 AS rank FROM fetched) t USING (url)),
{sql.postings("described")}
SELECT 'clean' AS stage, 1 AS attempt, (SELECT count(*) FROM crawl) AS rows_read,
       count(*) AS rows_written FROM fetched
UNION ALL SELECT 'rank', 1, (SELECT count(*) FROM fetched), count(rank) FROM described
UNION ALL SELECT 'keyword', 2, count(*), count(keyword) FROM described
UNION ALL SELECT 'index', 2, count(*), (SELECT count(*) FROM postings) FROM described"""


def rank_crawl_with_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on a cleaned crawl, stopping after four of nine iterations and then resuming."""
    pages_path = new_scratch_path(spark, "pages")
    ranks_path = new_scratch_path(spark, "ranks")
    fetched_df = build.clean_pages(
        spark, get_table_path(data_dir, "crawl"), pages_path
    ).read()
    checkpoint_ranks_df = rank_with_resume(
        spark, pages_path, ranks_path, stop_after=4
    ).read()
    final_ranks_df = rank_with_resume(spark, pages_path, ranks_path).read()
    return (
        final_ranks_df.join(
            checkpoint_ranks_df.withColumnRenamed("rank", "rank_at_stop"), "url"
        )
        .join(fetched_df.select("url", F.lit(True).alias("fetched")), "url", "left")
        .fillna(False, "fetched")
        .select("url", "fetched", "rank_at_stop", "rank")
    )


RANK_CRAWL_WITH_RESUME_SQL = f"""
WITH RECURSIVE {sql.FETCHED_CTE}, {sql.rank_steps_cte("fetched", 9, sql.DEFAULT_RANK_EXPR)}
SELECT url, url IN (SELECT url FROM fetched) AS fetched, s.rank AS rank_at_stop, r.rank
FROM ranks r JOIN steps s USING (url) WHERE s.step = 4"""


def _recompute_keywords(
    spark: SparkSession, data_dir: str, keyword_rule: str
) -> DataFrame:
    pages_path = get_table_path(data_dir, "page_store")
    output_path = new_scratch_path(spark, "pages")
    updated_df = build.renew_keywords(
        spark, pages_path, output_path, keyword_rule
    ).read()
    return updated_df.select("url", "keyword", is_keyword_candidate().alias("eligible"))
