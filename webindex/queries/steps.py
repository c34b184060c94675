"""Individual steps of the four batch jobs, for inspecting a build's intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from webindex.functions import codecs, links, ranks, text
from webindex.operators import clean, index, keywords, rank
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import load, with_link_lists
from webindex.reports.ranks import compute_link_contributions

_LINK_LISTS = (
    f"{sql.link_list('outlinks')} AS outlinks, {sql.link_list('inlinks')} AS inlinks"
)


def scan_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl table with schema validation, as the jobs do."""
    return with_link_lists(load(spark, data_dir, "crawl"))


SCAN_CRAWL_SQL = f"SELECT * REPLACE ({_LINK_LISTS}) FROM crawl"


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page table with schema validation, as the jobs do."""
    return with_link_lists(load(spark, data_dir, "page_store"))


SCAN_PAGES_SQL = f"SELECT * REPLACE ({_LINK_LISTS}) FROM page_store"


def filter_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning: filter the crawl to successfully fetched rows."""
    return clean.filter_fetched(load(spark, data_dir, "crawl")).select(
        "row_key", "base_url"
    )


FILTER_FETCHED_SQL = "SELECT row_key, base_url FROM crawl WHERE status = 2"


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning: replace null titles and content with empty strings."""
    return clean.fill_missing_text(load(spark, data_dir, "crawl")).select(
        "row_key", "title", "content"
    )


FILL_TEXT_SQL = """
SELECT row_key, coalesce(title, '') AS title, coalesce(content, '') AS content FROM crawl"""


def rekey_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning: key each crawl row by its URL."""
    return clean.rekey_by_url(load(spark, data_dir, "crawl")).select(
        "url", "row_key", "status"
    )


REKEY_BY_URL_SQL = (
    "SELECT base_url AS url, row_key, status FROM crawl WHERE base_url <> ''"
)


def dedup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning: deduplicate fetched rows by URL."""
    fetched = clean.rekey_by_url(clean.filter_fetched(load(spark, data_dir, "crawl")))
    return clean.dedup_pages(fetched).select("url", "row_key", "title")


DEDUP_PAGES_SQL = """
SELECT DISTINCT ON (base_url) base_url AS url, row_key, title
FROM crawl WHERE status = 2 AND base_url <> '' ORDER BY row_key"""


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning: compute each crawl row's out-degree and in-degree."""
    with_degrees = clean.add_link_degrees(load(spark, data_dir, "crawl"))
    return with_degrees.select("row_key", "out_degree", "in_degree")


LINK_DEGREES_SQL = f"""
SELECT row_key, {sql.map_size("outlinks")} AS out_degree, {sql.map_size("inlinks")} AS in_degree
FROM crawl"""


def init_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: initialize each stored page's rank for the first iteration."""
    return rank.init_rank(load(spark, data_dir, "page_store")).select("url", "rank")


INIT_RANK_SQL = "SELECT url, coalesce(rank, 1) AS rank FROM page_store"


def rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: compute each stored page's rank contribution per outlink."""
    pages = rank.init_rank(load(spark, data_dir, "page_store"))
    return pages.select(
        "url", ranks.rank_contribution("rank", "out_degree").alias("share")
    )


RANK_SHARE_SQL = """
SELECT url, coalesce(rank, 1) / if(out_degree > 0, out_degree, 1) AS share FROM page_store"""


def scatter_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: compute each link's rank contribution in the first iteration."""
    return compute_link_contributions(load(spark, data_dir, "page_store"))


SCATTER_RANK_SQL = f"WITH {sql.SHARES_CTE} SELECT * FROM shares"


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: sum the first iteration's rank contributions per link target."""
    contributions = scatter_rank(spark, data_dir).withColumnRenamed("url", "id")
    return rank.sum_contributions(contributions).withColumnRenamed("id", "url")


SUM_CONTRIBUTIONS_SQL = f"""
WITH {sql.SHARES_CTE} SELECT url, sum(share) AS total FROM shares GROUP BY url"""


def damp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: apply damping to get each link target's rank after the first iteration."""
    return sum_contributions(spark, data_dir).select(
        "url", ranks.apply_damping("total").alias("rank")
    )


DAMP_SQL = f"WITH {sql.SHARES_CTE} SELECT url, 0.85 * sum(share) AS rank FROM shares GROUP BY url"


def upsert_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking: upsert the first iteration's ranks into the page table."""
    pages = rank.upsert_ranks(
        load(spark, data_dir, "page_store"), damp(spark, data_dir)
    )
    return pages.select("url", "title", "rank", "keyword")


UPSERT_RANKS_SQL = f"""
SELECT url, title, coalesce(r.rank, s.rank) AS rank, keyword
FROM page_store s FULL JOIN ({DAMP_SQL}) r USING (url)"""


def filter_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords: filter to stored pages with a title and at least one inlink."""
    pages = load(spark, data_dir, "page_store")
    return keywords.filter_keyword_candidates(pages).select("url", "title")


FILTER_KEYWORD_CANDIDATES_SQL = (
    f"SELECT url, title FROM page_store WHERE {sql.IS_KEYWORD_CANDIDATE}"
)


def first_inlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords: select the inlink URL and anchor text used to build each page's keyword."""
    return load(spark, data_dir, "page_store").select(
        "url",
        links.first_inlink("inlinks").alias("first_inlink"),
        links.first_anchor("inlinks").alias("first_anchor"),
    )


FIRST_INLINK_SQL = f"""
SELECT url, {sql.FIRST_INLINK} AS first_inlink, {sql.FIRST_ANCHOR} AS first_anchor
FROM page_store"""


def compose_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords: build both the URL-based and anchor-based keyword for each candidate."""
    return keywords.filter_keyword_candidates(
        load(spark, data_dir, "page_store")
    ).select(
        "url",
        keywords.url_keyword().alias("url_keyword"),
        keywords.anchor_keyword().alias("anchor_keyword"),
    )


COMPOSE_KEYWORD_SQL = f"""
SELECT url, {sql.URL_KEYWORD} AS url_keyword, {sql.ANCHOR_KEYWORD} AS anchor_keyword
FROM page_store WHERE {sql.IS_KEYWORD_CANDIDATE}"""


def upsert_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords: update the stored pages with keywords extracted from the new crawl."""
    new_keywords = keywords.extract_keywords(
        clean.clean_crawl(load(spark, data_dir, "crawl"))
    )
    pages = keywords.upsert_keywords(load(spark, data_dir, "page_store"), new_keywords)
    return pages.select("url", "keyword")


UPSERT_KEYWORDS_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT url, coalesce(fresh, keyword) AS keyword
FROM page_store LEFT JOIN (SELECT url, {sql.URL_KEYWORD} AS fresh FROM fetched) USING (url)"""


def filter_indexable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing: filter to stored pages with a non-null keyword and rank."""
    pages = load(spark, data_dir, "page_store")
    return index.filter_indexable(pages).select("url", "keyword", "rank")


FILTER_INDEXABLE_SQL = """
SELECT url, keyword, rank FROM page_store WHERE keyword IS NOT NULL AND rank IS NOT NULL"""


def trim_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing: return each stored keyword before and after trimming."""
    pages = load(spark, data_dir, "page_store")
    return pages.select("url", "keyword", text.trim_keyword("keyword").alias("trimmed"))


TRIM_KEYWORD_SQL = (
    f"SELECT url, keyword, {sql.trim('keyword')} AS trimmed FROM page_store"
)


def project_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing: project indexable pages to postings, including those with blank keywords."""
    return index.project_postings(
        index.filter_indexable(load(spark, data_dir, "page_store"))
    )


PROJECT_POSTINGS_SQL = f"""
SELECT {sql.trim("keyword")} AS keyword, url, rank, coalesce(content, '') AS content
FROM page_store WHERE keyword IS NOT NULL AND rank IS NOT NULL"""


def drop_blank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing: drop postings with blank keywords and return the remaining keys."""
    return index.drop_blank_keywords(project_postings(spark, data_dir)).select(
        "keyword", "url"
    )


DROP_BLANK_KEYWORDS_SQL = (
    f"WITH {sql.postings('page_store')} SELECT keyword, url FROM postings"
)


def posting_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing: encode the ``rank##content`` payload of each posting built from stored pages."""
    payload = codecs.posting_payload("rank", "content").alias("payload")
    return index.build_index(load(spark, data_dir, "page_store")).select(
        "keyword", "url", payload
    )


POSTING_PAYLOAD_SQL = f"""
WITH {sql.postings("page_store")}
SELECT keyword, url, {sql.payload("rank", "content")} AS payload FROM postings"""
