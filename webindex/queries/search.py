"""Batch search queries over the search log, and search quality evaluation."""

from pyspark.sql import DataFrame, SparkSession

from webindex.plans import exports
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import load, get_table_path
from webindex.search import evaluation, phrases, terms
from webindex.sources.scratch import new_scratch_path

_PHRASES = f"""phrases AS (
    SELECT {sql.trim("phrase")} AS phrase, count(DISTINCT search_id) AS searches
    FROM search_log WHERE {sql.trim("phrase")} <> '' GROUP BY 1)"""

_TERM_POSTINGS = f"""texts AS (
    SELECT url, rank, len({sql.tokenize("title")}) AS title_length,
           {sql.tokenize("title")} || {sql.tokenize("content")} AS words
    FROM page_store),
term_postings AS (
    SELECT term, url, count(*)::INT AS occurrences, list(place::INT ORDER BY place) AS positions,
           min(place) <= title_length AS in_title, rank,
           count(*) OVER (PARTITION BY term) AS page_count, length
    FROM (SELECT url, rank, title_length, len(words) AS length, unnest(words) AS term,
                 generate_subscripts(words, 1) AS place FROM texts)
    GROUP BY term, url, rank, title_length, length)"""

_WANTED = f"""wanted AS (
    SELECT phrase, unnest(words) AS term, len(words) AS needed
    FROM (SELECT phrase, list_distinct({sql.tokenize("phrase")}) AS words FROM phrases))"""


def keyword_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by rank whose index keyword equals each search phrase."""
    return phrases.look_up_phrases(
        _load_search_phrases(spark, data_dir), load(spark, data_dir, "index_store")
    )


KEYWORD_LOOKUP_SQL = f"""
WITH {_PHRASES}
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY rank DESC, url))::INT AS position,
       url, rank, content, count(*) OVER (PARTITION BY phrase) AS hits
FROM phrases JOIN index_store ON keyword = phrase QUALIFY position <= 10"""


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search phrase has an exact, case-insensitive or no match in the index."""
    search_log = load(spark, data_dir, "search_log")
    index = load(spark, data_dir, "index_store")
    return phrases.compute_search_coverage(search_log, index)


SEARCH_COVERAGE_SQL = f"""
WITH {_PHRASES}
SELECT phrase, searches, count(*) FILTER (keyword = phrase) AS exact_hits,
       count(keyword) AS caseless_hits,
       CASE WHEN exact_hits > 0 THEN 'answered' WHEN caseless_hits > 0 THEN 'case_only'
            ELSE 'unanswered' END AS outcome
FROM phrases LEFT JOIN index_store ON lower(keyword) = lower(phrase) GROUP BY phrase, searches"""


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: the top 5 keywords for each prefix of up to 10 characters."""
    index_path = get_table_path(data_dir, "index_store")
    return exports.export_completions(
        spark, index_path, new_scratch_path(spark, "completions")
    ).read()


KEYWORD_SUGGESTIONS_SQL = """
WITH starts AS (
    SELECT left(lower(keyword), n) AS prefix, keyword, max(rank) AS best_rank,
           count(*) AS page_count
    FROM index_store JOIN range(1, 11) lengths(n) ON n <= length(lower(keyword)) GROUP BY ALL)
SELECT prefix,
       (row_number() OVER (PARTITION BY prefix ORDER BY best_rank DESC, keyword))::INT AS position,
       keyword, best_rank, page_count
FROM starts QUALIFY position <= 5"""


def build_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional inverted index of page terms for full-text search."""
    pages_path = get_table_path(data_dir, "page_store")
    return exports.export_term_index(
        spark, pages_path, new_scratch_path(spark, "term-index")
    ).read()


BUILD_TERM_INDEX_SQL = (
    f"WITH {_TERM_POSTINGS} SELECT * EXCLUDE (length) FROM term_postings"
)


def term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by rank that contain all terms of each search phrase."""
    return terms.search_by_rank(
        _load_search_phrases(spark, data_dir), load(spark, data_dir, "page_store")
    )


TERM_SEARCH_SQL = f"""
WITH {_PHRASES}, {_TERM_POSTINGS}, {_WANTED},
matches AS (
    SELECT phrase, url, rank FROM wanted JOIN term_postings USING (term) WHERE rank IS NOT NULL
    GROUP BY phrase, url, rank, needed HAVING count(*) = needed)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY rank DESC, url))::INT AS position,
       url, rank, count(*) OVER (PARTITION BY phrase) AS hits
FROM matches QUALIFY position <= 10"""


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by BM25 score for each search phrase."""
    pages = load(spark, data_dir, "page_store")
    return terms.search_by_relevance(_load_search_phrases(spark, data_dir), pages)


BM25_SEARCH_SQL = f"""
WITH {_PHRASES}, {_TERM_POSTINGS}, {_WANTED},
corpus AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts WHERE len(words) > 0),
matches AS (
    SELECT phrase, url,
           sum(ln(1 + (n - page_count + 0.5) / (page_count + 0.5)) * 2.2 * occurrences
               / (occurrences + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM wanted JOIN term_postings USING (term), corpus
    GROUP BY phrase, url, needed HAVING count(*) = needed)
SELECT phrase,
       (row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, url))::INT
           AS position,
       url, score
FROM matches QUALIFY position <= 10"""


def evaluate_rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate PageRank ordering against human relevance judgments using NDCG@10."""
    judgments = load(spark, data_dir, "judgments")
    pages = load(spark, data_dir, "page_store")
    return evaluation.compute_ndcg(judgments, pages)


EVALUATE_RANK_ORDER_SQL = """
WITH placed AS (
    SELECT phrase, gain,
           row_number() OVER (PARTITION BY phrase ORDER BY rank DESC NULLS LAST, url) AS place,
           row_number() OVER (PARTITION BY phrase ORDER BY gain DESC) AS best_place
    FROM (SELECT phrase, url, avg(grade) AS gain FROM judgments WHERE grade BETWEEN 0 AND 3
          GROUP BY ALL)
    LEFT JOIN page_store USING (url))
SELECT phrase, count(*) AS judged_urls, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / nullif(sum(gain / log2(best_place + 1)) FILTER (best_place <= 10), 0) AS ndcg
FROM placed GROUP BY phrase"""


def _load_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.get_distinct_phrases(load(spark, data_dir, "search_log"))
