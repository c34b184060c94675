"""Queries that score the stored pages' link graph and analyze its structure."""

from pyspark.sql import DataFrame, SparkSession

from webindex.graph import (
    cocitation,
    communities,
    components,
    convergence,
    mirrors,
    reach,
    scores,
    triangles,
)
from webindex.queries import sql_parts as sql
from webindex.queries.inputs import load

# Ten personalized PageRank iterations seeded from `bases(kind, url, base)`, run separately per kind.
_PERSONALIZED = """steps(step, kind, url, score) AS (
    SELECT 0, kind, url, base FROM bases
    UNION ALL
    SELECT step + 1, kind, url, sum(part)
    FROM (SELECT step, kind, dst AS url, 0.85 * score / fanout AS part
          FROM steps JOIN links ON src = url
          UNION ALL SELECT step, kind, url, 0.15 * base FROM steps JOIN bases USING (kind, url))
    WHERE step < 10 GROUP BY step, kind, url)"""


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence and return random-surfer probabilities accurate to 0.1%."""
    return convergence.surfer_probabilities(load(spark, data_dir, "page_store"))


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, teleporting to each topic's start URLs."""
    pages_df = load(spark, data_dir, "page_store")
    start_urls_df = load(spark, data_dir, "start_urls")
    return scores.topic_ranks(pages_df, start_urls_df)


TOPIC_RANK_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTE},
bases AS (
    SELECT topic AS kind, url, 1 / count(*) OVER (PARTITION BY topic) AS base
    FROM (SELECT DISTINCT topic, url FROM start_urls JOIN nodes USING (url))
    WHERE topic IS NOT NULL),
{_PERSONALIZED}
SELECT kind AS topic, url, score FROM steps WHERE step = 10 AND score > 0"""


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each URL's rank from trusted pages; a low share suggests link spam."""
    pages_df = load(spark, data_dir, "page_store")
    reviews_df = load(spark, data_dir, "page_reviews")
    return scores.trust_ranks(pages_df, reviews_df)


TRUST_RANK_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTE},
bases AS (
    SELECT 'all' AS kind, url, 1::DOUBLE AS base FROM nodes
    UNION ALL
    SELECT 'trusted', url, 1 FROM page_reviews JOIN nodes USING (url) WHERE is_spam IS NOT NULL
    GROUP BY url HAVING NOT arg_max(is_spam, review_id)),
{_PERSONALIZED}
SELECT url, sum(score) FILTER (kind = 'all') AS rank,
       coalesce(sum(score) FILTER (kind = 'trusted'), 0) AS trusted_rank,
       trusted_rank / rank AS trusted_share
FROM steps WHERE step = 10 GROUP BY url"""


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the host-level link graph."""
    return scores.host_ranks(load(spark, data_dir, "page_store"))


HOST_RANK_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTE},
weights AS (
    SELECT source_host, target_host,
           count(*) / sum(count(*)) OVER (PARTITION BY source_host) AS weight
    FROM links WHERE source_host <> target_host GROUP BY source_host, target_host),
steps(step, host, rank) AS (
    SELECT DISTINCT 0, {sql.extract_host("url")} AS host, 1::DOUBLE FROM nodes WHERE host IS NOT NULL
    UNION ALL
    SELECT step + 1, host, {sql.TELEPORT_RANK_EXPR}
    FROM steps LEFT JOIN (
        SELECT target_host AS host, sum(rank * weight) AS total
        FROM weights JOIN steps ON steps.host = source_host GROUP BY target_host) USING (host)
    WHERE step < 10)
SELECT host, rank FROM steps WHERE step = 10"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each URL."""
    return scores.hub_and_authority_scores(load(spark, data_dir, "page_store"))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTE},
moves AS (
    SELECT 0 AS parity, src AS giver, dst AS taker FROM links
    UNION ALL SELECT 1, dst, src FROM links),
halves(half, url, score) AS (
    SELECT 0, url, 1::DOUBLE FROM nodes
    UNION ALL
    SELECT half + 1, taker, sum(score) / sum(sum(score)) OVER ()
    FROM halves JOIN moves ON giver = url AND parity = half % 2
    WHERE half < 20 GROUP BY half, taker)
SELECT url, coalesce(sum(score) FILTER (half = 20), 0) AS hub,
       coalesce(sum(score) FILTER (half = 19), 0) AS authority
FROM halves GROUP BY url"""


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's distance in hops from the start URLs, and identify unreachable URLs."""
    pages_df = load(spark, data_dir, "page_store")
    start_urls_df = load(spark, data_dir, "start_urls")
    return reach.crawl_depths(pages_df, start_urls_df)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link graph's connected components to find isolated subgraphs."""
    return components.connected_components(load(spark, data_dir, "page_store"))


def strong_components_and_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link graph's strongly connected components and rank sinks."""
    return components.strong_components(load(spark, data_dir, "page_store"))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely interlinked hosts, such as topic clusters and link farms."""
    return communities.host_communities(load(spark, data_dir, "page_store"))


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each URL within two and three hops."""
    return reach.supporter_counts(load(spark, data_dir, "page_store"))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's triangle count and clustering coefficient, a signal of link farms."""
    return triangles.triangle_counts(load(spark, data_dir, "page_store"))


LINK_TRIANGLES_SQL = f"""
WITH {sql.LINKS_CTE},
sides AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
ends AS (SELECT unnest([a, b]) AS url FROM sides),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS url
    FROM sides x JOIN sides y ON y.a = x.b JOIN sides z ON z.a = x.a AND z.b = y.b),
counted AS (
    SELECT url, (SELECT count(*) FROM ends WHERE ends.url = nodes.url) AS neighbours,
           (SELECT count(*) FROM corners WHERE corners.url = nodes.url) AS triangles
    FROM nodes)
SELECT *, triangles / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering FROM counted"""


def related_pages_by_cocitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related pages for each URL by co-citation similarity."""
    return cocitation.related_pages(load(spark, data_dir, "page_store"))


RELATED_PAGES_BY_COCITATION_SQL = f"""
WITH {sql.LINKS_CTE},
cited AS (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS n FROM links WHERE src <> dst),
pairs AS (
    SELECT a.dst AS url, b.dst AS related_url, count(*) AS shared_sources,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM cited a JOIN cited b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst, a.n, b.n HAVING count(*) > 1)
SELECT url,
       (row_number() OVER (PARTITION BY url ORDER BY similarity DESC, related_url))::INT
           AS position,
       related_url, shared_sources, similarity
FROM pairs QUALIFY position <= 5"""


def approx_mirror_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with nearly identical external links, which ranking double-counts."""
    return mirrors.mirror_hosts(load(spark, data_dir, "page_store"))


APPROX_MIRROR_HOSTS_SQL = f"""
WITH {sql.LINKS_CTE},
targets AS (
    SELECT host, dst, count(*) OVER (PARTITION BY host) AS n
    FROM (SELECT DISTINCT source_host AS host, dst FROM links WHERE source_host <> target_host)
    QUALIFY n >= 5)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_targets,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM targets a JOIN targets b ON a.dst = b.dst AND a.host < b.host
GROUP BY a.host, b.host, a.n, b.n HAVING similarity >= 0.7"""
