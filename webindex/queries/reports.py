"""Report queries on the crawl, stored links, hosts and ranks."""

from pyspark.sql import DataFrame, SparkSession

from webindex.queries import sql_parts as sql
from webindex.queries.inputs import load
from webindex.reports import crawl, hosts, links, ranks


def index_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a fresh build would index each fetched page, or why it would be excluded."""
    return crawl.classify_index_outcomes(load(spark, data_dir, "crawl"))


INDEX_EXCLUSION_REASONS_SQL = f"""
WITH {sql.FETCHED_CTE},
linked AS (
    SELECT url, count(*) AS n FROM (SELECT unnest(map_keys(outlinks)) AS url FROM fetched)
    GROUP BY url)
SELECT url,
       CASE WHEN title = '' THEN 'no_title' WHEN in_degree = 0 THEN 'no_inlinks'
            WHEN n IS NULL THEN 'no_rank'
            WHEN {sql.trim(sql.URL_KEYWORD)} = '' THEN 'blank_keyword'
            ELSE 'indexed' END AS outcome,
       coalesce(n, 0) AS linking_pages
FROM fetched LEFT JOIN linked USING (url)"""


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the crawl against the stored pages, marking each new, changed, unchanged or missing."""
    return crawl.detect_page_changes(
        load(spark, data_dir, "crawl"), load(spark, data_dir, "page_store")
    )


PAGE_CHANGES_SQL = f"""
WITH {sql.FETCHED_CTE},
compared AS (
    SELECT url, s.url IS NULL AS is_new, f.url IS NULL AS is_missing,
           s.title <> f.title AS title_changed,
           if(is_new, NULL, coalesce(s.content, '') <> f.content) AS content_changed,
           if(is_new OR is_missing, NULL, list_sort(coalesce(map_keys(s.outlinks), []))
              <> list_sort(coalesce(map_keys(f.outlinks), []))) AS links_changed
    FROM (SELECT * FROM page_store WHERE title IS NOT NULL) s FULL JOIN fetched f USING (url))
SELECT url,
       CASE WHEN is_new THEN 'new' WHEN is_missing THEN 'missing'
            WHEN title_changed OR content_changed OR links_changed THEN 'changed'
            ELSE 'unchanged' END AS change,
       title_changed, content_changed, links_changed
FROM compared"""


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links on re-crawled pages that were added, removed or given new anchor text."""
    return crawl.detect_link_changes(
        load(spark, data_dir, "crawl"), load(spark, data_dir, "page_store")
    )


LINK_CHANGES_SQL = f"""
WITH {sql.FETCHED_CTE}, {sql.LINKS_CTE},
earlier AS (SELECT src, dst, coalesce(anchor, '') AS old_anchor FROM links),
later AS (
    SELECT url AS src, e.key AS dst, coalesce(e.value, '') AS new_anchor
    FROM (SELECT url, unnest(map_entries(outlinks)) AS e FROM fetched))
SELECT src, dst,
       CASE WHEN old_anchor IS NULL THEN 'added' WHEN new_anchor IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change,
       old_anchor, new_anchor
FROM earlier FULL JOIN later USING (src, dst)
WHERE old_anchor IS DISTINCT FROM new_anchor AND src IN (
    SELECT url FROM fetched INTERSECT SELECT url FROM page_store WHERE title IS NOT NULL)"""


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-host queue of unfetched link targets, ordered by descending inlink count."""
    return crawl.build_crawl_frontier(load(spark, data_dir, "crawl"))


CRAWL_FRONTIER_SQL = f"""
WITH {sql.FETCHED_CTE},
waiting AS (
    SELECT url, {sql.extract_host("url")} AS host, count(*) AS linking_pages,
           0.85 * sum(1 / out_degree) AS first_rank
    FROM (SELECT unnest(map_keys(outlinks)) AS url, out_degree FROM fetched)
    ANTI JOIN crawl ON base_url = url AND status IN (2, 3)
    GROUP BY url)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY linking_pages DESC, url) AS queue_position
FROM waiting WHERE host IS NOT NULL"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links from fetched pages to URLs that are gone or redirected."""
    return crawl.find_broken_links(load(spark, data_dir, "crawl"))


BROKEN_LINKS_SQL = f"""
WITH {sql.FETCHED_CTE},
dead AS (
    SELECT base_url AS dst, if(bool_or(status = 3), 'gone', 'redirected') AS target_state
    FROM crawl WHERE base_url <> '' GROUP BY base_url
    HAVING NOT bool_or(status = 2) AND bool_or(status IN (3, 4, 5)))
SELECT src, dst, anchor, target_state, count(*) OVER (PARTITION BY dst) AS links_to_target
FROM (SELECT url AS src, unnest(map_keys(outlinks)) AS dst, unnest(map_values(outlinks)) AS anchor
      FROM fetched)
JOIN dead USING (dst)"""


def page_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each page's links to find dead ends, orphans, reciprocal links and degree drift."""
    return links.build_link_profiles(load(spark, data_dir, "page_store"))


PAGE_LINK_PROFILE_SQL = f"""
WITH {sql.LINKS_CTE},
counted AS (
    SELECT url, out_degree,
           (SELECT count(*) FROM links WHERE src = url) AS links_out,
           (SELECT count(*) FROM links WHERE dst = url) AS links_in,
           (SELECT count(*) FROM links WHERE src = url AND dst = url) AS own,
           (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
            WHERE a.src = url AND a.dst <> a.src) AS mutual_links
    FROM page_store)
SELECT url, links_out, links_in, own > 0 AS self_link, mutual_links,
       links_out - out_degree AS degree_drift,
       CASE WHEN links_out = own AND links_in = own THEN 'isolated'
            WHEN links_in = own THEN 'orphan' WHEN links_out = own THEN 'dead_end'
            ELSE 'connected' END AS role
FROM counted"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes of the link graph by in-degree and by out-degree."""
    return links.compute_degree_distribution(load(spark, data_dir, "page_store"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.LINKS_CTE},
degrees AS (
    SELECT 'out' AS direction, count(src) AS degree
    FROM nodes LEFT JOIN links ON src = url GROUP BY url
    UNION ALL SELECT 'in', count(dst) FROM nodes LEFT JOIN links ON dst = url GROUP BY url)
SELECT direction, degree, count(*) AS nodes,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM nodes) AS share_at_least
FROM degrees GROUP BY direction, degree"""


def anchor_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent inbound anchor texts for each URL, excluding self-links."""
    return links.get_top_anchors(load(spark, data_dir, "page_store"))


ANCHOR_TEXT_PROFILE_SQL = f"""
WITH {sql.LINKS_CTE},
used AS (
    SELECT dst AS url, lower({sql.trim("anchor")}) AS text, count(*) AS n
    FROM links WHERE src <> dst AND text <> '' GROUP BY ALL)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY n DESC, text))::INT AS position,
       text AS anchor, n AS links, (sum(n) OVER (PARTITION BY url))::BIGINT AS anchored_links
FROM used QUALIFY position <= 5"""


def approx_frequent_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchor texts used on at least 0.1% of links, which are too common to be keywords."""
    return links.frequent_anchors(load(spark, data_dir, "page_store"))


APPROX_FREQUENT_ANCHORS_SQL = f"""
WITH {sql.LINKS_CTE},
used AS (SELECT lower({sql.trim("anchor")}) AS text FROM links WHERE text <> '')
SELECT text AS anchor, count(*) AS links, (SELECT count(*) FROM used) AS total_links
FROM used GROUP BY text HAVING count(*) * 1000 >= (SELECT count(*) FROM used)"""


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's pages, links, rank and index coverage."""
    pages_df = load(spark, data_dir, "page_store")
    index_df = load(spark, data_dir, "index_store")
    return hosts.summarize_hosts(pages_df, index_df)


HOST_SUMMARY_SQL = f"""
WITH {sql.LINKS_CTE},
sites AS (
    SELECT {sql.extract_host("url")} AS host, count(*) AS urls, count(title) AS pages,
           count(*) FILTER (url IN (SELECT url FROM index_store)) AS indexed_urls,
           sum(rank) AS total_rank, max(rank) AS best_rank
    FROM page_store WHERE host IS NOT NULL GROUP BY host)
SELECT host, urls, pages, indexed_urls,
       (SELECT count(*) FROM links WHERE source_host = host) AS links,
       (SELECT count(*) FROM links WHERE source_host = host AND target_host = host)
           AS internal_links,
       total_rank, best_rank
FROM sites"""


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the page-level link graph into a weighted host-level graph."""
    return hosts.aggregate_host_links(load(spark, data_dir, "page_store"))


HOST_LINK_GRAPH_SQL = f"""
WITH {sql.LINKS_CTE},
pairs AS (
    SELECT source_host, target_host, count(*) AS links, count(DISTINCT src) AS source_pages,
           count(DISTINCT dst) AS target_pages
    FROM links WHERE source_host <> target_host GROUP BY ALL)
SELECT a.*, coalesce(b.links, 0) AS reverse_links
FROM pairs a LEFT JOIN pairs b ON a.source_host = b.target_host AND a.target_host = b.source_host"""


def approx_host_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages and hosts that link to each host."""
    return hosts.estimate_host_backlinks(load(spark, data_dir, "page_store"))


def top_pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages for each host."""
    return hosts.get_top_pages_per_host(load(spark, data_dir, "page_store"))


TOP_PAGES_PER_HOST_SQL = f"""
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY rank DESC, url))::INT AS position,
       url, title, rank
FROM (SELECT *, {sql.extract_host("url")} AS host FROM page_store)
WHERE host IS NOT NULL AND rank IS NOT NULL AND title IS NOT NULL QUALIFY position <= 10"""


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URL variants that normalize to the same address, and sum the rank split across them."""
    return ranks.find_url_variants(load(spark, data_dir, "page_store"))


URL_VARIANT_GROUPS_SQL = """
WITH cut AS (
    SELECT url, rank, substr(head, strpos(head, '://') + 3) AS rest
    FROM (SELECT *, split_part(url, '#', 1) AS head FROM page_store) WHERE contains(head, '://')),
addressed AS (
    SELECT url, rank, regexp_extract(rest, '^[^/?]*') AS site,
           rtrim(lower(site) || substr(rest, length(site) + 1), '/') AS address
    FROM cut)
SELECT address, count(*) AS spellings,
       first(url ORDER BY rank DESC NULLS LAST, url) AS preferred_url, sum(rank) AS total_rank
FROM addressed WHERE address <> '' GROUP BY address HAVING count(*) > 1"""


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three pages that would contribute the most rank to each URL."""
    return ranks.get_top_contributors(load(spark, data_dir, "page_store"))


RANK_CONTRIBUTORS_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT url,
       (row_number() OVER (PARTITION BY url ORDER BY share DESC, source_url))::INT AS position,
       source_url, share, count(*) OVER (PARTITION BY url) AS sources,
       0.85 * sum(share) OVER (PARTITION BY url) AS next_rank
FROM shares QUALIFY position <= 3"""


def rank_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked URL's overall position, percentile and cumulative share of total rank."""
    return ranks.compute_rank_percentiles(load(spark, data_dir, "page_store"))


RANK_STANDINGS_SQL = """
SELECT url, rank, rank() OVER (ORDER BY rank DESC) AS standing,
       cume_dist() OVER (ORDER BY rank) AS percentile,
       sum(rank) OVER (ORDER BY rank DESC) / nullif(sum(rank) OVER (), 0) AS cumulative_share
FROM page_store WHERE rank IS NOT NULL"""


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rank quantiles per host and overall, for use as index tier thresholds."""
    return ranks.rank_quantiles(load(spark, data_dir, "page_store"))


def rank_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report convergence and rank lost to dangling nodes for each of nine PageRank iterations."""
    return ranks.build_iteration_report(load(spark, data_dir, "page_store"))


RANK_ROUND_REPORT_SQL = f"""
WITH RECURSIVE {sql.rank_steps_cte("page_store", 9, sql.DEFAULT_RANK_EXPR)},
moves AS (
    SELECT b.step, coalesce(a.rank, 1) AS earlier, coalesce(b.rank, 1) AS later,
           a.url IN (SELECT dst FROM votes) AS linked, a.url IN (SELECT src FROM votes) AS links
    FROM steps a JOIN steps b ON a.url = b.url AND a.step + 1 = b.step)
SELECT n::INT AS round_no, coalesce(sum(later) FILTER (linked), 0) AS total_rank,
       coalesce(sum(abs(later - earlier)), 0) AS total_change,
       coalesce(max(abs(later - earlier)), 0) AS max_change,
       coalesce(sum(earlier) FILTER (NOT links), 0) AS dead_end_rank
FROM range(1, 10) numbers(n) LEFT JOIN moves ON step = n GROUP BY n"""
