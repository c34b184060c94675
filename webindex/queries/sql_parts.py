"""SQL expressions and CTEs shared by the queries' DuckDB statements."""


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def extract_host(url: str) -> str:
    return f"nullif(lower(regexp_extract({url}, '://([^/?#:]*)', 1)), '')"


def tokenize(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{Nd}}]+')"


def map_size(links: str) -> str:
    return f"coalesce(cardinality({links}), 0)::INT"


def link_list(links: str) -> str:
    entries = f"[{{'url': e.key, 'anchor': e.value}} FOR e IN map_entries({links})]"
    return f"list_sort(coalesce({entries}, []))"


def decode_int(value: str) -> str:
    return f"CASE WHEN octet_length({value}) = 4 THEN {value}::BIT::INT END"


def latest_cells_cte(cells_table: str) -> str:
    return f"""cells AS (
    SELECT row_key, family, qualifier, arg_max(value, written_at) AS value,
           max(written_at) AS written_at, family || ':' || qualifier AS cell
    FROM {cells_table} GROUP BY row_key, family, qualifier)"""


def payload(rank: str, content: str) -> str:
    millionths = f"floor({rank} * 1e6 + 0.501)::BIGINT"
    return f"printf('%d.%06d##', {millionths} // 1000000, {millionths} % 1000000) || {content}"


def postings(pages_table: str) -> str:
    return f"""postings AS (
    SELECT {trim("keyword")} AS keyword, url, rank, coalesce(content, '') AS content
    FROM {pages_table} WHERE rank IS NOT NULL AND {trim("keyword")} <> '')"""


def rank_steps_cte(pages_table: str, iterations: int, next_rank_expr: str) -> str:
    """Return CTEs where ``steps`` holds each node's rank per iteration, starting at 0.

    Requires WITH RECURSIVE.
    """
    return f"""votes AS (
    SELECT url AS src, unnest(map_keys(outlinks)) AS dst,
           CASE WHEN out_degree > 0 THEN out_degree ELSE 1 END AS divisor
    FROM {pages_table}),
steps(step, url, rank) AS (
    SELECT 0, url, rank FROM {pages_table} FULL JOIN (SELECT DISTINCT dst AS url FROM votes) USING (url)
    UNION ALL
    SELECT step + 1, url, {next_rank_expr}
    FROM steps LEFT JOIN (
        SELECT dst AS url, sum(coalesce(rank, 1) / divisor) AS total
        FROM votes JOIN steps ON steps.url = src GROUP BY dst) USING (url)
    WHERE step < {iterations}),
ranks AS (SELECT url, rank FROM steps WHERE step = {iterations})"""


DEFAULT_RANK_EXPR = "coalesce(0.85 * total, rank)"
TELEPORT_RANK_EXPR = "0.15 + 0.85 * coalesce(total, 0)"

IS_KEYWORD_CANDIDATE = f"(coalesce(title, '') <> '' AND {map_size('inlinks')} > 0)"
FIRST_INLINK = "list_min([k FOR k IN map_keys(inlinks) IF k <> ''])"
FIRST_ANCHOR = "list_sort([e FOR e IN map_entries(inlinks) IF e.value <> ''])[1].value"
URL_KEYWORD = (
    f"CASE WHEN {IS_KEYWORD_CANDIDATE} THEN title || coalesce({FIRST_INLINK}, '') END"
)
ANCHOR_KEYWORD = f"CASE WHEN {IS_KEYWORD_CANDIDATE} THEN title || coalesce(',' || {FIRST_ANCHOR}, '') END"

FETCHED_CTE = f"""fetched AS (
    SELECT base_url AS url, coalesce(title, '') AS title, coalesce(content, '') AS content,
           {map_size("outlinks")} AS out_degree, {map_size("inlinks")} AS in_degree, outlinks, inlinks,
           NULL::DOUBLE AS rank
    FROM crawl WHERE status = 2 AND base_url <> ''
    QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY row_key) = 1)"""

MERGED_CTE = """merged AS (
    SELECT url, coalesce(f.title, s.title) AS title, coalesce(f.content, s.content) AS content,
           coalesce(f.out_degree, s.out_degree) AS out_degree,
           coalesce(f.in_degree, s.in_degree) AS in_degree,
           map_concat(f.outlinks, s.outlinks, map_from_entries(
               [e FOR e IN map_entries(f.outlinks) IF e.value IS NOT NULL])) AS outlinks,
           map_concat(f.inlinks, s.inlinks, map_from_entries(
               [e FOR e IN map_entries(f.inlinks) IF e.value IS NOT NULL])) AS inlinks,
           s.rank, s.keyword,
           CASE WHEN s.url IS NULL THEN 'inserted' WHEN f.url IS NULL THEN 'kept'
                ELSE 'updated' END AS action
    FROM page_store s FULL JOIN fetched f USING (url))"""

UPSERT_POSTINGS_SQL = """
SELECT keyword, url, coalesce(p.rank, s.rank) AS rank, coalesce(p.content, s.content) AS content,
       CASE WHEN s.url IS NULL THEN 'inserted' WHEN p.url IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM index_store s FULL JOIN postings p USING (keyword, url)"""

LINKS_CTE = f"""links AS (
    SELECT src, e.key AS dst, e.value AS anchor, fanout,
           {extract_host("src")} AS source_host, {extract_host("e.key")} AS target_host
    FROM (SELECT url AS src, {map_size("outlinks")} AS fanout, unnest(map_entries(outlinks)) AS e
          FROM page_store)),
nodes AS (SELECT url FROM page_store UNION SELECT dst FROM links)"""

SHARES_CTE = """shares AS (
    SELECT url AS source_url, unnest(map_keys(outlinks)) AS url,
           coalesce(rank, 1) / CASE WHEN out_degree > 0 THEN out_degree ELSE 1 END AS share
    FROM page_store)"""

VALID_FETCHES_CTE = """usable AS (
    SELECT DISTINCT ON (fetch_id) *, base_url AS url FROM fetch_log
    WHERE status = 2 AND base_url <> '' AND fetched_at IS NOT NULL)"""
