"""Full-text search over page titles and content."""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName
from webindex.functions.text import (
    bucket_positions,
    gather_groups,
    term_positions,
    terms,
)
from webindex.operators.skew import skew_join, top_n_per_group
from webindex.session import bind_to_session, clone_session
from webindex.sources.scratch import materialize

# Standard Okapi BM25 parameters k1 and b (Robertson and Zaragoza, 2009).
BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75
# Round scores so that differences caused only by summation order count as ties.
SCORE_DECIMALS = 9

# Approximate terms per query block. Each task holds one block in memory and streams the pages.
TERMS_PER_BLOCK = 500_000
# Terms are hash-bucketed so that lookup time does not grow with page length or block size.
TERMS_PER_BUCKET = 6
# Spark has no codegen for higher-order functions, so queries up to this many terms are unrolled.
SHORT_QUERY = 4
SHARD_SETTINGS = {
    # Whole-stage codegen is required to pass a page and a block between operators without copying.
    "spark.sql.codegen.wholeStage": "true",
    # Sort-based aggregation collects one group at a time after a single sort, for any group count.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Enables bulk term lookups via a map: a duplicate key keeps its position but takes the new value.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def term_postings(pages: DataFrame) -> DataFrame:
    """Return one row per term and page, with term ``positions`` and page ``length`` in terms.

    Terms are grouped within each page's row, which avoids a shuffle.
    """
    tokenized = pages.withColumn("terms", terms("title", "content"))
    length_columns = {"length": F.size("terms"), "title_length": F.size(terms("title"))}
    first_position = F.col("positions")[0]
    return (
        tokenized.withColumns(length_columns)
        .select("url", "rank", *length_columns, F.inline(term_positions("terms")))
        .withColumn("occurrences", F.size("positions"))
        .withColumn("in_title", first_position <= F.col("title_length"))
        .drop("title_length")
    )


def term_index(pages: DataFrame) -> DataFrame:
    """Build the positional inverted index, with each term's document frequency (``page_count``)."""
    postings = materialize(term_postings(pages))
    return skew_join(
        postings, _compute_document_frequencies(postings), "term", "left"
    ).select(
        "term", "url", "occurrences", "positions", "in_title", "rank", "page_count"
    )


def search_by_rank(phrases: DataFrame, pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-ranked pages containing all terms of each phrase, with the total ``hits``."""
    queries = _with_query_key(phrases)
    ranked = _assign_page_ids(
        pages.filter(F.col("rank").isNotNull()), F.desc("rank"), "url"
    )
    distinct_terms = F.array_distinct(terms("title", "content")).alias("terms")
    bucketed = _write_term_buckets(
        ranked.select("page", "url", "rank", distinct_terms), "terms"
    )
    top_matches = _find_top_matches(
        queries, bucketed, lambda df: df.withColumn("key", F.col("page")), limit
    )
    results = skew_join(top_matches, bucketed.select("page", "url", "rank"), "page")
    return skew_join(queries, results, "query").select(
        "phrase", "position", "url", "rank", "hits"
    )


def search_by_relevance(
    phrases: DataFrame, pages: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top pages by BM25 ``score`` among those containing all terms of each phrase."""
    queries = _with_query_key(phrases)
    bucketed = _write_term_buckets(
        _compute_term_frequencies(_assign_page_ids(pages, "url")),
        "terms",
        "occurrences",
    )
    corpus_stats = (
        bucketed.filter("length > 0").agg(F.count("*"), F.avg("length")).first()
    )
    top_matches = _find_top_matches(
        queries, bucketed, partial(_score_bm25, *corpus_stats), limit
    )
    results = skew_join(top_matches, bucketed.select("page", "url"), "page")
    return skew_join(queries, results, "query").select(
        "phrase", "position", "url", "score"
    )


def _with_query_key(phrases: DataFrame) -> DataFrame:
    """Add each phrase's distinct ``terms`` and a ``query`` key that hashes them.

    Phrases that differ only in case, term order or punctuation share a key and are evaluated once.
    """
    tokenized = phrases.withColumn(
        "terms", F.sort_array(F.array_distinct(terms("phrase")))
    )
    return tokenized.withColumn("query", F.unhex(F.md5(F.array_join("terms", " "))))


def _compute_term_frequencies(pages: DataFrame) -> DataFrame:
    """Return each page's ``length``, distinct ``terms`` and term frequencies (``occurrences``)."""
    tokenized = pages.select("page", "url", terms("title", "content").alias("words"))
    with_positions = tokenized.select(
        "page",
        "url",
        F.size("words").alias("length"),
        term_positions("words").alias("runs"),
    )
    occurrences = F.transform(
        "runs.positions", lambda positions: F.size(positions)
    ).alias("occurrences")
    return with_positions.select(
        "page", "url", "length", F.col("runs.term").alias("terms"), occurrences
    )


def _assign_page_ids(pages: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Assign each page a ``page`` ID that increases monotonically in the given sort order."""
    documents = pages.select("url", "rank", "title", "content")
    sorted_documents = documents.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_documents.withColumn("page", F.monotonically_increasing_id())


def _write_term_buckets(pages: DataFrame, *array_cols: str) -> DataFrame:
    """Split each of ``array_cols`` into the hash buckets of ``terms`` and materialize the pages.

    ``marks`` holds a 64-bit Bloom filter of the terms in each bucket.
    """

    def build_bloom_filter(bucket: Column) -> Column:
        empty_filter = F.lit(0).cast("long")
        return F.reduce(
            bucket, empty_filter, lambda acc, term: acc.bitwiseOR(_bloom_mask(term))
        )

    with_positions = pages.withColumn(
        "places", bucket_positions("terms", TERMS_PER_BUCKET)
    )
    bucketed = with_positions.withColumns(
        {name: gather_groups(name, "places") for name in array_cols}
    ).drop("places")
    return materialize(
        bucketed.withColumn("marks", F.transform("terms", build_bloom_filter))
    )


def _bloom_mask(term: Column) -> Column:
    """Hash the term to two of 64 bits. A bucket whose filter lacks either cannot contain it."""
    term_hash = F.xxhash64(term)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(term_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


def _compute_document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count("*").alias("page_count"))


def _with_rarest_term(queries: DataFrame, shard_term_counts: DataFrame) -> DataFrame:
    """Return distinct queries with their rarest ``term``, all terms (``asked``) and page counts."""
    query_terms = queries.select("query", F.explode("terms").alias("term")).distinct()
    doc_freqs = shard_term_counts.groupBy("term").agg(
        F.sum("count").alias("page_count")
    )
    return (
        skew_join(query_terms, doc_freqs, "term", "left")
        .groupBy("query")
        .agg(
            F.sort_array(F.collect_list(F.struct("page_count", "term"))).alias("wanted")
        )
        .filter("wanted[0].page_count > 0")
        .selectExpr(
            "query",
            "wanted[0].term AS term",
            "wanted.term AS asked",
            "wanted.page_count",
        )
        .withColumn("number", F.monotonically_increasing_id())
    )


def _find_top_matches(
    queries: DataFrame,
    pages: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    limit: int,
) -> DataFrame:
    """Return each query's top matches as (query, page, position, hits), plus ``score`` if present.

    ``score_fn`` must add a numeric sort ``key`` to each match, with no ties; lower is better.
    Pages are split into one shard per core, so the shuffle volume per query does not grow with
    the number of pages. All query blocks reuse a single shuffle of the pages.
    """
    spark = pages.sparkSession
    num_shards = spark.sparkContext.defaultParallelism
    sharded = pages.withColumn("shard", F.pmod(F.hash("page"), F.lit(num_shards)))
    postings = sharded.select("shard", F.explode(F.flatten("terms")).alias("term"))
    shard_term_counts = materialize(postings.groupBy("shard", "term").count())
    prepared_queries = materialize(_with_rarest_term(queries, shard_term_counts))
    term_count = prepared_queries.agg(F.sum(F.size("asked"))).first()[0] or 1
    num_blocks = math.ceil(term_count / TERMS_PER_BLOCK)
    blocks = (
        prepared_queries.filter(F.pmod(F.hash("query"), F.lit(num_blocks)) == n)
        for n in range(num_blocks)
    )
    num_buckets = math.ceil(term_count / num_blocks / TERMS_PER_BUCKET)

    def match_and_score(shard_queries: DataFrame) -> DataFrame:
        query_buckets = _group_queries_by_shard(shard_queries, num_shards, num_buckets)
        return score_fn(
            _match_pages(sharded.repartitionById(num_shards, "shard"), query_buckets)
        )

    block_results = (
        _search_query_block(
            block, shard_term_counts, match_and_score, num_shards, limit
        )
        for block in blocks
    )
    top_matches = bind_to_session(
        clone_session(spark, SHARD_SETTINGS), reduce(DataFrame.union, block_results)
    )
    return bind_to_session(spark, materialize(top_matches)).join(
        prepared_queries.select("number", "query"), "number"
    )


def _search_query_block(
    block: DataFrame,
    shard_term_counts: DataFrame,
    match_and_score: Callable[[DataFrame], DataFrame],
    num_shards: int,
    limit: int,
) -> DataFrame:
    """Find a query block's top matches in two passes over the pages, without storing all matches.

    The first pass splits the shards into subshards (``lanes``) and computes each query's hit count
    and minimum key in each. The ``limit``-th smallest minimum is the threshold (``bar``): at least
    ``limit`` matches meet it, so the second pass prunes all that do not. Subshards are assigned by
    hash and number at least twice ``limit``, so few extra candidates remain.
    """
    subshard = F.pmod(
        F.hash("page"), F.lit(num_shards * (2 * max(limit, 0) // num_shards + 1))
    )
    query_stats = (
        match_and_score(
            skew_join(block, shard_term_counts.select("term", "shard"), "term")
        )
        .groupBy("shard", "number", subshard)
        .agg(F.count("*").alias("hits"), F.min("key").alias("key"))
        .repartition("number")
        .groupBy("number")
        .agg(
            F.sum("hits").alias("hits"),
            F.collect_list(F.struct("key", "shard")).alias("lanes"),
        )
    )
    top_subshards = F.slice(F.sort_array("lanes"), 1, max(limit, 0))
    threshold = F.get(top_subshards, limit - 1)["key"]
    shard = F.explode(F.array_distinct(top_subshards["shard"]))
    shard_queries = query_stats.select(
        "number", "hits", threshold.alias("bar"), shard.alias("shard")
    )
    candidates = match_and_score(shard_queries.join(block, "number")).filter(
        "nvl(key <= bar, true)"
    )
    top_matches = top_n_per_group(candidates, "number", ["key"], limit)
    return top_matches.select(
        "number", "page", "position", "hits", *{"score"} & set(top_matches.columns)
    )


def _bucket(buckets_col: str, term: Column) -> Column:
    """Return the bucket of ``buckets_col`` that the term hashes to."""
    return F.get(buckets_col, F.pmod(F.hash(term), F.size(buckets_col)))


def _group_queries_by_shard(
    shard_queries: DataFrame, num_shards: int, num_buckets: int
) -> DataFrame:
    """Collect a block's queries into one ``visits`` array per shard, bucketed by rarest term.

    Joining on the term instead would make Spark copy each page's row once per term.
    """
    second_term = F.coalesce(F.get("asked", 1), "term")
    prefilter_columns = F.hash(second_term).alias("second"), _bloom_mask(
        second_term
    ).alias("mark")
    bucketed = shard_queries.select(
        "shard",
        F.pmod(F.hash("term"), F.lit(num_buckets)).alias("bucket"),
        F.struct(
            *prefilter_columns, *shard_queries.drop("shard", "query", "term").columns
        ).alias("visit"),
    )
    empty_buckets = shard_queries.sparkSession.range(
        num_shards * num_buckets
    ).selectExpr(
        f"int(id div {num_buckets}) AS shard", f"int(id % {num_buckets}) AS bucket"
    )
    return (
        bucketed.unionByName(empty_buckets, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "bucket")
        .agg(F.collect_list("visit").alias("visits"))
        .groupBy("shard")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "visits")))["visits"].alias(
                "visits"
            )
        )
    )


def _match_pages(pages: DataFrame, query_buckets: DataFrame) -> DataFrame:
    """Join each page to the queries in its shard whose terms (``asked``) all occur in the page.

    Candidates are selected by the rarest term's bucket and a Bloom filter check on the
    second-rarest term, then verified against the actual terms.
    """
    query_length = F.size("asked")
    bloom_filter = F.get("marks", F.pmod("second", F.size("marks")))
    is_match = F.when(bloom_filter.bitwiseAND(F.col("mark")) != F.col("mark"), False)
    for i in range(SHORT_QUERY):
        term = F.get("asked", i)
        has_term = (
            F.array_contains(_bucket("terms", term), term)
            if i
            else F.col("term") == term
        )
        is_match = is_match.when(~has_term, False).when(query_length == i + 1, True)
    # Only for long queries: array_intersect is much slower than looking up a few terms.
    has_all_terms = (
        F.size(F.array_intersect(F.flatten("terms"), "asked")) == query_length
    )
    return (
        pages.join(query_buckets.hint("shuffle_hash"), "shard")
        .withColumn("term", F.explode(F.flatten("terms")))
        .select(*pages.columns, "term", F.inline(_bucket("visits", F.col("term"))))
        .filter(is_match.otherwise(has_all_terms))
    )


def _with_query_term_counts(matches: DataFrame) -> DataFrame:
    """Add ``counts``, the page's term frequency for each query term in ``asked``."""

    def get_term_frequency(term: Column) -> Column:
        position = F.array_position(_bucket("terms", term), term).cast("int")
        return F.get(_bucket("occurrences", term), position - 1)

    query_length = F.size("asked")
    short_query_counts = F.array(
        *[get_term_frequency(F.get("asked", i)) for i in range(SHORT_QUERY)]
    )
    counts_by_term = F.map_from_arrays(
        F.concat("asked", F.flatten("terms")),
        F.concat(F.array_repeat(F.lit(0), query_length), F.flatten("occurrences")),
    )
    long_query_counts = F.when(
        query_length > SHORT_QUERY,
        F.slice(F.map_values(counts_by_term), 1, query_length),
    )
    # explode keeps these expressions separate from the scoring loop, before which Spark copies a row.
    with_short_counts = matches.withColumn(
        "short", F.explode(F.array(short_query_counts))
    )
    return with_short_counts.withColumn(
        "counts", F.explode(F.array(long_query_counts.otherwise(F.col("short"))))
    )


def _score_bm25(
    page_total: int, mean_length: float | None, matches: DataFrame
) -> DataFrame:
    """Add the BM25 ``score`` and a ``key`` that sorts by descending score, then by page ID."""
    length_norm = (
        1
        - BM25_LENGTH_WEIGHT
        + BM25_LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    )

    def score_term(term_freq: Column, doc_freq: Column) -> Column:
        idf = F.log(1 + (page_total - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * (BM25_SATURATION + 1)
            * term_freq
            / (term_freq + BM25_SATURATION * length_norm)
        )

    term_scores = (
        score_term(F.get("counts", n), F.get("page_count", n))
        for n in range(SHORT_QUERY)
    )
    short_query_score = sum(
        F.coalesce(term_score, F.lit(0.0)) for term_score in term_scores
    )
    long_query_score = F.reduce(
        F.zip_with("counts", "page_count", score_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    scaled_score = F.floor(F.col("score") * 10**SCORE_DECIMALS + 0.5)
    return (
        _with_query_term_counts(matches)
        .withColumn(
            "score",
            F.when(F.size("counts") > SHORT_QUERY, long_query_score).otherwise(
                short_query_score
            ),
        )
        .withColumn(
            "key", F.col("page") - scaled_score.cast("decimal(18)") * (2**63 - 1)
        )
    )
