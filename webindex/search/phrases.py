"""Exact-match phrase search over the keyword index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.text import trim_keyword
from webindex.operators.skew import skew_join, top_n_per_group


def clean_search_log(search_log: DataFrame) -> DataFrame:
    """Trim phrases the same way as keywords and drop searches with a null or empty phrase."""
    return search_log.withColumn("phrase", trim_keyword("phrase")).filter(
        F.col("phrase") != ""
    )


def get_distinct_phrases(search_log: DataFrame) -> DataFrame:
    """Deduplicate the searched phrases so that popular ones are evaluated only once."""
    return clean_search_log(search_log).select("phrase").distinct()


def look_up_phrases(phrases: DataFrame, index: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-ranked postings that exactly match each phrase, with the total ``hits``."""
    postings = index.withColumnRenamed("keyword", "phrase")
    matches = skew_join(postings, phrases, "phrase", "left_semi")
    hit_counts = postings.groupBy("phrase").agg(F.count("*").alias("hits"))
    top_matches = top_n_per_group(
        matches, "phrase", [F.desc("rank"), "url"], limit
    ).join(hit_counts, "phrase")
    return top_matches.select("phrase", "position", "url", "rank", "content", "hits")


def compute_search_coverage(search_log: DataFrame, index: DataFrame) -> DataFrame:
    """Count the searches, exact matches and case-insensitive matches for each phrase."""
    search_counts = (
        clean_search_log(search_log)
        .groupBy("phrase")
        .agg(F.count_distinct("search_id").alias("searches"))
    )
    exact_hits = index.groupBy(F.col("keyword").alias("phrase")).agg(
        F.count("*").alias("exact_hits")
    )
    lowercase_phrase = F.lower("phrase").alias("folded")
    case_insensitive_hits = exact_hits.groupBy(lowercase_phrase).agg(
        F.sum("exact_hits").alias("caseless_hits")
    )
    outcome = (
        F.when(F.col("exact_hits") > 0, "answered")
        .when(F.col("caseless_hits") > 0, "case_only")
        .otherwise("unanswered")
    )
    phrase_stats = search_counts.join(exact_hits, "phrase", "left").select(
        "*", lowercase_phrase
    )
    return (
        skew_join(phrase_stats, case_insensitive_hits, "folded", "left")
        .fillna(0)
        .select(
            "phrase",
            "searches",
            "exact_hits",
            "caseless_hits",
            outcome.alias("outcome"),
        )
    )


def build_keyword_completions(
    index: DataFrame, limit: int = 5, max_prefix_length: int = 10
) -> DataFrame:
    """Return the top-ranked keywords for each lowercase ``prefix`` up to ``max_prefix_length``."""
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("folded"), F.lit(max_prefix_length))
    )
    candidates = (
        index.filter(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.max("rank").alias("best_rank"), F.count("*").alias("page_count"))
        .withColumn("folded", F.lower("keyword"))
        .withColumn("length", F.explode(prefix_lengths))
        .withColumn("prefix", F.left("folded", "length"))
    )
    completions = top_n_per_group(
        candidates, "prefix", [F.desc("best_rank"), "keyword"], limit
    )
    return completions.select(
        "prefix", "position", "keyword", "best_rank", "page_count"
    )
