"""Evaluate ranking quality against human relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.operators.labels import compute_mean_grades
from webindex.operators.skew import skew_join, top_n_per_group


def compute_ndcg(judgments: DataFrame, pages: DataFrame, depth: int = 10) -> DataFrame:
    """Compute DCG and NDCG at ``depth`` for each phrase, ordering its judged URLs by rank."""
    grades = compute_mean_grades(judgments)
    ranked = skew_join(grades, pages.select("url", "rank"), "url", "left")
    dcg = F.sum(F.col("grade") / F.log2(F.col("position") + 1))

    def compute_dcg(df: DataFrame, order_by: Column, output_col: str) -> DataFrame:
        top_results = top_n_per_group(df, "phrase", [order_by, "url"], depth)
        return top_results.groupBy("phrase").agg(dcg.alias(output_col))

    ndcg = F.when(
        F.col("ideal") > 0, F.least(F.col("dcg") / F.col("ideal"), F.lit(1.0))
    )
    return (
        grades.groupBy("phrase")
        .agg(F.count("*").alias("judged_urls"))
        .join(compute_dcg(ranked, F.desc_nulls_last("rank"), "dcg"), "phrase")
        .join(compute_dcg(grades, F.desc("grade"), "ideal"), "phrase")
        .select("phrase", "judged_urls", "dcg", ndcg.alias("ndcg"))
    )
