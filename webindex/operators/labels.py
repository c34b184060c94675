"""Aggregate human ratings into one label per page or search result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORST_GRADE, BEST_GRADE = 0, 3


def get_latest_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return the latest non-null value of ``label_col`` for each URL, with its ``review_id``."""
    return (
        reviews.filter(F.col(label_col).isNotNull())
        .groupBy("url")
        .agg(
            F.max_by(label_col, "review_id").alias(label_col),
            F.max("review_id").alias("review_id"),
        )
    )


def filter_valid_judgments(judgments: DataFrame) -> DataFrame:
    """Return the judgments whose grade is within the valid range."""
    return judgments.filter(F.col("grade").between(WORST_GRADE, BEST_GRADE))


def compute_mean_grades(judgments: DataFrame) -> DataFrame:
    """Average the valid ``grade`` values for each (phrase, url) pair."""
    return (
        filter_valid_judgments(judgments)
        .groupBy("phrase", "url")
        .agg(F.avg("grade").alias("grade"))
    )
