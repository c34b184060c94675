"""Queries that train a model on the standard tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from webindex.plans import learning
from webindex.queries.inputs import get_table_path
from webindex.sources.scratch import new_scratch_path

# Fetches at or after this timestamp form the holdout test set for the page change model.
CHANGE_TEST_START = "2024-03-11T00:00+00:00"


def learn_link_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a link spam classifier on labeled pages and score every stored URL."""
    input_paths = get_table_path(data_dir, "page_store"), get_table_path(
        data_dir, "page_reviews"
    )
    return learning.train_spam_model(
        spark, *input_paths, new_scratch_path(spark, "spam")
    ).read()


def learn_page_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic classifier on title, content and inbound anchor text, and label each page."""
    input_paths = get_table_path(data_dir, "page_store"), get_table_path(
        data_dir, "page_reviews"
    )
    return learning.train_topic_model(
        spark, *input_paths, new_scratch_path(spark, "topics")
    ).read()


def learn_result_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on relevance judgments to combine text match and PageRank into one score."""
    input_paths = get_table_path(data_dir, "judgments"), get_table_path(
        data_dir, "page_store"
    )
    return learning.train_relevance_model(
        spark, *input_paths, new_scratch_path(spark, "relevance")
    ).read()


def learn_page_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the probability that a page has changed by its next fetch."""
    fetch_log_path = get_table_path(data_dir, "fetch_log")
    output_dir = new_scratch_path(spark, "changes")
    return learning.train_change_model(
        spark, fetch_log_path, CHANGE_TEST_START, output_dir
    ).read()


def learn_keyword_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the index's keywords by their pages' text, and suggest related keywords."""
    index_path = get_table_path(data_dir, "index_store")
    return learning.train_keyword_clusters(
        spark, index_path, new_scratch_path(spark, "clusters")
    ).read()
