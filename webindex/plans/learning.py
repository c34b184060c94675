"""Jobs that train a model on stored tables, save it and publish its scores."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from webindex import schemas
from webindex.learning import changes, clusters, relevance, spam, topics
from webindex.sources.snapshots import Snapshot
from webindex.sources.tables import read_table, scan_index, scan_pages


def train_spam_model(
    spark: SparkSession, pages: str, reviews: str, folder: str
) -> Snapshot:
    """Train a link spam classifier on labeled pages and score every URL."""
    labels = read_table(spark, reviews, schemas.PAGE_REVIEWS_SCHEMA)
    return spam.learn_spam(scan_pages(spark, pages), labels, folder)


def train_topic_model(
    spark: SparkSession, pages: str, reviews: str, folder: str
) -> Snapshot:
    """Train a topic classifier on labeled pages and predict the topic of every fetched page."""
    labels = read_table(spark, reviews, schemas.PAGE_REVIEWS_SCHEMA)
    return topics.learn_topics(scan_pages(spark, pages), labels, folder)


def train_relevance_model(
    spark: SparkSession, judgments: str, pages: str, folder: str
) -> Snapshot:
    """Train a model to predict the human relevance grade of a page for a query phrase."""
    judgments_df = read_table(spark, judgments, schemas.JUDGMENTS_SCHEMA)
    return relevance.learn_relevance(judgments_df, scan_pages(spark, pages), folder)


def train_change_model(
    spark: SparkSession, log: str, test_from: str, folder: str
) -> Snapshot:
    """Train a model on the fetch log to predict the probability a page changes between fetches."""
    test_start = datetime.fromisoformat(test_from)
    test_start = test_start if test_start.tzinfo else test_start.replace(tzinfo=UTC)
    return changes.learn_changes(
        read_table(spark, log, schemas.FETCH_LOG_SCHEMA), test_start, folder
    )


def train_keyword_clusters(
    spark: SparkSession,
    postings: str,
    folder: str,
    cluster_count: int = clusters.CLUSTERS,
) -> Snapshot:
    """Cluster the index's keywords by page text and suggest related keywords."""
    return clusters.cluster_keywords(scan_index(spark, postings), folder, cluster_count)
