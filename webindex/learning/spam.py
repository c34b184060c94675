"""Detect link spam from page-level and host-level link and text features."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.links import link_count
from webindex.functions.text import terms
from webindex.functions.urls import host_of
from webindex.learning import training
from webindex.operators.labels import get_latest_labels
from webindex.operators.links import get_cross_host_links, count_links_by_url
from webindex.operators.skew import skew_join
from webindex.sources.scratch import checkpoint
from webindex.sources.snapshots import Snapshot

# Page features are ratios, so that a large legitimate site does not look like an extreme link farm.
PAGE_FEATURES = ("exchanged", "outside", "unanswered", "repetition", "link_density")
HOST_FEATURES = ("host_pages", *[f"host_{name}" for name in PAGE_FEATURES])


def spam_features(pages: DataFrame) -> DataFrame:
    """Return each URL's page features and their means over the crawled pages of its host."""
    page_stats = pages.withColumn("terms", terms("content")).select(
        "url",
        host_of("url").alias("host"),
        F.col("title").isNotNull().alias("crawled"),
        link_count("outlinks").alias("links"),
        F.size("terms").alias("words"),
        F.size(F.array_distinct("terms")).alias("distinct_words"),
    )
    # Cross-host links, especially reciprocal ones, are the main signal of a link farm.
    outbound, inbound, reciprocal = map(F.zeroifnull, ("sent", "received", "returned"))
    num_links = F.col("links")
    num_words = F.col("words")
    ratios = {
        "exchanged": reciprocal / (outbound + inbound - reciprocal + 1),
        "outside": outbound / (num_links + 1),
        "unanswered": (inbound - reciprocal) / (inbound + 1),
        "repetition": (num_words - F.col("distinct_words")) / (num_words + 1),
        "link_density": num_links / (num_links + num_words + 1),
    }
    page_features = checkpoint(
        page_stats.join(
            count_links_by_url(get_cross_host_links(pages)), "url", "left"
        ).withColumns(ratios)
    )
    host_features = (
        page_features.filter("crawled")
        .groupBy("host")
        .agg(F.log1p(F.count("*")), *[F.avg(name) for name in PAGE_FEATURES])
        .toDF("host", *HOST_FEATURES)
    )
    features = skew_join(page_features, host_features, "host", "left").fillna(0.0)
    return features.select("url", *PAGE_FEATURES, *HOST_FEATURES)


def learn_spam(pages: DataFrame, reviews: DataFrame, folder: str) -> Snapshot:
    """Train a spam classifier and publish (url, split, is_spam, spam_score) for every page."""
    examples = checkpoint(
        spam_features(pages)
        .join(get_latest_labels(reviews, "is_spam"), "url", "left")
        .withColumn("split", training.assign_split("review_id"))
    )
    label = F.col("is_spam").cast("double")
    stages = [
        VectorAssembler(
            inputCols=[*PAGE_FEATURES, *HOST_FEATURES], outputCol="features"
        ),
        training.logistic_regression(regularization=0.05),
    ]
    run = training.TrainingRun(folder)
    if model := run.fit(stages, examples.withColumn("label", label)):
        scored = model.transform(examples).withColumn(
            "spam_score", training.positive_class_probability()
        )
    else:
        scored = examples.withColumn("spam_score", F.lit(0.5))
    scores = scored.select("url", "split", "is_spam", "spam_score")
    return run.publish(scores, training.roc_auc_evaluator("spam_score"), label=label)
