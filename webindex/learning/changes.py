"""Predict whether a page will have changed by its next fetch, to prioritize re-crawling."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.times import SECONDS_PER_HOUR, elapsed_seconds
from webindex.functions.urls import url_path
from webindex.learning import training
from webindex.operators.fetches import FETCH_ORDER, fingerprint_fetches
from webindex.operators.skew import with_window_columns
from webindex.sources.scratch import checkpoint
from webindex.sources.snapshots import Snapshot

FEATURES = ("section", "hours_since", "past_odds", "changed_last_time")
NUM_HASH_FEATURES = 1 << 12


def change_features(fetch_log: DataFrame) -> DataFrame:
    """Return the ``changed`` label and point-in-time features for each refetch."""
    fetches = fingerprint_fetches(fetch_log).drop("title").distinct()
    changed = F.col("digest") != F.col("previous_digest")
    elapsed_hours = (
        elapsed_seconds("previous_fetched_at", "fetched_at") / SECONDS_PER_HOUR
    )
    refetches = (
        with_window_columns(
            fetches, "url", FETCH_ORDER, previous=["digest", "fetched_at"]
        )
        .filter(F.col("position") > 1)
        .select(
            "url",
            *FETCH_ORDER,
            changed.alias("changed"),
            changed.cast("double").alias("label"),
            F.log1p(elapsed_hours).alias("hours_since"),
        )
    )
    past_changes = F.col("running_label") - F.col("label")
    past_refetches = F.col("position") - 1
    return with_window_columns(
        refetches, "url", FETCH_ORDER, sums=["label"], previous=["changed"]
    ).select(
        *refetches.columns,
        F.regexp_extract(url_path("url"), "^/([^/?]*)", 1).alias("section"),
        F.log((past_changes + 1) / (past_refetches - past_changes + 1)).alias(
            "past_odds"
        ),
        F.col("previous_changed").alias("changed_last_time"),
    )


def learn_changes(fetch_log: DataFrame, test_start: datetime, folder: str) -> Snapshot:
    """Train on fetches before ``test_start``; publish (fetch_id, url, split, changed, change_score)."""
    split = F.when(F.col("fetched_at") < F.lit(test_start), "train").otherwise("test")
    examples = checkpoint(change_features(fetch_log).withColumn("split", split))
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        training.logistic_regression(regularization=0.01),
    ]
    run = training.TrainingRun(folder)
    if model := run.fit(stages, examples):
        scored = model.transform(examples).withColumn(
            "change_score", training.positive_class_probability()
        )
    else:
        scored = examples.withColumn("change_score", F.lit(0.5))
    scores = scored.select("fetch_id", "url", "split", "changed", "change_score")
    label = F.col("changed").cast("double")
    return run.publish(scores, training.roc_auc_evaluator("change_score"), label=label)
