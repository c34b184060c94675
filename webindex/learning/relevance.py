"""Train a relevance model on human judgments to combine text match and link rank into one score."""

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.text import fingerprint, terms
from webindex.learning import training
from webindex.operators.labels import (
    BEST_GRADE,
    WORST_GRADE,
    compute_mean_grades,
    filter_valid_judgments,
)
from webindex.operators.skew import skew_join
from webindex.sources.scratch import checkpoint
from webindex.sources.snapshots import Snapshot

FIELDS = {
    "title": ["title"],
    "body": ["content"],
    "text": ["title", "content"],
    "address": ["url"],
}
FEATURES = (
    *[f"{measure}_in_{field}" for field in FIELDS for measure in ("share", "all")],
    "rank",
    "length",
)


def match_features(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add per-field query term coverage, page rank and page length to (phrase, url) rows.

    Terms are matched with a join, so a long page is tokenized once however often it was rated.
    """
    keyed_pairs = pairs.withColumns(
        {
            "phrase_key": fingerprint("phrase"),
            "wanted": F.array_distinct(terms("phrase")),
        }
    )
    field_terms = F.array(
        *[F.array_distinct(terms(*columns)) for columns in FIELDS.values()]
    )
    page_terms = pages.select(
        "url", F.posexplode(field_terms).alias("field", "terms")
    ).select("url", "field", F.explode("terms").alias("term"))
    query_terms = keyed_pairs.select(
        "phrase_key", "url", F.explode("wanted").alias("term")
    )
    match_counts = (
        skew_join(query_terms, page_terms.hint("merge"), ["url", "term"])
        .groupBy("phrase_key", "url")
        .agg(
            *[
                F.count_if(F.col("field") == i).alias(name)
                for i, name in enumerate(FIELDS)
            ]
        )
    )
    page_stats = pages.select("url", "rank", F.length("content").alias("length"))
    coverage = {
        name: F.zeroifnull(F.try_divide(name, F.size("wanted"))) for name in FIELDS
    }
    pairs_with_counts = keyed_pairs.join(match_counts, ["phrase_key", "url"], "left")
    return skew_join(pairs_with_counts, page_stats, "url", "left").select(
        *pairs.columns,
        *[ratio.alias(f"share_in_{name}") for name, ratio in coverage.items()],
        *[(ratio == 1).alias(f"all_in_{name}") for name, ratio in coverage.items()],
        *[F.log1p(F.zeroifnull(name)).alias(name) for name in ("rank", "length")],
    )


def learn_relevance(judgments: DataFrame, pages: DataFrame, folder: str) -> Snapshot:
    """Publish (phrase, url, split, grade, score) per rated pair, splitting train/test by phrase."""
    splits = (
        filter_valid_judgments(judgments)
        .groupBy("phrase")
        .agg(training.assign_split(F.min("judgment_id")).alias("split"))
    )
    rated_pages = pages.join(judgments.select("url").distinct(), "url", "left_semi")
    examples = checkpoint(
        match_features(
            skew_join(compute_mean_grades(judgments), splits, "phrase"), rated_pages
        )
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(labelCol="grade", regParam=0.01, solver="normal"),
    ]
    run = training.TrainingRun(folder)
    if model := run.fit(stages, examples):
        scored = model.transform(examples)
    else:
        scored = examples.withColumn(
            "prediction", F.lit((WORST_GRADE + BEST_GRADE) / 2)
        )
    score = F.least(F.greatest("prediction", F.lit(WORST_GRADE)), F.lit(BEST_GRADE))
    return run.publish(
        scored.select("phrase", "url", "split", "grade", score.alias("score")),
        RegressionEvaluator(predictionCol="score", labelCol="grade", metricName="rmse"),
    )
