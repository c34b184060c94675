"""Classify pages by topic using their title, content and inbound anchor text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.functions.text import terms
from webindex.learning import training
from webindex.operators.clean import filter_crawled
from webindex.operators.labels import get_latest_labels
from webindex.operators.links import explode_links
from webindex.sources.scratch import checkpoint
from webindex.sources.snapshots import Snapshot


def page_terms(pages: DataFrame) -> DataFrame:
    """Return the distinct hashed ``terms`` of each crawled page's text and inbound anchors."""
    anchor_terms = (
        explode_links(pages)
        .select(F.col("dst").alias("url"), F.explode(terms("anchor")).alias("term"))
        .select("url", training.term_bucket(F.col("term")).alias("bucket"))
        .distinct()
        .groupBy("url")
        .agg(F.collect_list("bucket").alias("anchor_terms"))
    )
    text_terms = F.array_distinct(
        F.transform(terms("title", "content"), training.term_bucket)
    )
    return (
        filter_crawled(pages)
        .select("url", text_terms.alias("terms"))
        .join(anchor_terms, "url", "left")
        .select(
            "url",
            F.array_union("terms", F.coalesce("anchor_terms", F.array())).alias(
                "terms"
            ),
        )
    )


def learn_topics(
    pages: DataFrame, reviews: DataFrame, folder: str, dimensions: int = 1 << 16
) -> Snapshot:
    """Train naive Bayes and publish (url, split, topic, predicted_topic) for every crawled page."""
    examples = checkpoint(
        page_terms(pages)
        .join(get_latest_labels(reviews, "topic"), "url", "left")
        .withColumn("split", training.assign_split("review_id"))
    )
    stages = [
        StringIndexer(
            inputCol="known", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=dimensions, binary=True
        ),
        NaiveBayes(smoothing=0.2),
    ]
    run = training.TrainingRun(folder)
    if model := run.fit(stages, examples.withColumn("known", F.col("topic"))):
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_topic",
            labels=model.stages[0].labels,
        )
        scored = label_decoder.transform(model.transform(examples))
    else:
        scored = examples.withColumn("predicted_topic", F.lit(None).cast("string"))
    return run.publish(
        scored.select("url", "split", "topic", "predicted_topic"),
        MulticlassClassificationEvaluator(metricName="accuracy"),
        label=F.lit(1.0),
        prediction=F.equal_null("topic", "predicted_topic").cast("double"),
    )
