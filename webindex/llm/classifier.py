"""A quality classifier using gradient-boosted trees on document-level text statistics.

The forest is trained on a bounded sample of labelled documents and takes a few kilobytes.
Scoring is a single pass over the corpus without a shuffle, and depends only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.llm.batches import from_matrix, slice_batches, to_matrix
from webindex.llm.boosting import BoostingConfig, Forest, fit_forest
from webindex.llm.columns import bounded_sample, unpack_row, text_or_empty, pack_row
from webindex.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from webindex.llm.workspace import ship_code

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout excluded from training. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to at most ``max_rows`` labelled documents that are not held out.

    Sampling uses a hash of the ids, so it does not depend on row order. Null ids and labels other
    than 0 and 1 are ignored. Multiple labels for an id are averaged, and duplicate rows are
    dropped. If there are no labels, every score is 0.5.
    """
    ship_code(docs.sparkSession)
    label = F.col(label_col).cast("int")
    train_labels = labels.filter(
        F.col("doc_id").isNotNull() & ~is_held_out() & label.isin(0, 1)
    )
    mean_labels = train_labels.groupBy("doc_id").agg(F.avg(label).alias("label"))
    sampled_labels = bounded_sample(
        mean_labels, "doc_id", max_rows, mean_labels.count()
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return from_matrix(_extract_features(texts))

    examples = labelled_docs.select(
        "doc_id", "label", featurize("text").alias("statistics")
    ).distinct()
    sample = examples.orderBy("doc_id", "statistics").limit(max_rows).toArrow()
    features = (
        to_matrix(sample["statistics"])
        if len(sample)
        else np.empty((0, len(FEATURE_NAMES)))
    )
    return fit_forest(features, sample["label"].to_numpy(), config)


def score_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the predicted probability of label 1.

    Null text is scored as an empty string, and an existing ``score`` column is overwritten.
    Identical texts get identical scores regardless of other columns, long texts are not truncated,
    and empty input returns no rows.
    """
    ship_code(docs.sparkSession)
    return unpack_row(
        docs.select(pack_row(), _score_column(forest).alias("score")),
        score=F.col("score"),
    )


def filter_by_score(docs: DataFrame, forest: Forest, min_score: float) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with their columns unchanged."""
    ship_code(docs.sparkSession)
    return docs.filter(_score_column(forest) >= min_score)


def _score_column(forest: Forest) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.predict(_extract_features(texts)))

    return score(text_or_empty())


def _extract_features(texts: pa.Array) -> np.ndarray:
    matrices = [
        compute_text_statistics(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    return np.vstack([np.empty((0, len(FEATURE_NAMES))), *matrices])
