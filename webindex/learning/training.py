"""Shared training utilities: train/test splitting, model persistence and evaluation."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName, as_column
from webindex.sources.snapshots import Snapshot, publishing

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
TERM_BUCKETS = 1 << 20


def assign_split(label_id: ColumnOrName) -> Column:
    """Return 'test' for every fifth label id, 'train' for the rest and 'unlabelled' for null."""
    is_test = as_column(label_id) % HOLDOUT_MODULUS == 0
    return F.when(is_test, "test").when(~is_test, "train").otherwise("unlabelled")


def term_bucket(term: Column) -> Column:
    """Hash a term into a fixed number of buckets, so term sets stay bounded at any input size."""
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


def logistic_regression(regularization: float) -> LogisticRegression:
    return LogisticRegression(
        family="binomial", regParam=regularization, maxIter=50, tol=1e-4
    )


def positive_class_probability() -> Column:
    """Return the probability of label 1 predicted by :func:`logistic_regression`."""
    return vector_to_array(F.col("probability"))[1]


def roc_auc_evaluator(score_col: str) -> Evaluator:
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, metricName="areaUnderROC"
    )


class TrainingRun:
    """Fits one model and publishes its scores. Examples have ``split`` and ``label`` columns."""

    def __init__(self, folder: str):
        self.folder = folder
        self.model_path: str | None = None

    def save_and_reload(self, model: PipelineModel) -> PipelineModel:
        """Save and reload the model, so that scoring uses the same artifact that consumers load."""
        self.model_path = f"{self.folder}/model-{uuid.uuid4().hex[:12]}"
        model.save(self.model_path)
        return PipelineModel.load(self.model_path)

    def fit(
        self, stages: Sequence[Estimator | Transformer], examples: DataFrame
    ) -> PipelineModel | None:
        """Fit, save and return a model on the train split, or return None if the split is empty."""
        train_df = examples.filter(F.col("split") == "train")
        if train_df.isEmpty():
            log.warning("%s: no training labels, so no model", self.folder)
            return None
        return self.save_and_reload(Pipeline(stages=list(stages)).fit(train_df))

    def publish(
        self, scores: DataFrame, evaluator: Evaluator, **eval_columns: Column
    ) -> Snapshot:
        """Publish the scores along with the evaluator's metric on the test split.

        ``eval_columns`` defines any columns that the evaluator needs and ``scores`` lacks.
        """
        with publishing() as publication:
            snapshot = publication.write(scores, f"{self.folder}/scores")
            test_df = (
                snapshot.read()
                .filter(F.col("split") == "test")
                .withColumns(eval_columns)
            )
            test_rows = test_df.count()
            snapshot.facts.update(
                model=self.model_path,
                test_rows=test_rows,
                measure=evaluator.getOrDefault("metricName"),
                held_out=evaluator.evaluate(test_df) if test_rows else None,
            )
        log.info("%s: %s", snapshot.path, snapshot.facts)
        return snapshot
