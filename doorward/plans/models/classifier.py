"""Train a hostile IP classifier on behaviour features, using analyst verdicts as labels."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.verdicts import get_latest_verdicts
from doorward.plans.hunting.profiles import build_activity_profiles
from doorward.schemas import Schema
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.files import Folder

EVALUATION_SCHEMA: Schema = {
    "hostile_ips": "bigint",
    "harmless_ips": "bigint",
    "area_under_roc": "double",
}

_NON_FEATURE_COLUMNS = ("ip", "label", "split")

log = logging.getLogger(__name__)


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build numeric behaviour features for each IP. None are derived from the IP string itself."""
    event_count = F.col("events")
    return build_activity_profiles(events).select(
        "ip",
        *[
            (F.col(name) / event_count).alias(f"{name}_share")
            for name in ("logins", "failures", "scans")
        ],
        *[
            F.log1p(name).alias(f"log_{name}")
            for name in ("events", "ports", "active_days", "peak_failures")
        ],
    )


def with_labels(
    features: DataFrame, verdicts: DataFrame, test_start: datetime
) -> DataFrame:
    """Add each IP's latest verdict as ``label``, and assign a ``split`` based on its review date.

    A temporal split evaluates the model the way it is used: on cases reviewed after it was
    trained.
    """
    split = F.when(F.col("reviewed_at") < test_start, "train").otherwise("test")
    labels = get_latest_verdicts(verdicts).select(
        "ip", F.col("hostile").alias("label"), split.alias("split")
    )
    return features.join(labels, "ip", "left").fillna({"split": "unlabelled"})


def train(labelled: DataFrame, regularization: float = 0.02) -> PipelineModel:
    """Fit a logistic regression on degree-2 polynomial features, using the train split only."""
    feature_cols = labelled.drop(*_NON_FEATURE_COLUMNS).columns
    train_df = labelled.filter(F.col("split") == "train").select(
        *feature_cols, F.col("label").cast("double").alias("target")
    )
    # Add one all-zero row per class so the fit is well defined even if the labels lack a class.
    dummy_rows = [[*[0.0] * len(feature_cols), target] for target in (0.0, 1.0)]
    dummy_df = create_literal_dataframe(
        labelled.sparkSession, dummy_rows, dict(train_df.dtypes)
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="plain"),
        PolynomialExpansion(degree=2, inputCol="plain", outputCol="features"),
        LogisticRegression(labelCol="target", regParam=regularization, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df.union(dummy_df))


def with_score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``: the predicted probability that the IP is hostile."""
    hostile_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        *features.columns, hostile_probability.alias("score")
    )


def evaluate_test_split(scored: DataFrame) -> DataFrame:
    """Return one ``EVALUATION_SCHEMA`` row for the test split. ROC AUC is null unless both classes are present."""
    test_df = scored.filter(F.col("split") == "test")
    hostile_count, harmless_count = test_df.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    auc = None
    if hostile_count and harmless_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(test_df.select("score", F.col("label").cast("double")))
    return create_literal_dataframe(
        scored.sparkSession, [(hostile_count, harmless_count, auc)], EVALUATION_SCHEMA
    )


class ModelRegistry:
    """Store trained models and their evaluation metrics in ``hostile_ip_model/version=<n>`` directories."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = Folder(spark, base_dir) / "hostile_ip_model"

    def add(self, model: PipelineModel, metrics: DataFrame) -> None:
        """Publish a new model version, which becomes visible only once it is fully written."""
        staging_dir = self.folder.scratch()
        version_dir = self.folder.next("version")
        model.save((staging_dir / "model").path)
        metrics.write.parquet((staging_dir / "quality").path)
        staging_dir.move_to(version_dir)
        log.info(
            "saved %s; on held-out verdicts: %s",
            version_dir.path,
            metrics.first().asDict(),
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Score each IP with the latest model. The events should span about as long as the training data."""
        version = self.folder.last("version")
        if not version:
            raise FileNotFoundError(f"No model has been saved in {self.folder.path}.")
        model = PipelineModel.load((self.folder / f"version={version}/model").path)
        return with_score(build_behaviour_features(events), model).select("ip", "score")
