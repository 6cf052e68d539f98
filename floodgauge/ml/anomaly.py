"""Anomaly detection by Mahalanobis distance from normal traffic; needs no attack examples."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, sqrt

from floodgauge.session import cached
from floodgauge.sources.files import HadoopFileSystem

# Added to the covariance diagonal so that zero-variance features still give a finite distance.
_COVARIANCE_RIDGE = 1e-3
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class AnomalyModel:
    """The mean vector and whitening matrix of normal traffic, and the anomaly threshold ``cut``."""

    features: list[str]
    centre: list[float]
    whitening: list[list[float]]
    cut: float

    @classmethod
    def fit(
        cls,
        normal_df: DataFrame,
        features: Sequence[str],
        false_positive_rate: float = 0.05,
    ) -> AnomalyModel:
        """Fit on normal examples, with a threshold that about ``false_positive_rate`` exceed."""
        with cached(normal_df.select(*features)) as examples:
            mean, covariance = _compute_mean_and_covariance(examples)
            cholesky_factor = np.linalg.cholesky(
                covariance + _COVARIANCE_RIDGE * np.eye(len(features))
            )
            whitening = np.tril(np.linalg.inv(cholesky_factor))
            model = cls(list(features), mean.tolist(), whitening.tolist(), cut=0.0)
            threshold = percentile_approx(
                model.distance(), 1 - false_positive_rate, _QUANTILE_ACCURACY
            )
            return replace(model, cut=examples.agg(threshold).first()[0] or 0.0)

    def distance(self) -> Column:
        """Return the Mahalanobis distance of each example from the training mean."""
        offsets = [
            f"({name} - {mean!r}D)" for name, mean in zip(self.features, self.centre)
        ]
        whitened_exprs = [
            " + ".join(
                f"{weight!r}D * {offset}"
                for weight, offset in zip(row, offsets)
                if weight
            )
            for row in self.whitening
        ]
        return sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``is_anomaly`` to a batch or streaming DataFrame."""
        scored_df = examples.withColumn("anomaly_score", self.distance())
        return scored_df.withColumn("is_anomaly", col("anomaly_score") > self.cut)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its threshold as a single JSON file. Fails if ``path`` exists."""
        HadoopFileSystem(spark, path).create_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        """Load a saved model."""
        return cls(**json.loads(HadoopFileSystem(spark, path).read_text(path)))


def _compute_mean_and_covariance(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and covariance matrix of all columns."""
    num_features = len(examples.columns)
    if examples.count() < 2:
        return np.zeros(num_features), np.eye(num_features)
    vectors_df = VectorAssembler(
        inputCols=examples.columns, outputCol="vector"
    ).transform(examples)
    summary = vectors_df.select(
        Summarizer.metrics("mean", "std").summary(col("vector"))
    ).first()[0]
    correlation = np.nan_to_num(
        Correlation.corr(vectors_df, "vector").first()[0].toArray()
    )
    stddev = summary["std"].toArray()
    return summary["mean"].toArray(), correlation * np.outer(stddev, stddev)
