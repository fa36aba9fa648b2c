"""Multinomial naive Bayes. Its statistics are additive, so models can be updated incrementally."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions.metrics import predict_label
from tablefit.functions.vectors import vector_literal, dot


def compute_class_totals(examples: DataFrame) -> DataFrame:
    """Return `label, feature, n_label, total`. Features are counts, so negatives are clipped to 0."""
    return (
        examples.select("label", F.posexplode("features").alias("feature", "value"))
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_label"),
            F.sum(F.greatest("value", F.lit(0.0))).alias("total"),
        )
    )


def merge_class_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Sum the class totals of two sets of examples."""
    return (
        new_totals.unionByName(totals.select(new_totals.columns))
        .groupBy("label", "feature")
        .agg(F.sum("n_label").alias("n_label"), F.sum("total").alias("total"))
    )


def with_log_probabilities(totals: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add `log_prior` and `log_theta` to class totals."""
    class_count = F.col("n_label") + smoothing
    feature_count = F.col("total") + smoothing
    return totals.withColumns(
        {
            "log_prior": F.log(
                class_count / F.sum(class_count).over(Window.partitionBy("feature"))
            ),
            "log_theta": F.log(
                feature_count / F.sum(feature_count).over(Window.partitionBy("label"))
            ),
        }
    )


@dataclass(frozen=True)
class BayesModel:
    """Binary classifier that scores the log-odds of label 1 as a linear function of the features.

    If a label is missing from the training data, the score is undefined and `only_label` is always
    predicted.
    """

    bias: float
    weights: np.ndarray
    only_label: int | None = None

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> "BayesModel":
        return cls.from_table(
            with_log_probabilities(compute_class_totals(examples), smoothing)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "BayesModel":
        params = table.toArrow().sort_by(
            [("label", "ascending"), ("feature", "ascending")]
        )
        labels = set(params["label"].to_pylist())
        if len(labels) < 2:
            return cls(0.0, np.empty(0), only_label=max(labels, default=0))
        log_prior = params["log_prior"].to_numpy()
        log_theta = params["log_theta"].to_numpy().reshape(2, -1)
        return cls(float(log_prior[-1] - log_prior[0]), log_theta[1] - log_theta[0])

    def score(self, features: Column) -> Column:
        if self.only_label is not None:
            return F.lit(None).cast("double")
        return self.bias + dot(features, vector_literal(self.weights))

    def label(self, score: Column) -> Column:
        return (
            predict_label(score) if self.only_label is None else F.lit(self.only_label)
        )

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        if self.only_label is not None:
            return np.full(len(vectors), bool(self.only_label))
        return self.bias + vectors @ self.weights > 0
