"""Linear classifiers without an intercept, trained by full-batch gradient descent.

The `pyspark.ml` estimators have no step size and train one model at a time. Here the step size is
a tunable hyperparameter, and any number of candidate models share each pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import vector_literal, dot
from tablefit.operators.blocks import Block, Transform, VectorBlocks, add_each
from tablefit.operators.encoding import Scaler
from tablefit.runtime import create_dataframe
from tablefit.tasks import map_vectors, row_dot_products

LOSSES = ("logistic", "hinge")
PENALTIES = ("none", "l2", "l1")

# Training converges once an iteration changes the weights by less than this fraction of their norm.
TOLERANCE = 0.001


@dataclass(frozen=True)
class GradientDescentConfig:
    """Hyperparameters for one model. Iteration t moves by `step / sqrt(t)` times the mean gradient.

    `view` transforms the shared features into this model's input, for example by scaling them.
    """

    loss: str = "logistic"
    penalty: str = "none"
    reg: float = 0.0
    step: float = 1.0
    max_iterations: int = 10
    view: Transform = np.asarray

    def __post_init__(self):
        if self.loss not in LOSSES or self.penalty not in PENALTIES:
            raise ValueError(
                f"loss must be one of {LOSSES} and penalty one of {PENALTIES}"
            )
        if self.step <= 0 or self.reg < 0 or self.max_iterations < 1:
            raise ValueError(
                "step and max_iterations must be positive, and reg not negative"
            )


LOGISTIC_CONFIG = GradientDescentConfig()
SVM_CONFIG = GradientDescentConfig(loss="hinge", penalty="l2", reg=0.01)


@dataclass(frozen=True)
class LinearModel:
    settings: GradientDescentConfig
    weights: np.ndarray
    iterations: int = 0
    finished: bool = False

    @property
    def weight_norm(self) -> float:
        return float(np.linalg.norm(self.weights))

    def score(self, features: Column) -> Column:
        """Return the margin for features that have already been transformed as in training."""
        return dot(features, vector_literal(self.weights))

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the model's `view` transform to the shared features and predict their labels."""
        return self.settings.view(vectors) @ self.weights > 0

    def gradient_sum(self, block: Block) -> np.ndarray:
        vectors = self.settings.view(block.vectors)
        return (
            loss_derivatives(self.settings.loss, vectors @ self.weights, block.labels)
            @ vectors
        )

    def advance(self, gradient: np.ndarray) -> "LinearModel":
        """Return the model after one gradient descent step using the mean `gradient`."""
        settings = self.settings
        iteration = self.iterations + 1
        step_size = settings.step / math.sqrt(iteration)
        decay = 1 - step_size * settings.reg if settings.penalty == "l2" else 1.0
        weights = decay * self.weights - step_size * gradient
        if settings.penalty == "l1":
            weights -= weights.clip(-step_size * settings.reg, step_size * settings.reg)
        update_norm = np.linalg.norm(weights - self.weights)
        converged = iteration > 1 and update_norm < TOLERANCE * max(
            np.linalg.norm(weights), 1
        )
        finished = converged or iteration >= settings.max_iterations
        return LinearModel(settings, weights, iteration, bool(finished))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (feature, weight, self.iterations)
            for feature, weight in enumerate(self.weights)
        )
        return create_dataframe(spark, rows, "feature int, weight double, rounds int")


@dataclass(frozen=True)
class ScaledClassifier:
    """Model weights bundled with the scaler used in training, for scoring raw features."""

    SCHEMA = f"{Scaler.SCHEMA}, weight double"

    scaler: Scaler
    weights: np.ndarray

    def score(self, features: Column) -> Column:
        return dot(self.scaler.scaled(features), vector_literal(self.weights))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = enumerate(zip(self.scaler.mean, self.scaler.deviation, self.weights))
        return create_dataframe(
            spark, ((feature, *row) for feature, row in rows), self.SCHEMA
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "ScaledClassifier":
        params = (
            df.select("feature", "mean", "deviation", "weight")
            .toArrow()
            .sort_by("feature")
        )
        _, mean, deviation, weights = (column.to_numpy() for column in params.columns)
        return cls(Scaler(mean, deviation), weights)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that avoids overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def loss_derivatives(loss: str, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the derivative of each example's loss with respect to its margin."""
    if loss == "logistic":
        return sigmoid(margins) - labels
    signs = 2.0 * labels - 1
    return np.where(signs * margins < 1, -signs, 0.0)


def fit_linear(
    examples: VectorBlocks, configs: Sequence[GradientDescentConfig]
) -> list[LinearModel]:
    """Train one model per config, starting from zero weights.

    Models stop independently, and those still training share each pass over the data.
    """
    empty_input = np.empty((0, examples.width))
    models = [
        LinearModel(config, np.zeros(config.view(empty_input).shape[1]))
        for config in configs
    ]
    while active_indices := [i for i, model in enumerate(models) if not model.finished]:
        count, *gradient_sums = _sum_gradients(
            examples, [models[i] for i in active_indices]
        )
        if not count:
            break
        for i, gradient_sum in zip(active_indices, gradient_sums):
            models[i] = models[i].advance(gradient_sum / count)
    return models


def score_models(
    df: DataFrame, scaler: Scaler, models: Sequence[LinearModel]
) -> DataFrame:
    """Replace raw `features` with one row per model, holding its index (`model`) and `score`."""
    weights = np.array([model.weights for model in models])

    def compute_margins(vectors: np.ndarray) -> list[np.ndarray]:
        return [row_dot_products(scaler.apply(vectors), weights)]

    scored_df = map_vectors(df, scaler.width, compute_margins, "scores array<double>")
    return scored_df.select("*", F.posexplode("scores").alias("model", "score")).drop(
        "scores"
    )


def _sum_gradients(examples: VectorBlocks, models: list[LinearModel]) -> list:
    def aggregate_block(block: Block) -> list:
        return [len(block.labels), *(model.gradient_sum(block) for model in models)]

    return examples.reduce(aggregate_block, add_each)
