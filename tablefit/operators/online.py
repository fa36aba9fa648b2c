"""Online models that are updated one batch at a time without revisiting earlier batches."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablefit.operators import kmeans
from tablefit.operators.blocks import Block, VectorBlocks, add_each
from tablefit.operators.linear import sigmoid
from tablefit.runtime import create_dataframe

# Shrinks the weights towards 0 with the strength of about four examples, keeping small batches stable.
PRIOR_CURVATURE = 1.0
# Micro-clusters per centroid used to summarise a batch, and the k-means iterations to fit them.
FINE_CLUSTERS = 4
FINE_ITERATIONS = 2


@dataclass(frozen=True)
class OnlineLogistic:
    """Logistic regression that minimises a quadratic upper bound on the loss of all batches so far.

    `curvature` is the state accumulated from earlier batches. It weights every example equally
    regardless of batch boundaries, and removes the need to tune a step size.
    """

    SCHEMA = "feature int, weight double, curvature array<double>, n_seen bigint"

    weights: np.ndarray
    curvature: np.ndarray
    n_seen: int

    @classmethod
    def from_table(cls, df: DataFrame, width: int) -> "OnlineLogistic":
        """Load the model from `df`, or return an untrained model if `df` is empty."""
        state = df.toArrow().sort_by("feature").to_pydict()
        if not state["feature"]:
            return cls(np.zeros(width), PRIOR_CURVATURE * np.eye(width), 0)
        return cls(
            np.array(state["weight"]), np.array(state["curvature"]), state["n_seen"][0]
        )

    def update(self, batch: VectorBlocks) -> "OnlineLogistic":
        def aggregate_block(block: Block) -> list:
            errors = sigmoid(block.vectors @ self.weights) - block.labels
            return [
                len(errors),
                errors @ block.vectors,
                block.vectors.T @ block.vectors / 4,
            ]

        count, gradient, batch_curvature = batch.reduce(aggregate_block, add_each)
        curvature = self.curvature + batch_curvature
        weights = self.weights - np.linalg.solve(curvature, gradient)
        return OnlineLogistic(weights, curvature, self.n_seen + count)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = enumerate(zip(self.weights, self.curvature))
        return create_dataframe(
            spark, ((i, *row, self.n_seen) for i, row in rows), self.SCHEMA
        )


@dataclass(frozen=True)
class OnlineKMeans:
    """Online k-means, where each centroid is the mean of the vectors assigned to it on arrival."""

    SCHEMA = "cluster int, center array<double>, size bigint"

    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame, k: int, width: int) -> "OnlineKMeans":
        """Load the model from `df`, or start with `k` empty clusters if `df` is empty."""
        state = df.toArrow().sort_by("cluster").to_pydict()
        if not state["cluster"]:
            return cls(np.zeros((k, width)), np.zeros(k, int))
        return cls(np.array(state["center"]), np.array(state["size"]))

    def update(self, batch: VectorBlocks) -> "OnlineKMeans":
        """Fit micro-clusters to a batch, then merge old and new clusters to k, lowest cost first.

        New clusters usually merge into existing ones. However, a new group of vectors can also get
        its own centroid, which simply moving the centroids towards each batch would never allow.
        """
        k = len(self.sizes)
        (fit,) = kmeans.fit_kmeans(
            batch, [FINE_CLUSTERS * k], FINE_ITERATIONS, restarts=1
        )
        centres = np.vstack([self.centres, fit.best.centres])
        sizes = np.concatenate([self.sizes, fit.best.sizes])
        while len(sizes) > k:
            target, source = _find_min_cost_merge(centres, sizes)
            total = sizes[target] + sizes[source]
            centres[target] += (
                (centres[source] - centres[target]) * sizes[source] / max(total, 1)
            )
            sizes[target] = total
            centres[source], sizes[source] = centres[-1], sizes[-1]
            centres, sizes = centres[:-1], sizes[:-1]
        return OnlineKMeans(centres, sizes)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.sizes)), self.centres, self.sizes)
        return create_dataframe(spark, rows, self.SCHEMA)


def _find_min_cost_merge(centres: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """Return the two clusters to merge, lower index first.

    The pair minimises the increase in the within-cluster sum of squares (Ward's criterion).
    """
    first, second = np.triu_indices(len(sizes), 1)
    diffs = centres[first] - centres[second]
    weights = sizes[first] * (
        sizes[second] / np.maximum(sizes[first] + sizes[second], 1)
    )
    best_pair = (weights * np.vecdot(diffs, diffs)).argmin()
    return first[best_pair], second[best_pair]
