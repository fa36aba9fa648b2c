"""A fitted decision tree that can be exported as a DataFrame and truncated at any depth."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablefit.runtime import create_dataframe
from tablefit.tasks import map_vectors

NODE_SCHEMA = """
    node_id int, feature int, threshold double, n_examples bigint, n_positive bigint, prediction int
"""


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays with one entry per node, root first.

    Leaves have a negative `feature`. Rows whose feature is at most the threshold go left. A node
    predicts the majority label of the training examples that reached it, or 0 on a tie.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_negative: np.ndarray
    n_positive: np.ndarray

    @classmethod
    def empty(cls) -> "Tree":
        """Return the single-leaf tree for an empty training set."""
        return cls(*(np.array([value]) for value in (-1, np.nan, -1, -1, 0, 0)))

    def predict_at(self, vectors: np.ndarray, depths: Sequence[int]) -> np.ndarray:
        """Return one column of predictions per depth, with the tree truncated at that depth."""
        labels_by_depth = self._labels_by_depth(vectors)
        return np.column_stack(
            [labels_by_depth[min(depth, len(labels_by_depth) - 1)] for depth in depths]
        )

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        return self._labels_by_depth(vectors)[-1]

    def transform(self, df: DataFrame, width: int) -> DataFrame:
        """Add a `prediction` column with the leaf label for each row's `features`."""

        def predict_batch(vectors: np.ndarray) -> list[np.ndarray]:
            return [self.predict(vectors).astype(np.int32)]

        return map_vectors(
            df, width, predict_batch, "prediction int", keep_features=True
        )

    def _labels_by_depth(self, vectors: np.ndarray) -> list[np.ndarray]:
        majority_labels = self.n_positive > self.n_negative
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), int)
        labels_by_depth = [majority_labels[nodes]]
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = vectors[rows, self.feature[nodes]] <= self.threshold[nodes]
            children = np.where(goes_left, self.left[nodes], self.right[nodes])
            nodes = np.where(is_internal, children, nodes)
            labels_by_depth.append(majority_labels[nodes])
        return labels_by_depth

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. The root has ID 1, and node i has children 2i and 2i + 1."""
        rows, stack = [], [(0, 1)]
        while stack:
            index, node_id = stack.pop()
            n_negative = int(self.n_negative[index])
            n_positive = int(self.n_positive[index])
            split = (None, None)
            if self.feature[index] >= 0:
                split = (int(self.feature[index]), float(self.threshold[index]))
                stack += [
                    (self.left[index], 2 * node_id),
                    (self.right[index], 2 * node_id + 1),
                ]
            if n_negative + n_positive:
                rows.append(
                    (
                        node_id,
                        *split,
                        n_negative + n_positive,
                        n_positive,
                        int(n_positive > n_negative),
                    )
                )
        return create_dataframe(spark, sorted(rows), NODE_SCHEMA)
