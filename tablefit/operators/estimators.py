"""Classifiers trained with `pyspark.ml`: decision trees and fully converged logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.trees import Tree
from tablefit.runtime import cached, run_concurrently, new_temp_path, get_shared_dir

SEED = 123
# Candidate split thresholds per feature.
TREE_BINS = 64
# Smaller gains are floating-point noise and should not trigger a split.
MIN_GAIN = 1e-12

_TREE_NODE_SCHEMA = """
    id int, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
"""


def fit_trees(
    examples_df: DataFrame, width: int, impurities: Sequence[str], max_depth: int
) -> list[Tree]:
    """Fit one decision tree per impurity measure (`entropy` or `gini`).

    Trees grow greedily, so each can be truncated to get the tree for any smaller depth.
    """
    spark = examples_df.sparkSession
    get_shared_dir(spark)

    def fit_tree(impurity: str) -> Tree:
        model = DecisionTreeClassifier(
            impurity=impurity,
            maxDepth=max_depth,
            maxBins=TREE_BINS,
            minInfoGain=MIN_GAIN,
            seed=SEED,
        ).fit(train_df)
        # The Python API doesn't expose tree nodes, so read them from the saved model.
        model_path = new_temp_path(spark, "tree")
        model.write().save(model_path)
        model_df = spark.read.schema(_TREE_NODE_SCHEMA).parquet(f"{model_path}/data")
        nodes_df = model_df.select(
            "id",
            "split.featureIndex",
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(np.nan)),
            "leftChild",
            "rightChild",
            F.col("impurityStats")[0].cast("bigint"),
            F.col("impurityStats")[1].cast("bigint"),
        )
        return Tree(
            *(
                column.to_numpy()
                for column in nodes_df.toArrow().sort_by("id").columns[1:]
            )
        )

    # Split thresholds are sampled by row position, so sort for a deterministic post-shuffle order.
    sorted_df = examples_df.sortWithinPartitions(F.xxhash64("features", "label"))
    with cached(_prepare_training_data(sorted_df, width)) as train_df:
        if not train_df.count():
            return [Tree.empty() for _ in impurities]
        return run_concurrently(
            spark, *(lambda name=name: fit_tree(name) for name in impurities)
        )


def fit_logistic(examples_df: DataFrame, width: int, reg: float) -> np.ndarray:
    """Return the weights minimising mean logistic loss plus `reg / 2` times the squared L2 norm."""
    if examples_df.isEmpty():
        return np.zeros(width)
    estimator = LogisticRegression(
        family="binomial",
        regParam=reg,
        fitIntercept=False,
        standardization=False,
        tol=1e-8,
        maxIter=500,
    )
    return estimator.fit(
        _prepare_training_data(examples_df, width)
    ).coefficients.toArray()


def _prepare_training_data(examples_df: DataFrame, width: int) -> DataFrame:
    """Convert examples to ML types, with the class and feature counts in column metadata.

    Explicit metadata keeps the class count correct even if a label is missing from the data.
    """
    return examples_df.select(
        F.col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        array_to_vector(F.col("features")).alias(
            "features", metadata={"ml_attr": {"num_attrs": width}}
        ),
    )
