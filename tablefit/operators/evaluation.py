"""Binary classification metrics computed from predicted labels and continuous scores."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions.metrics import accuracy, confusion_counts, binary_auc_metrics
from tablefit.functions.vectors import vector_literal
from tablefit.operators.blocks import Block, VectorBlocks
from tablefit.operators.ranking import with_running_totals
from tablefit.runtime import create_dataframe

CONFUSION_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"

# Maps a feature matrix to predicted labels, with one column per model.
Predictor = Callable[[np.ndarray], np.ndarray]


def compute_confusion_matrix(predictions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a row of `tp, fp, fn, tn` for each column of predictions."""
    positives = predictions[labels == 1]
    negatives = predictions[labels != 1]
    tp = positives.sum(axis=0)
    fp = negatives.sum(axis=0)
    return np.column_stack([tp, fp, len(positives) - tp, len(negatives) - fp])


def compare_predictors(
    examples: VectorBlocks,
    predictors: Sequence[Predictor],
    model_keys: Iterable[Sequence],
    key_schema: str,
) -> DataFrame:
    """Compute confusion counts and AUCs for multiple models in one pass over labelled examples.

    `model_keys` identifies the model for each prediction column, with values matching `key_schema`.
    """

    def evaluate_block(block: Block) -> np.ndarray:
        predictions = np.column_stack(
            [predict(block.vectors) for predict in predictors]
        )
        return compute_confusion_matrix(predictions, block.labels)

    total_counts = examples.reduce(evaluate_block)
    rows = (
        (*key, *counts) for key, counts in zip(model_keys, total_counts, strict=True)
    )
    confusion_df = create_dataframe(
        examples.frame.sparkSession, rows, f"{key_schema}, {CONFUSION_SCHEMA}"
    )
    return confusion_df.select("*", *binary_auc_metrics())


def evaluate_predictions(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, accuracy, confusion counts and AUCs from `prediction` and `label`.

    Also supports streaming DataFrames.
    """
    counts = confusion_counts(F.col("label"), F.col("prediction"))
    return (
        predictions_df.groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *counts)
        .select(
            *group_cols, "n", accuracy(), "tp", "fp", "fn", "tn", *binary_auc_metrics()
        )
    )


def compute_threshold_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one curve point per group and distinct `score`, predicting 1 at or above that score.

    `positives` and `negatives` count the rows tied at that score, which cross the threshold
    together.
    """
    totals_df = with_running_totals(
        _count_labels_by_score(scored_df, group_cols),
        group_cols,
        [F.desc("score")],
        ["positives", "negatives"],
    )
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return totals_df.select(
        *group_cols,
        "score",
        "positives",
        "negatives",
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, F.col("total_positives")).alias("recall"),
        F.try_divide(fp, F.col("total_negatives")).alias("fpr"),
    )


def compute_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `n, n_scores, auc_pr, auc_roc` per group.

    AUCs are computed exactly with the trapezoidal rule and are null if either class is missing.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    precision = F.col("precision")
    prev_tp = F.col("tp") - positives
    prev_fp = F.col("fp") - negatives
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), precision)
    auc_pr = F.try_divide(
        F.sum(positives * (prev_precision + precision) / 2), F.sum(positives)
    )
    return (
        compute_threshold_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(positives + negatives).alias("n"),
            F.count("*").alias("n_scores"),
            F.when(F.sum(negatives) > 0, auc_pr).alias("auc_pr"),
            _roc_auc(),
        )
    )


def approximate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Return `n_positive, n_negative, auc_roc` per group, with AUC accurate to within `max_error`.

    To avoid sorting all scores, each class is summarised by evenly spaced quantiles from a sketch.
    This shifts each distribution by at most half a quantile step plus the sketch error. The shift
    is measured in rank, so it is independent of score magnitude, and the AUC error is bounded by
    the sum of the two shifts.
    """
    n_quantiles = int(np.ceil(2 / max_error))
    probabilities = vector_literal((np.arange(n_quantiles) + 0.5) / n_quantiles)
    quantiles_df = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", probabilities, 2 * n_quantiles).alias("quantiles"),
    )
    label, n = F.col("label"), F.col("n")
    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc("score"))
    return (
        quantiles_df.select(
            *group_cols, "label", "n", F.explode("quantiles").alias("score")
        )
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label != 1).alias("negatives"),
            F.max(F.when(label == 1, n).otherwise(0)).alias("n_positive"),
            F.max(F.when(label != 1, n).otherwise(0)).alias("n_negative"),
        )
        .withColumn("tp", F.sum("positives").over(cumulative_window))
        .groupBy(*group_cols)
        .agg(
            *[F.max(name).alias(name) for name in ("n_positive", "n_negative")],
            _roc_auc(),
        )
    )


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    label = F.col("label")
    return scored_df.groupBy(*group_cols, "score").agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label != 1).alias("negatives"),
    )


def _roc_auc() -> Column:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return F.try_divide(
        F.sum(negatives * (F.col("tp") - positives / 2)), n_pairs
    ).alias("auc_roc")
