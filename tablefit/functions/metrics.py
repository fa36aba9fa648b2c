"""Evaluation metrics for classification and ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def predict_label(score: Column) -> Column:
    """Return the predicted label: 1 for a positive score, otherwise 0."""
    return (score > 0).cast("int")


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the aggregates `tp`, `fp`, `fn` and `tn`, with 1 as the positive label."""
    actual, predicted = label == 1, prediction == 1
    cases = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        F.count_if(case).alias(name) for name, case in zip(CONFUSION_COLUMNS, cases)
    ]


def accuracy() -> Column:
    """Compute accuracy from the columns `tp`, `fp`, `fn` and `tn`."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy")


def binary_auc_metrics(start_precision: float | None = None) -> list[Column]:
    """Compute `auc_pr` and `auc_roc` for 0/1 predictions from columns `tp`, `fp`, `fn` and `tn`.

    Each curve has a single interior point. The precision-recall curve starts at that point's
    precision unless `start_precision` is set; Spark before 2.3 used 1. Both metrics are null if
    either class is absent.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    recall = F.try_divide(tp, tp + fn)
    fpr = F.try_divide(fp, fp + tn)
    prevalence = F.try_divide(tp + fn, tp + fp + fn + tn)
    precision = F.coalesce(F.try_divide(tp, tp + fp), prevalence)
    if start_precision is None:
        left_area = recall * precision
    else:
        # With no positive predictions, the curve's first point classifies every row as positive.
        left_area = (
            F.when(tp + fp > 0, recall).otherwise(1.0)
            * (start_precision - precision)
            / 2
        )
        left_area += recall * precision
    auc_pr = left_area + (1 - recall) * (precision + prevalence) / 2
    return [
        F.when(fpr.isNotNull(), auc_pr).alias("auc_pr"),
        ((1 + recall - fpr) / 2).alias("auc_roc"),
    ]


def squared_error(actual: Column, predicted: Column) -> Column:
    return F.pow(actual - predicted, 2)


def average_precision(hit_ranks: Column, num_relevant: Column, k: int) -> Column:
    """Compute average precision at `k` from the 1-based ranks of the hits, in ascending order.

    Returns 1 if there are no relevant items.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    precisions = F.transform(hit_ranks, lambda rank, i: (i + 1) / rank)
    total = F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(num_relevant > 0, total / F.least(num_relevant, F.lit(k))).otherwise(
        1.0
    )
