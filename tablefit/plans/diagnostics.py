"""Diagnostic jobs for page classifiers: raw-score AUC, threshold curves and per-category metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import predict_label
from tablefit.functions.vectors import zero_negative
from tablefit.operators.bayes import BayesModel
from tablefit.operators.encoding import Scaler
from tablefit.operators.evaluation import (
    approximate_roc_auc,
    compute_threshold_curve,
    evaluate_predictions,
    compute_auc,
)
from tablefit.operators.linear import (
    SVM_CONFIG,
    GradientDescentConfig,
    fit_linear,
    score_models,
)
from tablefit.plans.classifiers import (
    fit_page_classifier,
    fit_standardized,
    cached_page_blocks,
)
from tablefit.plans.experiments import CANDIDATE_SCHEMA, CANDIDATES, describe
from tablefit.runtime import checkpoint, run_concurrently, create_dataframe
from tablefit.sources import pages
from tablefit.sources.inputs import Source

LEVELS_PER_UNIT = 1000


def feature_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the AUC of each page feature as a standalone predictor of the label."""
    feature_scores = F.posexplode("features").alias("feature", "score")
    scored = pages.read_examples(spark, source).select("label", feature_scores)
    return compute_auc(scored, ["feature"]).drop("n")


def margin_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the logistic, SVM and naive Bayes classifiers by the AUC of their raw scores."""
    examples = checkpoint(
        pages.read_examples(spark, source).select("label", "features")
    )
    with cached_page_blocks(examples) as blocks:
        scaler = Scaler.fit(blocks)
        (logistic, svm), bayes = run_concurrently(
            spark,
            lambda: fit_linear(
                blocks, [GradientDescentConfig(view=scaler.apply), SVM_CONFIG]
            ),
            lambda: BayesModel.fit(examples),
        )
    features = F.col("features")
    scores = {
        "logistic": logistic.score(scaler.scaled(features)),
        "svm": svm.score(features),
        "naive_bayes": bayes.score(zero_negative(features)),
    }
    scored = examples.withColumns(scores).unpivot(
        "label", list(scores), "model", "score"
    )
    return compute_auc(scored, ["model"]).drop("n_scores")


def margin_auc_approx(
    spark: SparkSession, source: Source, *, error: float = 0.004
) -> DataFrame:
    """Approximate the ROC AUC of each hyperparameter candidate without sorting pages by score."""
    examples = checkpoint(
        pages.read_examples(spark, source).select("label", "features")
    )
    scored = score_models(examples, *fit_standardized(examples, CANDIDATES))
    auc_by_model = approximate_roc_auc(scored, ["model"], error)
    candidate_rows = (
        (model_id, *describe(candidate))
        for model_id, candidate in enumerate(CANDIDATES)
    )
    candidates = create_dataframe(
        spark, candidate_rows, f"model int, {CANDIDATE_SCHEMA}"
    )
    return candidates.join(auc_by_model, "model").drop("model")


def threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the logistic classifier's precision, recall and false positive rate by threshold.

    Thresholds are the scores bucketed in steps of 0.001.
    """
    score_level = F.floor(LEVELS_PER_UNIT * F.col("score"))
    points = compute_threshold_curve(
        _score_with_logistic(spark, source).withColumn("score", score_level)
    )
    return points.selectExpr(
        "score AS score_level", "tp", "fp", "precision", "recall", "fpr"
    )


def metrics_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the logistic classifier's evaluation metrics for each page category."""
    scored = _score_with_logistic(spark, source)
    return evaluate_predictions(
        scored.withColumn("prediction", predict_label(scored.score)), ["category"]
    )


def _score_with_logistic(spark: SparkSession, source: Source) -> DataFrame:
    examples = checkpoint(pages.read_examples(spark, source))
    return examples.withColumn(
        "score", fit_page_classifier(examples).score(F.col("features"))
    )
