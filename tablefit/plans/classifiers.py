"""Jobs that train and apply classifiers that label pages as evergreen or ephemeral."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import predict_label
from tablefit.functions.vectors import vector_literal, dot, zero_negative
from tablefit.operators.bayes import (
    BayesModel,
    compute_class_totals,
    with_log_probabilities,
)
from tablefit.operators.blocks import VectorBlocks, cached_blocks
from tablefit.operators.encoding import Scaler
from tablefit.operators.estimators import fit_logistic, fit_trees
from tablefit.operators.linear import (
    LOGISTIC_CONFIG,
    SVM_CONFIG,
    GradientDescentConfig,
    LinearModel,
    ScaledClassifier,
    fit_linear,
)
from tablefit.operators.trees import Tree
from tablefit.runtime import cached, run_concurrently, create_dataframe
from tablefit.sources import pages
from tablefit.sources.inputs import Source
from tablefit.sources.pages import page_feature_count

TREE_DEPTH = 5


def cached_page_blocks(examples: DataFrame) -> AbstractContextManager[VectorBlocks]:
    """Cache labelled pages as vector blocks for training."""
    return cached_blocks(examples, page_feature_count(examples.sparkSession), "label")


def fit_standardized(
    examples: DataFrame, candidates: Sequence[GradientDescentConfig]
) -> tuple[Scaler, list[LinearModel]]:
    """Fit a scaler, then train one linear model per candidate on the standardized pages."""
    with cached_page_blocks(examples) as blocks:
        scaler = Scaler.fit(blocks)
        return scaler, fit_linear(blocks.map(scaler.apply), candidates)


def fit_page_classifier(examples: DataFrame) -> ScaledClassifier:
    """Fit the default classifier: unregularized logistic regression on standardized features."""
    scaler, (model,) = fit_standardized(examples, [LOGISTIC_CONFIG])
    return ScaledClassifier(scaler, model.weights)


def fit_page_tree(
    examples: DataFrame, impurity: str = "entropy", depth: int = TREE_DEPTH
) -> Tree:
    return fit_trees(
        examples, page_feature_count(examples.sparkSession), [impurity], depth
    )[0]


def logistic_fit(
    spark: SparkSession, source: Source, *, step: float = 1.0, iterations: int = 10
) -> DataFrame:
    """Train unregularized logistic regression on standardized pages and return its weights."""
    return _fit_standardized_weights(
        spark, source, GradientDescentConfig(step=step, max_iterations=iterations)
    )


def logistic_fit_l2(
    spark: SparkSession,
    source: Source,
    *,
    reg: float = 0.1,
    step: float = 1.0,
    iterations: int = 10,
) -> DataFrame:
    """Train logistic regression with L2 regularization, which shrinks all weights."""
    settings = GradientDescentConfig(
        penalty="l2", reg=reg, step=step, max_iterations=iterations
    )
    return _fit_standardized_weights(spark, source, settings)


def logistic_fit_l1(
    spark: SparkSession,
    source: Source,
    *,
    reg: float = 0.01,
    step: float = 1.0,
    iterations: int = 10,
) -> DataFrame:
    """Train logistic regression with L1 regularization, which zeroes the weights of weak features."""
    settings = GradientDescentConfig(
        penalty="l1", reg=reg, step=step, max_iterations=iterations
    )
    return _fit_standardized_weights(spark, source, settings)


def _fit_standardized_weights(
    spark: SparkSession, source: Source, settings: GradientDescentConfig
) -> DataFrame:
    _, (model,) = fit_standardized(pages.read_examples(spark, source), [settings])
    return model.to_table(spark)


def svm_fit(
    spark: SparkSession,
    source: Source,
    *,
    reg: float = SVM_CONFIG.reg,
    step: float = 1.0,
    iterations: int = 10,
) -> DataFrame:
    """Train a linear SVM on unscaled pages and return its weights."""
    settings = replace(SVM_CONFIG, reg=reg, step=step, max_iterations=iterations)
    with cached_page_blocks(pages.read_examples(spark, source)) as blocks:
        return fit_linear(blocks, [settings])[0].to_table(spark)


def naive_bayes_fit(
    spark: SparkSession, source: Source, *, smoothing: float = 1.0
) -> DataFrame:
    """Train a multinomial naive Bayes classifier and return its log probabilities."""
    totals = compute_class_totals(pages.read_examples(spark, source))
    return with_log_probabilities(totals, smoothing).drop("total")


def tree_fit(
    spark: SparkSession,
    source: Source,
    *,
    impurity: str = "entropy",
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train a decision tree on unscaled pages and return its nodes."""
    return fit_page_tree(pages.read_examples(spark, source), impurity, depth).to_table(
        spark
    )


def logistic_fit_converged(
    spark: SparkSession, source: Source, *, reg: float = 0.01
) -> DataFrame:
    """Train L2-regularized logistic regression to convergence and return its weights and objective."""
    with cached(
        pages.read_examples(spark, source).select("label", "features")
    ) as examples:
        scaled = Scaler.fit(
            VectorBlocks.of(examples, page_feature_count(spark))
        ).transform(examples)
        weights = fit_logistic(scaled, page_feature_count(spark), reg)
        neg_margin = (1 - 2 * F.col("label")) * dot(
            F.col("features"), vector_literal(weights)
        )
        loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
        penalty = float(reg / 2 * weights @ weights)
        (objective,) = scaled.agg(F.avg(loss) + penalty).collect()[0]
    rows = ((feature, weight, objective) for feature, weight in enumerate(weights))
    return create_dataframe(spark, rows, "feature int, weight double, objective double")


def classify_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Score each crawled page with the logistic, SVM, naive Bayes and decision tree classifiers."""
    with cached(pages.read_examples(spark, source)) as examples, cached_page_blocks(
        examples
    ) as blocks:
        scaler = Scaler.fit(blocks)
        (logistic, svm), bayes, tree = run_concurrently(
            spark,
            lambda: fit_linear(
                blocks, [GradientDescentConfig(view=scaler.apply), SVM_CONFIG]
            ),
            lambda: BayesModel.fit(examples),
            lambda: fit_page_tree(examples),
        )
    features = F.col("features")
    scored = tree.transform(
        pages.read_new_pages(spark, source), scaler.width
    ).withColumns(
        {
            "logistic_score": logistic.score(scaler.scaled(features)),
            "svm_score": svm.score(features),
            "bayes_score": bayes.score(zero_negative(features)),
        }
    )
    return scored.select(
        "line_id",
        "label",
        "logistic_score",
        predict_label(scored.logistic_score).alias("logistic"),
        "svm_score",
        predict_label(scored.svm_score).alias("svm"),
        "bayes_score",
        bayes.label(scored.bayes_score).alias("bayes"),
        scored.prediction.alias("tree"),
    )
