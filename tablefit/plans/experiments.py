"""Jobs that compare page classifiers and tune their hyperparameters.

Models are evaluated on their training data unless a job states that it uses held-out pages.
AUC metrics are computed from 0/1 predictions; `tablefit.plans.diagnostics` evaluates raw scores.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import CONFUSION_COLUMNS, accuracy, binary_auc_metrics
from tablefit.operators.bayes import BayesModel
from tablefit.operators.blocks import VectorBlocks, cached_blocks
from tablefit.operators.decomposition import fit_pca
from tablefit.operators.encoding import OneHot, Scaler, index_categories
from tablefit.operators.estimators import fit_trees
from tablefit.operators.evaluation import CONFUSION_SCHEMA, compare_predictors
from tablefit.operators.linear import (
    LOGISTIC_CONFIG,
    PENALTIES,
    SVM_CONFIG,
    GradientDescentConfig,
    LinearModel,
    ScaledClassifier,
    fit_linear,
)
from tablefit.operators.statistics import summarise_columns
from tablefit.operators.trees import Tree
from tablefit.operators.validation import cross_validate
from tablefit.plans.classifiers import (
    fit_page_tree,
    fit_standardized,
    cached_page_blocks,
)
from tablefit.runtime import cached, run_concurrently, create_dataframe
from tablefit.sources import pages
from tablefit.sources.inputs import Source
from tablefit.sources.outputs import Output
from tablefit.sources.pages import page_feature_count

# Default hyperparameter values for the sweeps.
PARAM_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
ITERATION_LIMITS = (1, 5, 10, 50)
LINEAR_MODELS = ("logistic", "l2", "l1", "svm")
IMPURITIES = ("entropy", "gini")
DEPTHS = (1, 2, 3, 4, 5, 10, 20)
COMPONENT_COUNTS = (2, 5, 10)

STEP_CANDIDATES = [GradientDescentConfig(step=step) for step in PARAM_GRID]
PENALTY_CANDIDATES = [
    GradientDescentConfig(penalty=penalty, reg=reg)
    for penalty in ("l2", "l1")
    for reg in PARAM_GRID
]
CANDIDATES = STEP_CANDIDATES + PENALTY_CANDIDATES
CANDIDATE_SCHEMA = "penalty string, reg double, step double"
PROGRESS_SCHEMA = "rounds int, weight_norm double"


def compare_classifiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Train and compare logistic, SVM, naive Bayes and decision tree classifiers on raw features.

    Naive Bayes is trained on features clipped at 0. It is evaluated on both clipped and unclipped
    features to show the cost of that mismatch. Writes `report` and `quarantine/page_lines`.
    """
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples, cached_page_blocks(
        examples
    ) as blocks:
        (logistic, svm), bayes, tree = run_concurrently(
            spark,
            lambda: fit_linear(blocks, [LOGISTIC_CONFIG, SVM_CONFIG]),
            lambda: BayesModel.fit(examples),
            lambda: fit_page_tree(examples),
        )
        predictors = {
            "logistic": logistic.predict,
            "svm": svm.predict,
            "naive_bayes": lambda vectors: bayes.predict(vectors.clip(0)),
            "naive_bayes_unclipped": bayes.predict,
            "tree": tree.predict,
        }
        evaluation = compare_predictors(
            blocks, list(predictors.values()), zip(predictors), "model string"
        )
    metrics = evaluation.select(
        "model", *CONFUSION_COLUMNS, accuracy(), "auc_pr", "auc_roc"
    )
    return out.report(
        "report", metrics.transpose().select(F.col("key").alias("metric"), *predictors)
    )


def compare_scaling(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compare logistic regression with and without feature standardization.

    `scaled_on_raw` evaluates the scaled model on unscaled features, which simulates omitting the
    scaler at prediction time. Writes `report`, `feature_summary` and `quarantine/page_lines`.
    """
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples, cached_page_blocks(
        examples
    ) as blocks:
        out.report("feature_summary", summarise_columns(examples))
        raw_model, scaled_model = fit_linear(
            blocks,
            [LOGISTIC_CONFIG, GradientDescentConfig(view=Scaler.fit(blocks).apply)],
        )
        variants = {
            "raw": raw_model,
            "scaled": scaled_model,
            "scaled_on_raw": LinearModel(
                LOGISTIC_CONFIG, scaled_model.weights, scaled_model.iterations
            ),
        }
        report = _evaluate_linear_models(
            blocks, list(variants.values()), zip(variants), "variant string"
        )
    return out.report("report", report)


def compare_category_feature(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compare standardized logistic regression with and without the one-hot page category.

    Writes `report`, `categories` and `quarantine/page_lines`.
    """
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples:
        encoder = OneHot.from_table(out.write("categories", index_categories(examples)))
        n_numeric = page_feature_count(spark)
        n_features = n_numeric + encoder.width
        with cached_blocks(encoder.transform(examples), n_features, "label") as blocks:
            scaled = blocks.map(Scaler.fit(blocks).apply)
            models = fit_linear(
                scaled, [_leading_features_config(n_numeric), LOGISTIC_CONFIG]
            )
            names = [("numeric", n_numeric), ("with_category", n_features)]
            report = _evaluate_linear_models(
                scaled, models, names, "variant string, n_features int"
            )
    return out.report("report", report)


def tune_logistic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Tune logistic regression over five step sizes and five strengths of each penalty (L2, L1).

    Writes `report` and `quarantine/page_lines`.
    """
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples:
        return out.report("report", _sweep_hyperparameters(examples, CANDIDATES))


def sweep_step_size(
    spark: SparkSession, source: Source, *, steps: Sequence[float] = PARAM_GRID
) -> DataFrame:
    """Evaluate unregularized logistic regression at each of the given step sizes."""
    return _sweep_hyperparameters(
        pages.read_examples(spark, source),
        [GradientDescentConfig(step=step) for step in steps],
    )


def sweep_regularization(
    spark: SparkSession,
    source: Source,
    *,
    regs: Sequence[float] = PARAM_GRID,
    steps: Sequence[float] = (1.0,),
) -> DataFrame:
    """Evaluate L2 and L1 logistic regression at each regularization strength and step size."""
    candidates = [
        GradientDescentConfig(penalty=penalty, reg=reg, step=step)
        for penalty in ("l2", "l1")
        for reg in regs
        for step in steps
    ]
    return _sweep_hyperparameters(pages.read_examples(spark, source), candidates)


def sweep_iterations(
    spark: SparkSession, source: Source, *, limits: Sequence[int] = ITERATION_LIMITS
) -> DataFrame:
    """Evaluate logistic regression at each of the given iteration limits."""
    candidates = [GradientDescentConfig(max_iterations=limit) for limit in limits]
    return _run_sweep(
        pages.read_examples(spark, source), candidates, zip(limits), "max_rounds int"
    )


def holdout_model_selection(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank the tuning candidates by their accuracy on a holdout set of labelled pages.

    Ties go to the simpler candidate. Writes `result` and `chosen_model`, the best model's weights
    and scaler, which the page streaming jobs accept as their `model`.
    """
    scaler, models = fit_standardized(pages.read_examples(spark, source), CANDIDATES)
    holdout = _load_holdout_blocks(spark, source).map(scaler.apply)
    predictors = [model.predict for model in models]
    names = map(describe, CANDIDATES)
    rows = compare_predictors(holdout, predictors, names, CANDIDATE_SCHEMA).collect()
    rows.sort(
        key=lambda row: (
            -row.tp - row.tn,
            PENALTIES.index(row.penalty),
            row.reg,
            row.step,
        )
    )

    best_model = next(
        model for model in models if describe(model.settings) == rows[0][:3]
    )
    param_columns = {name: F.lit(rows[0][name]) for name in ("penalty", "reg", "step")}
    best_model_df = (
        ScaledClassifier(scaler, best_model.weights)
        .to_table(spark)
        .withColumns(param_columns)
    )
    out = Output(spark, output)
    out.report("chosen_model", best_model_df)
    ranking = ((*row[:3], rank, *row[3:]) for rank, row in enumerate(rows, 1))
    schema = f"{CANDIDATE_SCHEMA}, rank int, {CONFUSION_SCHEMA}, auc_pr double, auc_roc double"
    return out.result(create_dataframe(spark, ranking, schema))


def cross_validate_classifiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    models: Sequence[str] = LINEAR_MODELS,
    steps: Sequence[float] = PARAM_GRID,
    limits: Sequence[int] = ITERATION_LIMITS,
    l2_reg: float = 0.1,
    l1_reg: float = 0.01,
    svm_reg: float = SVM_CONFIG.reg,
    folds: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Select a linear classifier, step size and iteration limit by cross-validation, then refit.

    Pages are assigned to folds by line number. `l2` and `l1` are regularized logistic models.
    Candidates are ranked by accuracy, then by lower iteration limit, smaller step size and the
    order of `models`. Writes `report`, `quarantine/page_lines` and `chosen_model`: the best model's
    weights and scaler fitted on all pages, which the page streaming jobs accept as their `model`.
    """
    base_configs = {
        "logistic": LOGISTIC_CONFIG,
        "l2": GradientDescentConfig(penalty="l2", reg=l2_reg),
        "l1": GradientDescentConfig(penalty="l1", reg=l1_reg),
        "svm": replace(SVM_CONFIG, reg=svm_reg),
    }
    if not set(models) <= set(base_configs):
        raise ValueError(f"models must be among {LINEAR_MODELS}")
    candidates = {
        (model, float(step), limit): replace(
            base_configs[model], step=step, max_iterations=limit
        )
        for limit in sorted(limits)
        for step in sorted(steps)
        for model in models
    }
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples:
        configs = list(candidates.values())
        cv_results = cross_validate(
            examples, page_feature_count(spark), configs, F.col("line_id"), folds
        )
        confusion_counts = dict(zip(candidates, cv_results))
        error_counts = {
            key: fp + fn for key, (_, fp, fn, _) in confusion_counts.items()
        }
        ranking = sorted(candidates, key=error_counts.get)
        scaler, (best_model,) = fit_standardized(examples, [candidates[ranking[0]]])

    param_columns = dict(zip(("model", "step", "max_rounds"), map(F.lit, ranking[0])))
    best_model_df = (
        ScaledClassifier(scaler, best_model.weights)
        .to_table(spark)
        .withColumns(param_columns)
    )
    out.report("chosen_model", best_model_df)
    rows = ((*key, rank, *confusion_counts[key]) for rank, key in enumerate(ranking, 1))
    schema = f"model string, step double, max_rounds int, rank int, {CONFUSION_SCHEMA}"
    return out.report(
        "report",
        create_dataframe(spark, rows, schema).select("*", *binary_auc_metrics()),
    )


def sweep_tree(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    depths: Sequence[int] = DEPTHS,
    strict: bool = False,
) -> DataFrame:
    """Compare decision trees across maximum depths, using entropy and Gini impurity.

    Writes `report` and `quarantine/page_lines`.
    """
    out = Output(spark, output, strict)
    with _validated_examples(source, out) as examples:
        trees = fit_trees(examples, page_feature_count(spark), IMPURITIES, max(depths))
        metrics = _evaluate_trees(_to_labelled_blocks(examples), trees, depths)
    totals = ["tp + fp + fn + tn AS n", "tp + fn AS n_positive"]
    report = metrics.selectExpr(
        "impurity", "max_depth", *totals, *CONFUSION_COLUMNS, "auc_pr", "auc_roc"
    )
    return out.report("report", report)


def holdout_tree_sweep(
    spark: SparkSession, source: Source, *, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Count correct training and holdout predictions at each tree depth to detect overfitting."""
    with cached(pages.read_examples(spark, source)) as examples:
        trees = fit_trees(examples, page_feature_count(spark), IMPURITIES, max(depths))
        datasets = {
            "train": _to_labelled_blocks(examples),
            "test": _load_holdout_blocks(spark, source),
        }
        train_metrics, test_metrics = (
            _evaluate_trees(blocks, trees, depths).selectExpr(
                "impurity",
                "max_depth",
                f"tp + fp + fn + tn AS n_{name}",
                f"tp + tn AS {name}_correct",
            )
            for name, blocks in datasets.items()
        )
    return train_metrics.join(test_metrics, ["impurity", "max_depth"]).select(
        "impurity", "max_depth", "n_train", "n_test", "train_correct", "test_correct"
    )


def logistic_on_components(
    spark: SparkSession, source: Source, *, ks: Sequence[int] = COMPONENT_COUNTS
) -> DataFrame:
    """Evaluate logistic regression on the top k principal components, for each k in `ks`."""
    with cached_page_blocks(pages.read_examples(spark, source)) as blocks:
        scaled = blocks.map(Scaler.fit(blocks).apply)
        pca = fit_pca(scaled, max(ks))
        projected = scaled.map(pca.project)
        predictors = [
            model.predict
            for model in fit_linear(
                projected, [_leading_features_config(k) for k in ks]
            )
        ]
        total_variance = pca.total_variance
        names = [
            (k, pca.variances[:k].sum() / total_variance if total_variance else None)
            for k in ks
        ]
        return compare_predictors(
            projected, predictors, names, "k int, variance_share double"
        )


def describe(candidate: GradientDescentConfig) -> tuple[str, float, float]:
    """Return a candidate's hyperparameters in `CANDIDATE_SCHEMA` order."""
    return candidate.penalty, candidate.reg, candidate.step


@contextmanager
def _validated_examples(source: Source, out: Output) -> Iterator[DataFrame]:
    parsed = pages.parse_pages(pages.page_lines(out.spark, source))
    with out.screened("page_lines", parsed) as examples:
        yield examples


def _to_labelled_blocks(examples: DataFrame) -> VectorBlocks:
    return VectorBlocks.of(examples, page_feature_count(examples.sparkSession), "label")


def _load_holdout_blocks(spark: SparkSession, source: Source) -> VectorBlocks:
    return _to_labelled_blocks(
        pages.filter_labelled(pages.read_new_pages(spark, source))
    )


def _leading_features_config(width: int) -> GradientDescentConfig:
    return GradientDescentConfig(view=lambda vectors: vectors[:, :width])


def _sweep_hyperparameters(
    examples: DataFrame, candidates: Sequence[GradientDescentConfig]
) -> DataFrame:
    return _run_sweep(examples, candidates, map(describe, candidates), CANDIDATE_SCHEMA)


def _run_sweep(
    examples: DataFrame,
    candidates: Sequence[GradientDescentConfig],
    names: Iterable[Sequence],
    schema: str,
) -> DataFrame:
    with cached_page_blocks(examples) as blocks:
        scaled = blocks.map(Scaler.fit(blocks).apply)
        return _evaluate_linear_models(
            scaled, fit_linear(scaled, candidates), names, schema
        )


def _evaluate_linear_models(
    blocks: VectorBlocks,
    models: Sequence[LinearModel],
    names: Iterable[Sequence],
    schema: str,
) -> DataFrame:
    rows = [
        (*name, model.iterations, model.weight_norm)
        for name, model in zip(names, models)
    ]
    predictors = [model.predict for model in models]
    return compare_predictors(blocks, predictors, rows, f"{schema}, {PROGRESS_SCHEMA}")


def _evaluate_trees(
    blocks: VectorBlocks, trees: Sequence[Tree], depths: Sequence[int]
) -> DataFrame:
    predictors = [partial(tree.predict_at, depths=depths) for tree in trees]
    names = [(impurity, depth) for impurity in IMPURITIES for depth in depths]
    return compare_predictors(
        blocks, predictors, names, "impurity string, max_depth int"
    )
