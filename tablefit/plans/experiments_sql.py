"""DuckDB reference queries used to test `tablefit.plans.experiments`."""

from tablefit.plans.classifiers_sql import gradient_descent_ctes
from tablefit.plans.features_sql import (
    SCALED_EXAMPLES_CTES,
    SCALED_NEW_PAGES_CTES,
    one_hot_subquery,
    standardize_subquery,
)

_PARAM_GRID = "unnest([0.001, 0.01, 0.1, 1, 10])"
_STEP_CANDIDATES = f"SELECT 'logistic', 'none', 0, {_PARAM_GRID}, 10"
_PENALTY_CANDIDATES = f"""
    SELECT 'logistic', 'l2', {_PARAM_GRID}, 1, 10 UNION ALL SELECT 'logistic', 'l1', {_PARAM_GRID}, 1, 10"""
_CANDIDATES = f"{_STEP_CANDIDATES} UNION ALL {_PENALTY_CANDIDATES}"
_ITERATION_CANDIDATES = "SELECT 'logistic', 'none', 0, 1, unnest([1, 5, 10, 50])"


def metrics_subquery(models: str, table: str, group_by: str) -> str:
    """Build a subquery of confusion counts and AUCs for weights `w` on labelled rows of `table`."""
    return f"""(
        SELECT * EXCLUDE (r, s, p),
               CASE WHEN s > 0 AND s < 1 THEN r * p + (1 - r) * (p + s) / 2 END AS auc_pr,
               CASE WHEN s > 0 AND s < 1 THEN (1 + r - fp / (fp + tn)) / 2 END AS auc_roc
        FROM (
            SELECT *, tp / (tp + fn) AS r, (tp + fn) / (tp + fp + fn + tn) AS s,
                   CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE s END AS p
            FROM (
                SELECT {group_by},
                       count(*) FILTER (hit AND label = 1) AS tp,
                       count(*) FILTER (hit AND label = 0) AS fp,
                       count(*) FILTER (NOT hit AND label = 1) AS fn,
                       count(*) FILTER (NOT hit AND label = 0) AS tn
                FROM (SELECT *, list_dot_product(w, features) > 0 AS hit
                      FROM {models} JOIN {table} ON label IS NOT NULL)
                GROUP BY ALL)))"""


def _build_sweep_query(candidates: str, group_by: str) -> str:
    return f"""
        WITH RECURSIVE {SCALED_EXAMPLES_CTES}, {gradient_descent_ctes("models", "scaled", candidates)}
        SELECT * FROM {metrics_subquery("models", "scaled", f"{group_by}, rounds, weight_norm")}"""


TUNE_LOGISTIC = _build_sweep_query(_CANDIDATES, "penalty, reg, step")
SWEEP_STEP_SIZE = _build_sweep_query(_STEP_CANDIDATES, "penalty, reg, step")
SWEEP_REGULARIZATION = _build_sweep_query(_PENALTY_CANDIDATES, "penalty, reg, step")
SWEEP_ITERATIONS = _build_sweep_query(_ITERATION_CANDIDATES, "max_rounds")

_PROGRESS_COLUMNS = "rounds, weight_norm"
COMPARE_SCALING = f"""
    WITH RECURSIVE {SCALED_EXAMPLES_CTES}, {gradient_descent_ctes("on_raw", "examples")}, {gradient_descent_ctes("on_scaled", "scaled")}
    SELECT 'raw' AS variant, * FROM {metrics_subquery("on_raw", "examples", _PROGRESS_COLUMNS)}
    UNION ALL SELECT 'scaled', * FROM {metrics_subquery("on_scaled", "scaled", _PROGRESS_COLUMNS)}
    UNION ALL SELECT 'scaled_on_raw', * FROM {metrics_subquery("on_scaled", "examples", _PROGRESS_COLUMNS)}"""

_WIDTH_AND_PROGRESS_COLUMNS = f"len(w)::INTEGER AS n_features, {_PROGRESS_COLUMNS}"
COMPARE_CATEGORY_FEATURE = f"""
    WITH RECURSIVE {SCALED_EXAMPLES_CTES}, wide AS {one_hot_subquery("examples")},
    scaled_wide AS MATERIALIZED {standardize_subquery("wide", "wide")},
    {gradient_descent_ctes("narrow_model", "scaled")}, {gradient_descent_ctes("wide_model", "scaled_wide")}
    SELECT 'numeric' AS variant, * FROM {metrics_subquery("narrow_model", "scaled", _WIDTH_AND_PROGRESS_COLUMNS)}
    UNION ALL SELECT 'with_category', * FROM {metrics_subquery("wide_model", "scaled_wide", _WIDTH_AND_PROGRESS_COLUMNS)}"""

HOLDOUT_MODEL_SELECTION = f"""
    WITH RECURSIVE {SCALED_EXAMPLES_CTES}, {SCALED_NEW_PAGES_CTES}, {gradient_descent_ctes("models", "scaled", _CANDIDATES)}
    SELECT penalty, reg, step,
           row_number() OVER (
               ORDER BY tp + tn DESC, list_position(['none', 'l2', 'l1'], penalty), reg, step
           )::INTEGER AS rank,
           tp, fp, fn, tn, auc_pr, auc_roc
    FROM {metrics_subquery("models", "scaled_new", "penalty, reg, step")}"""
