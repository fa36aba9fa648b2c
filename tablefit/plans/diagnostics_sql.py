"""DuckDB reference queries for testing `tablefit.plans.diagnostics`."""

from tablefit.plans.classifiers_sql import (
    SVM_PARAMS,
    naive_bayes_ctes,
    gradient_descent_ctes,
)
from tablefit.plans.experiments_sql import metrics_subquery
from tablefit.plans.features_sql import SCALED_EXAMPLES_CTES, unnest_vectors
from tablefit.sources.parsing_sql import EXAMPLES_CTES

LOGISTIC_CTES = f"{SCALED_EXAMPLES_CTES}, {gradient_descent_ctes('logistic', 'scaled')}"
GROUP_METRIC_COLUMNS = (
    "tp + fp + fn + tn AS n, (tp + tn) / n AS accuracy, tp, fp, fn, tn, auc_pr, auc_roc"
)

# Both SQL fragments below require a `scored(series, score, label)` CTE.
_CURVE_POINTS_CTE = """
    points AS (
        SELECT series, score, tp, fp, tp / (tp + fp) AS precision,
               tp / nullif(max(tp) OVER (PARTITION BY series), 0) AS recall,
               fp / nullif(max(fp) OVER (PARTITION BY series), 0) AS fpr
        FROM (SELECT series, score, (sum(sum(label)) OVER down)::BIGINT AS tp,
                     (sum(sum(1 - label)) OVER down)::BIGINT AS fp
              FROM scored GROUP BY series, score
              WINDOW down AS (PARTITION BY series ORDER BY score DESC)))"""
_AUC_SQL = f"""
    {_CURVE_POINTS_CTE},
    strips AS (
        SELECT *,
               (fpr - lag(fpr, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
               (recall - lag(recall, 1, 0) OVER down)
                   * (precision + lag(precision, 1, precision) OVER down) / 2 AS pr
        FROM points WINDOW down AS (PARTITION BY series ORDER BY score DESC)),
    areas AS (
        SELECT series, max(tp + fp) AS n, count(*) AS n_scores,
               CASE WHEN max(fp) > 0 THEN sum(pr) END AS auc_pr, sum(roc) AS auc_roc
        FROM strips GROUP BY series)"""


def _margin_expr(model: str, features: str = "features") -> str:
    return f"list_dot_product((SELECT w FROM {model}), {features})"


FEATURE_AUC = f"""
    WITH {EXAMPLES_CTES},
    scored AS (SELECT feature AS series, x AS score, label FROM {unnest_vectors("examples")}), {_AUC_SQL}
    SELECT series AS feature, n_scores, auc_pr, auc_roc FROM areas"""

MARGIN_AUC = f"""
    WITH RECURSIVE {LOGISTIC_CTES}, {gradient_descent_ctes("svm", "examples", SVM_PARAMS)}, {naive_bayes_ctes("examples")},
    scored AS (
        SELECT 'logistic' AS series, {_margin_expr("logistic")} AS score, label FROM scaled
        UNION ALL SELECT 'svm', {_margin_expr("svm")}, label FROM examples
        UNION ALL SELECT 'naive_bayes', (SELECT bias FROM bayes_margin)
            + {_margin_expr("bayes_margin", "[greatest(x, 0) FOR x IN features]")}, label FROM examples),
    {_AUC_SQL}
    SELECT series AS model, n, auc_pr, auc_roc FROM areas"""

THRESHOLD_CURVE = f"""
    WITH RECURSIVE {LOGISTIC_CTES},
    scored AS (
        SELECT 0 AS series, floor(1000 * {_margin_expr("logistic")})::BIGINT AS score, label
        FROM scaled),
    {_CURVE_POINTS_CTE}
    SELECT score AS score_level, tp, fp, precision, recall, fpr FROM points"""

METRICS_BY_CATEGORY = f"""
    WITH RECURSIVE {LOGISTIC_CTES}
    SELECT category, {GROUP_METRIC_COLUMNS} FROM {metrics_subquery("logistic", "scaled", "category")}"""
