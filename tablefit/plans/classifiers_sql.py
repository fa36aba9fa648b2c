"""DuckDB reference queries for testing `tablefit.plans.classifiers`."""

from tablefit.plans.features_sql import SCALED_EXAMPLES_CTES, unnest_vectors
from tablefit.sources.parsing_sql import EXAMPLES_CTES

# Rows of (loss, penalty, reg, step, max_rounds).
LOGISTIC_PARAMS = "VALUES ('logistic', 'none', 0, 1, 10)"
SVM_PARAMS = "VALUES ('hinge', 'l2', 0.01, 1, 10)"


def gradient_descent_ctes(
    name: str, table: str, candidates: str = LOGISTIC_PARAMS
) -> str:
    """Build recursive CTEs whose final table, `name`, has each candidate's `rounds` and weights `w`."""
    return f"""
        {name}_path AS (
            SELECT {{loss: loss, penalty: penalty, reg: reg::DOUBLE, step: step::DOUBLE,
                     max_rounds: max_rounds}} AS c, 0 AS rounds, false AS done,
                   (SELECT any_value([0::DOUBLE FOR x IN features]) FROM {table}) AS w
            FROM ({candidates}) AS given(loss, penalty, reg, step, max_rounds)
            UNION ALL (
                WITH slopes AS (
                    SELECT c, rounds + 1 AS t, c.step / sqrt(t) AS rate, w, features,
                           list_dot_product(w, features) AS margin, 2 * label - 1 AS z,
                           CASE WHEN c.loss = 'logistic' THEN 1 / (1 + exp(-margin)) - label
                                WHEN z * margin < 1 THEN -z ELSE 0 END AS slope
                    FROM {name}_path JOIN {table} ON NOT done),
                moves AS (
                    SELECT c, t, rate, feature, w[feature + 1] AS old, avg(slope * x) AS gradient
                    FROM {unnest_vectors("slopes")} GROUP BY ALL),
                weights AS (
                    SELECT *, old - rate * gradient AS v,
                           CASE c.penalty WHEN 'l2' THEN v - rate * c.reg * old
                                WHEN 'l1' THEN sign(v) * greatest(0, abs(v) - rate * c.reg)
                                ELSE v END AS new
                    FROM moves)
                SELECT c, t,
                       t >= c.max_rounds OR t >= 2 AND
                           sqrt(sum((new - old) ^ 2)) < 0.001 * greatest(sqrt(sum(new ^ 2)), 1),
                       list(new ORDER BY feature)
                FROM weights GROUP BY c, t)),
        {name} AS MATERIALIZED (
            SELECT c.*, rounds, w, sqrt(list_dot_product(w, w)) AS weight_norm
            FROM {name}_path WHERE done)"""


def naive_bayes_ctes(table: str) -> str:
    """Build the CTEs `bayes` (log probabilities) and `bayes_margin` (log-odds bias and weights)."""
    return f"""
        bayes AS (
            SELECT label, feature, count(*) AS n_label,
                   ln((count(*) + 1) / (SELECT count(*) + count(DISTINCT label) FROM {table}))
                       AS log_prior,
                   ln((sum(greatest(x, 0)) + 1)
                      / (sum(sum(greatest(x, 0))) OVER (PARTITION BY label) + 20)) AS log_theta
            FROM {unnest_vectors(table)} GROUP BY label, feature),
        bayes_margin AS (
            SELECT any_value(one.log_prior - zero.log_prior) AS bias,
                   list(one.log_theta - zero.log_theta ORDER BY feature) AS w
            FROM bayes AS one JOIN bayes AS zero USING (feature)
            WHERE one.label = 1 AND zero.label = 0)"""


def _build_weights_query(table: str, candidate: str) -> str:
    return f"""
        WITH RECURSIVE {SCALED_EXAMPLES_CTES}, {gradient_descent_ctes("model", table, candidate)}
        SELECT feature, x AS weight, rounds FROM {unnest_vectors("model", "w")}"""


LOGISTIC_FIT = _build_weights_query("scaled", LOGISTIC_PARAMS)
LOGISTIC_FIT_L2 = _build_weights_query(
    "scaled", "VALUES ('logistic', 'l2', 0.1, 1, 10)"
)
LOGISTIC_FIT_L1 = _build_weights_query(
    "scaled", "VALUES ('logistic', 'l1', 0.01, 1, 10)"
)
SVM_FIT = _build_weights_query("examples", SVM_PARAMS)
NAIVE_BAYES_FIT = (
    f"WITH {EXAMPLES_CTES}, {naive_bayes_ctes('examples')} SELECT * FROM bayes"
)
