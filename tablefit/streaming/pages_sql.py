"""DuckDB reference queries for testing the final results of `tablefit.streaming.pages`."""

from tablefit.plans.classifiers_sql import naive_bayes_ctes
from tablefit.plans.diagnostics_sql import GROUP_METRIC_COLUMNS, LOGISTIC_CTES
from tablefit.plans.experiments_sql import metrics_subquery
from tablefit.plans.features_sql import (
    FEATURE_STATISTICS,
    SCALED_NEW_PAGES_CTES,
    unnest_vectors,
)
from tablefit.sources.parsing_sql import EXAMPLES_CTES, NEW_PAGES_CTES

_CRAWL_DAY = "make_timestamp(epoch_us(crawled_at))::DATE AS crawl_day"

STREAM_COLUMN_SUMMARY = f"""
    WITH {NEW_PAGES_CTES}
    SELECT {_CRAWL_DAY}, feature, {FEATURE_STATISTICS}, count(*) FILTER (x <> 0) AS nnz
    FROM {unnest_vectors("new_pages")} WHERE crawled_at IS NOT NULL GROUP BY crawl_day, feature"""

STREAM_CLASSIFY_PAGES = f"""
    WITH RECURSIVE {LOGISTIC_CTES}, {SCALED_NEW_PAGES_CTES}
    SELECT line_id, label, 1 / (1 + exp(-score)) AS probability, (score > 0)::INTEGER AS prediction
    FROM (SELECT *, list_dot_product((SELECT w FROM logistic), features) AS score
          FROM scaled_new)"""

STREAM_DAILY_METRICS = f"""
    WITH RECURSIVE {LOGISTIC_CTES}, {SCALED_NEW_PAGES_CTES}
    SELECT crawl_day, {GROUP_METRIC_COLUMNS} FROM {metrics_subquery("logistic", "scaled_new", _CRAWL_DAY)}
    WHERE crawl_day IS NOT NULL"""

STREAM_NAIVE_BAYES = f"""
    WITH {EXAMPLES_CTES}, {NEW_PAGES_CTES},
    judged AS (
        SELECT label, features FROM examples
        UNION ALL SELECT label, features FROM new_pages WHERE label IS NOT NULL),
    {naive_bayes_ctes("judged")}
    SELECT * FROM bayes"""
