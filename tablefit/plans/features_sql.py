"""DuckDB reference queries used to test `tablefit.plans.features`."""

from tablefit.sources.parsing_sql import EXAMPLES_CTES, NEW_PAGES_CTES


def unnest_vectors(table: str, vector_col: str = "features") -> str:
    """Build a subquery that unnests a vector column into one `feature, x` row per element."""
    return f"""(
        SELECT *, (generate_subscripts({vector_col}, 1) - 1)::INTEGER AS feature, unnest({vector_col}) AS x
        FROM {table})"""


def standardize_subquery(table: str, train_table: str) -> str:
    """Build a subquery that standardizes the features of `table` using `train_table` statistics."""
    return f"""(
        SELECT {table}.* REPLACE (scaled AS features) FROM {table} JOIN (
            SELECT line_id, list(coalesce((x - mean) / deviation, 0) ORDER BY feature) AS scaled
            FROM {unnest_vectors(table)} JOIN (
                SELECT feature, avg(x) AS mean,
                       CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS deviation
                FROM {unnest_vectors(train_table)} GROUP BY feature) USING (feature)
            GROUP BY line_id) USING (line_id))"""


def one_hot_subquery(table: str) -> str:
    """Build a subquery that appends the one-hot category, dropping rows with unseen categories."""
    return f"""(
        SELECT line_id, label,
               features || [(name = category)::INTEGER::DOUBLE FOR name IN names] AS features
        FROM (SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM examples) AS names
              FROM {table})
        WHERE list_contains(names, category))"""


SCALED_EXAMPLES_CTES = f"{EXAMPLES_CTES}, scaled AS MATERIALIZED {standardize_subquery('examples', 'examples')}"
SCALED_NEW_PAGES_CTES = (
    f"{NEW_PAGES_CTES}, scaled_new AS {standardize_subquery('new_pages', 'examples')}"
)

FEATURE_STATISTICS = """
    count(*) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
    CASE WHEN min(x) < max(x) THEN var_samp(x) ELSE 0 END AS variance"""

COLUMN_SUMMARY = f"""
    WITH {EXAMPLES_CTES}
    SELECT feature, {FEATURE_STATISTICS}, sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2,
           count(*) FILTER (x <> 0) AS nnz
    FROM {unnest_vectors("examples")} GROUP BY feature"""

MISSING_VALUE_PROFILE = f"""
    WITH {EXAMPLES_CTES}
    SELECT label, feature, count(*) AS n, count(*) - count(x) AS n_missing,
           count(*) FILTER (x < 0) AS n_negative, avg(x) AS mean_observed,
           coalesce(sum(x), 0) / count(*) AS mean_filled,
           coalesce(sum(x) FILTER (x > 0), 0) / count(*) AS mean_clipped
    FROM {unnest_vectors("examples", "observed")} GROUP BY label, feature"""

CATEGORY_INDEX = f"""
    WITH {EXAMPLES_CTES}
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS idx,
           count(*) AS n_examples
    FROM examples GROUP BY category"""

ONE_HOT_APPEND = f"WITH {EXAMPLES_CTES} SELECT * FROM {one_hot_subquery('examples')}"

STANDARDIZE = f"WITH {SCALED_EXAMPLES_CTES} SELECT line_id, label, features FROM scaled"

CLIP_NEGATIVE = f"""
    WITH {EXAMPLES_CTES}
    SELECT line_id, label, [greatest(x, 0) FOR x IN examples.features] AS features,
           len([x FOR x IN examples.features IF x < 0])::INTEGER AS n_clipped
    FROM examples"""

ENCODE_NEW_PAGES = f"""
    WITH {EXAMPLES_CTES}, {NEW_PAGES_CTES}, wide AS {one_hot_subquery("examples")}, wide_new AS {one_hot_subquery("new_pages")}
    SELECT line_id, new_pages.label, encoded.features IS NOT NULL AS known_category,
           encoded.features
    FROM new_pages LEFT JOIN {standardize_subquery("wide_new", "wide")} AS encoded USING (line_id)"""
