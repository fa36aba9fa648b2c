"""Brute-force DuckDB reference queries for testing `tablefit.plans.clustering`."""

from tablefit.plans.features_sql import (
    SCALED_EXAMPLES_CTES,
    SCALED_NEW_PAGES_CTES,
    unnest_vectors,
)
from tablefit.sources.parsing_sql import VECTORS_CTE


def _centroid_ctes(table: str, key_col: str) -> str:
    return f"""
        centres AS (
            SELECT cluster, list(mean ORDER BY feature) AS centre
            FROM (SELECT {key_col} AS cluster, feature, avg(x) AS mean FROM {unnest_vectors(table)}
                  WHERE {key_col} IS NOT NULL GROUP BY ALL)
            GROUP BY cluster)"""


KMEANS_ASSIGN = f"""
    WITH {VECTORS_CTE}, {_centroid_ctes("vectors", "label")}
    SELECT vec_id, label, cluster, list_distance(features, centre) ^ 2 AS sq_dist
    FROM vectors, centres
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sq_dist, cluster) = 1"""

KMEANS_COST = f"""
    WITH {SCALED_EXAMPLES_CTES}, {SCALED_NEW_PAGES_CTES}, {_centroid_ctes("scaled", "category")}
    SELECT dataset, count(*) AS n,
           sum((SELECT min(list_distance(features, centre) ^ 2) FROM centres)) AS cost,
           sum(list_dot_product(features, features)) AS base_cost
    FROM (SELECT 'train' AS dataset, features FROM scaled
          UNION ALL SELECT 'test', features FROM scaled_new)
    GROUP BY dataset"""
