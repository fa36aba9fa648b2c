"""Brute-force DuckDB reference queries for testing `tablefit.plans.similarity`."""

from tablefit.sources.parsing_sql import VECTORS_CTE

SIMILAR_VECTORS = f"""
    WITH {VECTORS_CTE},
    usable AS (SELECT * FROM vectors WHERE list_dot_product(features, features) > 0),
    pairs AS (
        SELECT a.vec_id AS query_id, b.vec_id AS item_id,
               list_cosine_similarity(a.features, b.features) AS similarity
        FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, item_id)::INTEGER
               AS rank,
           item_id, similarity
    FROM pairs QUALIFY rank <= 10"""

RECOMMEND_FROM_FACTORS = f"""
    WITH {VECTORS_CTE},
    pairs AS (
        SELECT a.vec_id AS user_id, b.vec_id AS item_id,
               list_dot_product(a.features[1:32], b.features[33:64]) AS score
        FROM vectors AS a, vectors AS b)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rank,
           item_id, score
    FROM pairs QUALIFY rank <= 10"""
