"""DuckDB reference queries used to test `tablefit.plans.ingest`."""

from tablefit.sources.parsing_sql import (
    DELIVERED_RATINGS_CTES,
    EXAMPLES_CTES,
    GENRES_CTES,
    MOVIES_CTES,
    NEW_PAGES_CTES,
    STORED_RATINGS_CTE,
)

LOAD_PAGE_EXAMPLES = f"""
    WITH {EXAMPLES_CTES}
    SELECT line_id, status, category, label, features,
           (len(observed) - list_count(observed))::INTEGER AS n_missing
    FROM page_lines_checked LEFT JOIN examples USING (line_id)"""

LOAD_RATING_LINES = f"""
    WITH {DELIVERED_RATINGS_CTES}
    SELECT line_id, status, user_id, movie_id, rating
    FROM rating_lines_checked LEFT JOIN delivered USING (line_id)"""

LOAD_MOVIE_CATALOGUE = f"WITH {MOVIES_CTES} SELECT * FROM movies"

LOAD_GENRE_DICTIONARY = f"WITH {GENRES_CTES} SELECT * FROM genres"

DECODE_GENRES = f"""
    WITH {MOVIES_CTES}, {GENRES_CTES},
    flagged AS (
        SELECT movie_id, unnest(flags) AS flag, generate_subscripts(flags, 1) - 1 AS position
        FROM movies),
    named AS (
        SELECT movie_id, list(genre ORDER BY position) AS names, bool_or(genre IS NULL) AS has_gap
        FROM flagged LEFT JOIN genres USING (position) WHERE flag = '1' GROUP BY movie_id)
    SELECT movie_id, title, CASE WHEN has_gap THEN NULL ELSE coalesce(names, []) END AS genres
    FROM movies LEFT JOIN named USING (movie_id)"""

LIST_IMAGE_FILES = """
    SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS n_files,
           sum(coalesce(octet_length(content), 0))::BIGINT AS n_bytes, min(path) AS first_path
    FROM (SELECT * FROM face_files UNION ALL SELECT * FROM face_uploads) GROUP BY 1"""

VALIDATE_INPUTS = f"""
    WITH {EXAMPLES_CTES}, {NEW_PAGES_CTES}, {DELIVERED_RATINGS_CTES}, {MOVIES_CTES}, {GENRES_CTES}
    SELECT source, status, count(*) AS n_lines, min(line_id) AS first_line_id
    FROM (SELECT 'page_lines' AS source, status, line_id FROM page_lines_checked
          UNION ALL SELECT 'page_feed', status, line_id FROM page_feed_checked
          UNION ALL SELECT 'rating_lines', status, line_id FROM rating_lines_checked
          UNION ALL SELECT 'movie_lines', status, line_id FROM movie_lines_checked
          UNION ALL SELECT 'genre_lines', status, line_id FROM genre_lines_checked)
    GROUP BY source, status"""

MERGE_RATINGS = f"""
    WITH {STORED_RATINGS_CTE}, {DELIVERED_RATINGS_CTES},
    candidates AS (
        SELECT *, false AS is_new FROM stored
        UNION ALL SELECT user_id, movie_id, rating, rated_at, true FROM delivered)
    SELECT user_id, movie_id, rating, rated_at,
           CASE WHEN bool_and(is_new) OVER pair THEN 'inserted'
                WHEN is_new THEN 'updated' ELSE 'kept' END AS action
    FROM candidates
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC, is_new) = 1"""
