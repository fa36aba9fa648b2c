"""DuckDB reference queries for testing the final results of `tablefit.streaming.ratings`."""

from tablefit.sources.parsing_sql import DELIVERED_RATINGS_CTES

STREAM_MERGE_RATINGS = f"""
    WITH {DELIVERED_RATINGS_CTES}
    SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC, rating DESC) AS rating,
           max(rated_at) AS rated_at, count(*) AS n_lines
    FROM delivered GROUP BY user_id, movie_id"""

STREAM_TOP_RATED = f"""
    WITH {DELIVERED_RATINGS_CTES}
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, line_id)::INTEGER
               AS rank,
           movie_id, rating, line_id
    FROM delivered QUALIFY rank <= 10"""
