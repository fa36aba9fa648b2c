"""DuckDB reference queries used to test `tablefit.plans.histories`."""

from tablefit.sources.parsing_sql import (
    DELIVERED_RATINGS_CTES,
    MOVIES_CTES,
    STORED_RATINGS_CTE,
)

USER_RATINGS = f"""
    WITH {STORED_RATINGS_CTE}
    SELECT user_id, movie_id, rating FROM stored
    WHERE user_id IN (SELECT user_id FROM rating_requests)"""

TOP_RATED_TITLES = f"""
    WITH {STORED_RATINGS_CTE}, {MOVIES_CTES},
    best AS (
        SELECT user_id, movie_id, rating,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank
        FROM stored QUALIFY rank <= 10)
    SELECT user_id, rank::INTEGER AS rank, movie_id, rating, title,
           row_number() OVER (PARTITION BY user_id ORDER BY title NULLS LAST, rank)::INTEGER
               AS title_order
    FROM best LEFT JOIN movies USING (movie_id)"""

BASELINE_RATING_MSE = f"""
    WITH {STORED_RATINGS_CTE}, {DELIVERED_RATINGS_CTES},
    rated AS (
        SELECT 'stored' AS dataset, user_id, movie_id, rating FROM stored
        UNION ALL SELECT 'new', user_id, movie_id, rating FROM delivered),
    guesses AS (
        SELECT dataset, rating, unnest(['global_mean', 'user_mean', 'movie_mean']) AS predictor,
               unnest([(SELECT avg(rating) FROM stored), of_user, of_movie]) AS guess
        FROM rated
        LEFT JOIN (SELECT user_id, avg(rating) AS of_user FROM stored GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT movie_id, avg(rating) AS of_movie FROM stored GROUP BY 1)
            USING (movie_id))
    SELECT predictor, dataset, count(guess) AS n_scored, count(*) - count(guess) AS n_cold,
           avg((rating - guess) ^ 2) AS mse
    FROM guesses GROUP BY predictor, dataset"""

POPULARITY_APK = f"""
    WITH {STORED_RATINGS_CTE},
    listed AS (
        SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
        FROM stored GROUP BY movie_id QUALIFY place <= 10),
    hits AS (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) / place AS precision
        FROM (SELECT DISTINCT user_id, place FROM stored JOIN listed USING (movie_id))),
    users AS (
        SELECT user_id, count(movie_id) AS n_actual
        FROM (SELECT user_id, movie_id FROM stored
              UNION ALL SELECT user_id, NULL FROM rating_requests WHERE user_id IS NOT NULL)
        GROUP BY user_id)
    SELECT user_id, n_actual, count(precision)::INTEGER AS n_hits,
           CASE WHEN n_actual = 0 THEN 1 ELSE coalesce(sum(precision), 0) / least(n_actual, 10) END
               AS apk
    FROM users LEFT JOIN hits USING (user_id) GROUP BY user_id, n_actual"""
