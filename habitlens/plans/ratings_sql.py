"""DuckDB reference queries for the ratings and catalog analysis jobs."""

from habitlens.plans.steps_sql import (
    FAVOURITES,
    FINITE_RATINGS,
    MOVIE_GENRES,
    fold,
    with_genres,
)

MATRIX_SUMMARY = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, count(*) FILTER (isfinite(rating)) AS n_rated,
       sum(rating) FILTER (isfinite(rating)) AS rating_sum, avg(rating) FILTER (isfinite(rating)) AS rating_mean,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM ratings
"""

USER_HISTORY = """
SELECT movie_id, title, rating, rated_at FROM ratings LEFT JOIN movies USING (movie_id) WHERE user_id = 789
"""

MOVIES_BY_USER = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_rows
FROM ratings GROUP BY user_id
"""

TOP_RATED = f"SELECT user_id, rank, movie_id, title, rating FROM {FAVOURITES} LEFT JOIN movies USING (movie_id)"

MOST_RATED = f"""
SELECT (row_number() OVER (ORDER BY n_users DESC, movie_id))::INT AS rank, movie_id, title, n_users, mean_rating
FROM (
    SELECT movie_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM {FINITE_RATINGS} GROUP BY movie_id
) LEFT JOIN movies USING (movie_id)
QUALIFY rank <= 10
"""

DECODED_GENRES = f"""
SELECT movie_id, title, genres, coalesce(array_to_string(genres, ' '), '') AS genre_text
FROM {with_genres("movies")}
"""

GENRE_PROFILES = f"""
SELECT user_id, genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM {FINITE_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY ALL
"""

RATING_FOLDS = f"SELECT *, {fold('user_id', 'movie_id')} AS fold FROM ratings"
