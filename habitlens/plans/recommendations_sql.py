"""DuckDB reference queries for the model serving jobs."""

from habitlens.plans.steps_sql import (
    ALL_SCORES,
    FAVOURITES,
    MOVIE_VECTORS,
    RANKINGS,
    RATED_PAIRS,
    SCORED_RATINGS,
    USER_VECTORS,
    squared_distance,
)

COVERAGE_GAPS = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {side}_id AS id, 'no_vector' AS gap, count(*) AS n_rows
    FROM ratings ANTI JOIN {side}_factors USING ({side}_id) GROUP BY {side}_id
    UNION ALL
    SELECT '{side}', {side}_id, 'no_ratings', 0 FROM {side}_factors ANTI JOIN ratings USING ({side}_id)
    """ for side in ("user", "movie"))

ONE_PREDICTION = f"""
SELECT user_id, movie_id, title, list_dot_product(u, m) AS prediction, m::FLOAT[] AS movie_features
FROM {USER_VECTORS}, {MOVIE_VECTORS} LEFT JOIN movies USING (movie_id)
WHERE user_id = 789 AND movie_id = 123
"""

PREDICTED_RATINGS = f"SELECT * FROM {SCORED_RATINGS}"

PAIR_SIMILARITY = f"""
SELECT user_id, movie_id, list_dot_product(u, m) AS dot, sqrt(list_dot_product(u, u)) AS user_norm,
       sqrt(list_dot_product(m, m)) AS movie_norm, dot / nullif(user_norm * movie_norm, 0) AS cosine,
       {squared_distance("u", "m")} AS sq_dist
FROM {RATED_PAIRS} JOIN {USER_VECTORS} USING (user_id) JOIN {MOVIE_VECTORS} USING (movie_id)
"""

RECOMMENDATIONS = (
    f"SELECT user_id, rank, movie_id, score FROM {RANKINGS} WHERE rank <= 10"
)

RECOMMENDATIONS_FOR_ONE_USER = f"""
SELECT rank, movie_id, title, score FROM ({RECOMMENDATIONS}) LEFT JOIN movies USING (movie_id)
WHERE user_id = 789
"""

UNSEEN_RECOMMENDATIONS = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rank,
       movie_id, score
FROM {ALL_SCORES} ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
"""

CATALOG_RANKINGS = f"""
SELECT user_id, coalesce(list(movie_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS movie_ids,
       max(score) AS best_score, min(score) AS worst_score
FROM user_factors LEFT JOIN {RANKINGS} USING (user_id) GROUP BY user_id
"""

HISTORY_AND_RECOMMENDATIONS = f"""
SELECT user_id, kind, rank, movie_id, title, score
FROM (
    SELECT user_id, rank, movie_id, rating AS score, 'rated' AS kind FROM {FAVOURITES}
    UNION ALL SELECT *, 'recommended' FROM ({RECOMMENDATIONS})
) LEFT JOIN movies USING (movie_id)
"""

TOP_USERS_PER_MOVIE = f"""
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INT AS rank,
       user_id, score
FROM {ALL_SCORES} QUALIFY rank <= 10
"""


def _neighbours(condition: str) -> str:
    return f"""
    WITH directed AS (SELECT *, sqrt(list_dot_product(m, m)) AS norm FROM {MOVIE_VECTORS} WHERE norm > 0),
    ranked AS (
        SELECT a.movie_id, b.movie_id AS similar_id, list_dot_product(a.m, b.m) / (a.norm * b.norm) AS cosine,
               (row_number() OVER (PARTITION BY a.movie_id ORDER BY round(cosine, 9) DESC, b.movie_id))::INT
                   AS rank
        FROM directed a, directed b WHERE {condition} QUALIFY rank <= 10
    )
    SELECT r.movie_id, rank, similar_id, title AS similar_title, cosine
    FROM ranked r LEFT JOIN movies t ON t.movie_id = similar_id
    """


NEIGHBOURS_OF_ONE_MOVIE = f"""
SELECT rank, similar_id AS movie_id, similar_title AS title, cosine FROM ({_neighbours("a.movie_id = 567")})
"""

NEIGHBOURS_OF_ALL_MOVIES = _neighbours("a.movie_id <> b.movie_id")
