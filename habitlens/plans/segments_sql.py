"""DuckDB reference queries for the deterministic clustering jobs."""

from habitlens.plans.steps_sql import (
    FINITE_RATINGS,
    MOVIE_GENRES,
    fold,
    squared_distance,
    with_genres,
)

_MOVIE_DETAILS = f"""(
    SELECT movie_id, title, coalesce(array_to_string(genres, ' '), '') AS genres FROM {with_genres("movies")}
)"""


def kmeans_cte(side: str, iterations: int) -> str:
    """Build a WITH clause defining ``centres`` and ``members`` for k-means initialised from the five lowest ids."""

    def build_assignment_cte(step: int) -> str:
        return f"""members_{step} AS MATERIALIZED (
            SELECT id, v, cluster_id, {squared_distance("v", "centre")} AS sq_dist FROM vectors, centres_{step}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY sq_dist, cluster_id) = 1
        )"""

    def build_update_cte(step: int) -> str:
        return f"""centres_{step + 1} AS MATERIALIZED (
            SELECT cluster_id, coalesce(moved, centre) AS centre
            FROM centres_{step} LEFT JOIN (
                SELECT cluster_id, list(mean ORDER BY place) AS moved
                FROM (
                    SELECT cluster_id, place, avg(x) AS mean
                    FROM (SELECT cluster_id, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM members_{step})
                    GROUP BY ALL
                ) GROUP BY cluster_id
            ) USING (cluster_id)
        )"""

    ctes = [
        cte
        for step in range(iterations)
        for cte in (build_assignment_cte(step), build_update_cte(step))
    ]
    return f"""
    WITH vectors AS (SELECT {side}_id AS id, features::DOUBLE[] AS v FROM {side}_factors),
    centres_0 AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS cluster_id, v AS centre
        FROM vectors QUALIFY cluster_id < 5
    ),
    {", ".join([*ctes, build_assignment_cte(iterations)])},
    centres AS (SELECT * FROM centres_{iterations}),
    members AS (SELECT id AS {side}_id, cluster_id, sq_dist FROM members_{iterations})
    """


USER_CENTRES = f"""{kmeans_cte("user", 10)}
SELECT cluster_id, centre, count(user_id) AS n_members, coalesce(sum(sq_dist), 0) AS cost
FROM centres LEFT JOIN members USING (cluster_id) GROUP BY cluster_id, centre
"""

NEAREST_USER_CENTRES = f"{kmeans_cte('user', 0)} SELECT * FROM members"

COST_BY_FOLD = " UNION ALL ".join(f"""({kmeans_cte(side, 0)}
    SELECT '{side}' AS side, {fold(f"{side}_id")} AS fold, count(*) AS n_vectors, sum(sq_dist) AS cost
    FROM members GROUP BY fold)""" for side in ("user", "movie"))

MOVIE_DISTANCES = f"""{kmeans_cte("movie", 10)}
SELECT movie_id, row_number() OVER (ORDER BY cluster_id, round(sq_dist, 9), movie_id) AS row_no,
       title, genres, cluster_id, sq_dist
FROM members JOIN {_MOVIE_DETAILS} USING (movie_id)
"""

MOVIE_EXEMPLARS = f"""{kmeans_cte("movie", 10)}
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY round(sq_dist, 9), movie_id))::INT AS rank,
       movie_id, title, genres, sq_dist
FROM members JOIN {_MOVIE_DETAILS} USING (movie_id) QUALIFY rank <= 20
"""

MOVIE_MEMBERS = f"""{kmeans_cte("movie", 10)}
SELECT cluster_id, n_movies, movie_ids, top_genre, coalesce(n_top_genre, 0) AS n_top_genre
FROM (SELECT cluster_id, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids FROM members GROUP BY ALL)
LEFT JOIN (
    SELECT cluster_id, genre AS top_genre, count(*) AS n_top_genre
    FROM members JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY cluster_id, genre
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, genre) = 1
) USING (cluster_id)
"""

SEGMENT_FAVOURITES = f"""{kmeans_cte("user", 10)}
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY n_users DESC, movie_id))::INT AS rank,
       movie_id, title, n_users, mean_rating
FROM (
    SELECT cluster_id, movie_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM {FINITE_RATINGS} JOIN members USING (user_id) GROUP BY ALL
) LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10
"""
