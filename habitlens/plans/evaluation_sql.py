"""DuckDB reference queries for the model evaluation jobs."""

from habitlens.plans.steps_sql import (
    MOVIE_GENRES,
    RANKINGS,
    RATED_PAIRS,
    SCORED_RATINGS,
)

_RELEVANT_COUNTS = (
    f"(SELECT user_id, count(*) AS n_relevant FROM {RATED_PAIRS} GROUP BY user_id)"
)

_HITS = f"""(
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) / rank AS share
    FROM {RANKINGS} JOIN {RATED_PAIRS} USING (user_id, movie_id)
)"""

RATING_ERROR = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_skipped, avg(sq_error) AS mse,
       sqrt(mse) AS rmse
FROM {SCORED_RATINGS}
"""

RATING_ERROR_BY_GENRE = f"""
SELECT genre, count(*) AS n_scored, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
       sqrt(avg(sq_error)) AS rmse
FROM {SCORED_RATINGS} JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY genre
"""

RUNNING_PRECISION = f"""
SELECT user_id, rank, movie_id, rated IS NOT NULL AS hit,
       (count(rated) OVER (PARTITION BY user_id ORDER BY rank))::INT AS hits, hits / rank AS precision_at_rank
FROM {RANKINGS} LEFT JOIN {RATED_PAIRS} USING (user_id, movie_id)
WHERE rank <= 10 AND user_id IN (SELECT user_id FROM ratings)
"""


def _average_precision_sql(k: int) -> str:
    return f"""
    SELECT user_id, coalesce(r.n_relevant, 0) AS n_relevant, count(rank)::INT AS n_hits,
           CASE WHEN r.n_relevant IS NULL THEN 1 ELSE coalesce(sum(share), 0) / least(r.n_relevant, {k}) END AS ap
    FROM user_factors
    LEFT JOIN {_RELEVANT_COUNTS} r USING (user_id)
    LEFT JOIN (SELECT * FROM {_HITS} WHERE rank <= {k}) USING (user_id)
    GROUP BY user_id, r.n_relevant
    """


AVERAGE_PRECISION_AT_TEN = _average_precision_sql(10)

MEAN_AVERAGE_PRECISION_AT_K = " UNION ALL ".join(f"""
    SELECT {k} AS k, count(*) AS n_users, count(*) FILTER (n_relevant > 0) AS n_judged,
           avg(CASE WHEN n_relevant > 0 THEN ap ELSE 0 END) AS mean_ap
    FROM ({_average_precision_sql(k)})
    """ for k in (10, 2000))

FULL_MEAN_AVERAGE_PRECISION = f"""
SELECT count(*) AS n_users, avg(ap) AS mean_ap
FROM (
    SELECT coalesce(sum(share), 0) / n_relevant AS ap
    FROM user_factors JOIN {_RELEVANT_COUNTS} USING (user_id) LEFT JOIN {_HITS} USING (user_id)
    GROUP BY user_id, n_relevant
)
"""

EXPOSURE = f"""
SELECT movie_id, title, coalesce(n_lists, 0) AS n_lists, coalesce(n_hits, 0) AS n_hits,
       coalesce(n_raters, 0) AS n_raters
FROM movie_factors
LEFT JOIN movies USING (movie_id)
LEFT JOIN (
    SELECT movie_id, count(*) AS n_lists, count(rated) AS n_hits
    FROM {RANKINGS} LEFT JOIN {RATED_PAIRS} USING (user_id, movie_id) WHERE rank <= 10 GROUP BY movie_id
) USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n_raters FROM {RATED_PAIRS} GROUP BY movie_id) USING (movie_id)
"""
