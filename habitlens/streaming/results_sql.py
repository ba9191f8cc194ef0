"""DuckDB reference queries over the full tables, giving each stream's expected result after all input is processed."""

from habitlens.plans.baskets_sql import ACCOUNT_BASKETS
from habitlens.plans.segments_sql import kmeans_cte
from habitlens.plans.steps_sql import (
    VALIDATED_RATING_LINES,
    PARSED_BASKETS,
    FINITE_RATINGS,
    MOVIE_VECTORS,
    USER_VECTORS,
    frequent_itemsets_sql,
)

MOVIE_TOTALS = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM {VALIDATED_RATING_LINES} WHERE is_valid GROUP BY movie_id
"""

CURRENT_RATINGS = f"""
SELECT * FROM {FINITE_RATINGS}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

DAILY_ERRORS = f"""
SELECT DATE '1970-01-01' + (rated_at // 86400)::INT AS rated_on, count(*) AS n_ratings,
       count(list_dot_product(u, m)) AS n_scored, avg((rating - list_dot_product(u, m)) ** 2) AS mse,
       sqrt(mse) AS rmse
FROM {FINITE_RATINGS} LEFT JOIN {USER_VECTORS} USING (user_id) LEFT JOIN {MOVIE_VECTORS} USING (movie_id)
WHERE rated_at BETWEEN 0 AND 253402300799 GROUP BY rated_on
"""

SEGMENT_TOTALS = f"""{kmeans_cte("user", 0)}
SELECT cluster_id, count(*) AS n_members, sum(sq_dist) AS cost, max(sq_dist) AS max_sq_dist
FROM members GROUP BY cluster_id
"""

CURRENT_BASKETS = f"SELECT * EXCLUDE (basket_no) FROM ({ACCOUNT_BASKETS})"

FREQUENT_PAIRS = f"""
SELECT items[1] AS item_a, items[2] AS item_b, freq, n_baskets
FROM {frequent_itemsets_sql(PARSED_BASKETS, 10)} WHERE len(items) = 2
"""
