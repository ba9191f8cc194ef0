"""DuckDB reference queries for the itemset mining jobs."""

from habitlens.plans.steps_sql import (
    ACTIVITY_EVENTS,
    PARSED_BASKETS,
    LOG_EVENTS,
    frequent_itemsets_sql,
    assign_baskets_sql,
)

_ITEMSET_COLUMNS = "array_to_string(items, ' ') AS itemset, len(items)::INT AS n_items"

_LOG_BASKETS = f"""(
    SELECT list(DISTINCT item) AS items FROM {assign_baskets_sql(LOG_EVENTS, "file_name")} GROUP BY file_name, basket_no
)"""

_LIKED_MOVIES = """(
    SELECT list(DISTINCT movie_id) FILTER (isfinite(rating) AND rating >= 4) AS items
    FROM ratings GROUP BY user_id
)"""

_ORDERED_BRANDS = """(
    SELECT list(DISTINCT p_brand) AS items
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL GROUP BY l_orderkey
)"""

FREQUENT_ITEMSETS = f"""
SELECT {_ITEMSET_COLUMNS}, freq, '[' || array_to_string(items, ',') || '], ' || freq AS report
FROM {frequent_itemsets_sql(PARSED_BASKETS, 10)} WHERE len(items) > 1
"""

FREQUENT_ITEMSETS_IN_LOGS = f"""
SELECT {_ITEMSET_COLUMNS}, freq, n_baskets FROM {frequent_itemsets_sql(_LOG_BASKETS, 10)} WHERE len(items) > 1
"""

LONG_TAIL_ITEMSETS = f"""
SELECT {_ITEMSET_COLUMNS}, freq, freq / n_baskets AS support FROM {frequent_itemsets_sql(PARSED_BASKETS, 200)}
"""

FREQUENT_ITEMSETS_PER_FILE = f"""
SELECT grp AS file_name, {_ITEMSET_COLUMNS}, freq, n_baskets
FROM {frequent_itemsets_sql(PARSED_BASKETS, 10, key="file_name", min_freq=2)} WHERE len(items) > 1
"""

ASSOCIATION_RULES = f"""
WITH found AS MATERIALIZED (SELECT * FROM {frequent_itemsets_sql(PARSED_BASKETS, 10)})
SELECT array_to_string(a.items, ' ') AS antecedent, c.items[1] AS consequent, w.freq,
       w.freq / w.n_baskets AS support, w.freq / a.freq AS confidence, confidence * w.n_baskets / c.freq AS lift
FROM found a, found c, found w
WHERE len(c.items) = 1 AND list_sort(a.items || c.items) = w.items AND 2 * w.freq >= a.freq
"""

SUGGESTED_ITEMS = f"""
WITH visits AS (
    SELECT account_id, started_at, list(DISTINCT item) AS items
    FROM {assign_baskets_sql(ACTIVITY_EVENTS, "account_id")} GROUP BY ALL
), fired AS (
    SELECT account_id, started_at, consequent AS item, count(*) AS n_rules, max(confidence) AS confidence
    FROM visits, ({ASSOCIATION_RULES})
    WHERE list_has_all(items, string_split(antecedent, ' ')) AND NOT list_contains(items, consequent) GROUP BY ALL
)
SELECT account_id, started_at, item,
       (row_number() OVER (PARTITION BY account_id, started_at ORDER BY confidence DESC, item))::INT AS rank,
       n_rules, confidence
FROM fired
"""

CO_LIKED_ITEMSETS = f"""
SELECT array_to_string(items, ' ') AS movie_set, len(items)::INT AS n_movies, freq
FROM {frequent_itemsets_sql(_LIKED_MOVIES, 10)} WHERE len(items) > 1
"""

BRAND_ITEMSETS = f"""
SELECT items AS brands, len(items)::INT AS n_brands, freq
FROM {frequent_itemsets_sql(_ORDERED_BRANDS, 50)} WHERE len(items) > 1
"""
