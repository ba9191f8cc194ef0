"""DuckDB reference queries for the basket sessionisation jobs."""

from habitlens.plans.steps_sql import (
    ACTIVITY_EVENTS,
    BASKET_AGGREGATES,
    LOG_EVENTS,
    assign_baskets_sql,
)

EVENT_BASKETS = f"""
SELECT event_id, account_id, basket_no, started_at,
       (epoch_us(ts) - epoch_us(started_at)) // 1000000 AS elapsed_seconds
FROM {assign_baskets_sql(ACTIVITY_EVENTS, "account_id")}
"""

ACCOUNT_BASKETS = f"""
SELECT account_id, basket_no, started_at, {BASKET_AGGREGATES}
FROM {assign_baskets_sql(ACTIVITY_EVENTS, "account_id")} GROUP BY ALL
"""

SINGLE_SEQUENCE_BASKETS = f"""
SELECT basket_no, started_at, {BASKET_AGGREGATES} FROM {assign_baskets_sql(ACTIVITY_EVENTS, "0")} GROUP BY ALL
"""

BASKET_SIZES_BY_LIMIT = " UNION ALL ".join(f"""
    SELECT {seconds} AS window_seconds, count(*) AS n_baskets, count(*) FILTER (size > 1) AS n_multi,
           avg(size) AS mean_size, max(size) AS max_size
    FROM (
        SELECT count(DISTINCT item) AS size
        FROM {assign_baskets_sql(ACTIVITY_EVENTS, "account_id", seconds)} GROUP BY account_id, basket_no
    )
    HAVING count(*) > 0
    """ for seconds in (600, 1800, 6000, 21600, 86400))

LOG_FILE_BASKETS = f"""
SELECT file_name, basket_no, started_at, string_agg(DISTINCT item, ' ' ORDER BY item) AS basket
FROM {assign_baskets_sql(LOG_EVENTS, "file_name")} GROUP BY ALL
"""
