"""DuckDB reference queries for the ingestion and merge jobs."""

from habitlens.plans.steps_sql import (
    CATALOG_ENTRIES,
    VALIDATED_RATING_LINES,
    DECIMAL_PATTERN,
    PARSED_BASKETS,
    FINITE_RATINGS,
    LOG_EVENTS,
    WHOLE_NUMBER_PATTERN,
    with_genres,
)

RATING_LINE_VALIDATION = f"SELECT * EXCLUDE (raw_line) FROM {VALIDATED_RATING_LINES}"

DECODED_CATALOG_LINES = (
    f"SELECT line_no, movie_id, title, genres FROM {with_genres(CATALOG_ENTRIES)}"
)

SUBSCRIBER_LINE_VALIDATION = f"""
WITH cut AS (
    SELECT *, list_transform(regexp_extract_all(raw_line || ',', '("[^"]*"|[^",]*),', 1),
                             lambda field: replace(field, '"', '')) AS fields
    FROM subscriber_lines
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN regexp_full_match(raw_line || ',', '(("[^"]*"|[^",]*),){{21}}')
                     AND regexp_full_match(fields[1], '{WHOLE_NUMBER_PATTERN}')
                     AND list_bool_and(list_transform(fields[7:20], lambda n: regexp_full_match(n, '{DECIMAL_PATTERN}')))
                THEN 'valid' ELSE 'rejected' END AS status,
           CASE WHEN status = 'valid' THEN fields END AS f
    FROM cut
)
SELECT file_name, line_no, status, f[1]::BIGINT AS subscriber_id, f[2] AS district, f[5] AS intl_plan,
       f[6] AS voice_plan, list_transform(f[7:20], lambda n: n::DOUBLE) AS numbers, f[21] AS churn
FROM judged
"""

PARSED_LOG_LINES = f"SELECT * FROM {LOG_EVENTS}"

CLEAN_BASKETS = f"SELECT file_name, line_no, items AS item_list, len(items)::INT AS n_items FROM {PARSED_BASKETS}"

FILE_PREVIEWS = """
SELECT *, count(*) OVER one_file AS n_lines, count(nullif(raw_line, '')) OVER one_file AS n_nonempty
FROM (
    SELECT 'rating_lines' AS feed, * FROM rating_lines
    UNION ALL SELECT 'subscriber_lines', * FROM subscriber_lines
    UNION ALL SELECT 'basket_lines', * FROM basket_lines
)
WINDOW one_file AS (PARTITION BY feed, file_name)
QUALIFY row_number() OVER (one_file ORDER BY line_no) <= 5
"""

RATING_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_bad,
       min(line_no) FILTER (NOT is_valid) AS first_bad_line_no,
       arg_min(raw_line, line_no) FILTER (NOT is_valid) AS first_bad_line, bool_and(is_valid) AS accepted
FROM {VALIDATED_RATING_LINES} GROUP BY file_name
"""

MERGED_RATINGS = f"""
WITH candidates AS (
    SELECT *, false AS is_new FROM {FINITE_RATINGS}
    UNION ALL SELECT user_id, movie_id, rating, rated_at, true FROM {VALIDATED_RATING_LINES} WHERE is_valid
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, is_new DESC, rating DESC) AS place
    FROM candidates
),
held AS (
    SELECT * FROM placed WHERE NOT is_new
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY place) = 1
)
SELECT user_id, movie_id, w.rating, w.rated_at,
       CASE WHEN h.place IS NULL THEN 'inserted'
            WHEN h.rating = w.rating AND h.rated_at IS NOT DISTINCT FROM w.rated_at THEN 'kept'
            ELSE 'updated' END AS outcome
FROM placed w LEFT JOIN held h USING (user_id, movie_id) WHERE w.place = 1
"""

MERGED_CATALOG = f"""
WITH delivered AS (
    SELECT * FROM {CATALOG_ENTRIES} QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
)
SELECT movie_id, title, genre_flags,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM delivered
UNION ALL SELECT movie_id, title, genre_flags, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""
