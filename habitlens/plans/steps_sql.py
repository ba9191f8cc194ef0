"""DuckDB SQL fragments shared by the reference queries. Most are parenthesised subqueries."""

from habitlens.sources.subscribers import PLAN_COLUMNS, USAGE_COLUMNS

WHOLE_NUMBER_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]{1,9}([.][0-9]+)?"

LATIN1_LINE = """coalesce(array_to_string(
    list_transform(regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)), ''), '')"""

FINITE_RATINGS = "(SELECT * FROM ratings WHERE isfinite(rating))"

VALIDATED_RATING_LINES = f"""(
    SELECT file_name, line_no, raw_line,
           coalesce(regexp_full_match(f[1], '{WHOLE_NUMBER_PATTERN}') AND regexp_full_match(f[2], '{WHOLE_NUMBER_PATTERN}')
                    AND regexp_full_match(f[3], '{DECIMAL_PATTERN}'), false) AS is_valid,
           CASE WHEN is_valid THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN is_valid THEN try_cast(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN is_valid THEN try_cast(f[3] AS DOUBLE) END AS rating,
           CASE WHEN is_valid AND regexp_full_match(f[4], '{WHOLE_NUMBER_PATTERN}') THEN try_cast(f[4] AS BIGINT) END
               AS rated_at
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM rating_lines)
)"""

CATALOG_ENTRIES = f"""(
    SELECT line_no, try_cast(f[1] AS BIGINT) AS movie_id, f[2] AS title,
           list_transform(f[6:], lambda flag: (flag = '1')::INT) AS genre_flags
    FROM (SELECT line_no, string_split({LATIN1_LINE}, '|') AS f FROM movie_lines)
    WHERE len(f) >= 2 AND regexp_full_match(f[1], '{WHOLE_NUMBER_PATTERN}')
)"""

# The timestamp regex matches the Big5 bytes for AM (W) and PM (U), decoded as Latin-1 (one character per byte).
LOG_EVENTS = rf"""(
    SELECT file_name, line_no, day + to_seconds(3600 * hour + 60 * t.mi::INT + t.s::INT) AS ts, item
    FROM (
        SELECT *, try(make_date(t.y::INT, t.mo::INT, t.d::INT)) AS day, try_cast(t.h AS INT) AS shown,
               CASE WHEN shown BETWEEN 1 AND 12 THEN shown % 12 + 12 * (t.half = 'U')::INT ELSE shown END AS hour
        FROM (
            SELECT file_name, line_no, f[5] AS item,
                   regexp_extract(f[1], '^(\d{{4}})/(\d\d?)/(\d\d?) ¤([WU])¤È (\d\d?):([0-5]\d):([0-5]\d)$',
                                  ['y', 'mo', 'd', 'half', 'h', 'mi', 's']) AS t
            FROM (SELECT *, string_split({LATIN1_LINE}, ',') AS f FROM log_lines WHERE line_no <> 1)
        )
    )
    WHERE day >= DATE '0001-01-01' AND hour < 24 AND regexp_full_match(item, '[!-~]+')
)"""

ACTIVITY_EVENTS = """(
    SELECT DISTINCT event_id, account_id, ts, item FROM activity_log WHERE ts IS NOT NULL AND item IS NOT NULL
)"""

PARSED_BASKETS = """(
    SELECT file_name, line_no,
           list_sort(list_distinct(list_filter(string_split(raw_line, ' '), lambda item: item <> ''))) AS items
    FROM basket_lines
)"""

USER_VECTORS = "(SELECT user_id, features::DOUBLE[] AS u FROM user_factors)"
MOVIE_VECTORS = "(SELECT movie_id, features::DOUBLE[] AS m FROM movie_factors)"

# Intentionally brute force: these queries validate the jobs, so they share none of their optimisations.
ALL_SCORES = f"(SELECT user_id, movie_id, list_dot_product(u, m) AS score FROM {USER_VECTORS}, {MOVIE_VECTORS})"

RANKINGS = f"""(
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rank
    FROM {ALL_SCORES}
)"""

SCORED_RATINGS = f"""(
    SELECT user_id, movie_id, rating, list_dot_product(u, m) AS prediction, (rating - prediction) ** 2 AS sq_error
    FROM {FINITE_RATINGS} JOIN {USER_VECTORS} USING (user_id) JOIN {MOVIE_VECTORS} USING (movie_id)
)"""

RATED_PAIRS = "(SELECT DISTINCT user_id, movie_id, true AS rated FROM ratings)"

FAVOURITES = f"""(
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id))::INT AS rank
    FROM (SELECT user_id, movie_id, max(rating) AS rating FROM {FINITE_RATINGS} GROUP BY ALL)
    QUALIFY rank <= 10
)"""


def flag(column: str) -> str:
    """Build an expression that encodes exactly "no" as 0 and anything else, including NULL, as 1."""
    return f"({column} IS DISTINCT FROM 'no')::INT::DOUBLE"


CHURN_EXAMPLES = f"""(
    SELECT subscriber_id, {flag("churn")} AS label,
           [{", ".join([*map(flag, PLAN_COLUMNS), *USAGE_COLUMNS])}] AS features
    FROM subscribers
    WHERE {" AND ".join(f"isfinite({name})" for name in USAGE_COLUMNS)}
)"""


def fold(*keys: str) -> str:
    """Build an expression that assigns rows to a 60/40 train/test split by hashing ``keys``."""
    hash_prefix = f"substr(md5(concat_ws(':', '123', {', '.join(keys)})), 1, 8)"
    return f"CASE WHEN ('0x' || {hash_prefix})::BIGINT / 4294967296 < 0.6 THEN 'train' ELSE 'test' END"


def squared_distance(left: str, right: str) -> str:
    """Build an expression for the squared Euclidean distance between two lists."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda pair: (pair[1] - pair[2]) ** 2))"


def with_genres(catalog: str) -> str:
    """Build a subquery that adds a ``genres`` list column to ``catalog``."""
    return f"""(
        SELECT c.*, coalesce((
            SELECT list(genre ORDER BY place)
            FROM (SELECT unnest(c.genre_flags) AS flag, generate_subscripts(c.genre_flags, 1) - 1 AS place)
            JOIN (
                SELECT f[2] AS index, arg_max(f[1], line_no) AS genre
                FROM (SELECT line_no, string_split(raw_line, '|') AS f FROM genre_lines) GROUP BY ALL
            ) ON index = place::VARCHAR
            WHERE flag = 1
        ), []) AS genres
        FROM {catalog} c
    )"""


MOVIE_GENRES = (
    f"(SELECT DISTINCT movie_id, unnest(genres) AS genre FROM {with_genres('movies')})"
)


def assign_baskets_sql(events: str, key: str, window_seconds: int = 6000) -> str:
    """Build a subquery adding ``basket_no`` and ``started_at`` to ``events``, finding basket starts recursively."""
    return f"""(
        WITH RECURSIVE
        keyed AS MATERIALIZED (SELECT *, {key} AS owner FROM {events}),
        times AS (SELECT DISTINCT owner, ts, ts + to_seconds({window_seconds}) AS closes FROM keyed),
        hops AS MATERIALIZED (
            SELECT a.owner, a.ts, b.ts AS next_ts
            FROM times a ASOF JOIN times b ON a.owner = b.owner AND a.closes <= b.ts
        ),
        starts(owner, started_at, basket_no) AS (
            SELECT owner, min(ts), 1::BIGINT FROM times GROUP BY owner
            UNION ALL
            SELECT s.owner, next_ts, basket_no + 1
            FROM starts s JOIN hops h ON h.owner = s.owner AND h.ts = s.started_at
        )
        SELECT k.*, basket_no, started_at
        FROM keyed k ASOF JOIN starts s ON k.owner = s.owner AND k.ts >= s.started_at
    )"""


BASKET_AGGREGATES = "max(ts) AS ended_at, count(*) AS n_events, list_sort(list(DISTINCT item)) AS item_list"


def frequent_itemsets_sql(
    baskets: str, support_denominator: int, key: str = "0", min_freq: int = 1
) -> str:
    """Build a subquery returning ``grp, items, freq, n_baskets`` for each group's frequent itemsets.

    An itemset must have support of at least ``1 / support_denominator`` and occur in at least ``min_freq`` baskets.
    """
    return f"""(
        WITH RECURSIVE
        lines AS MATERIALIZED (
            SELECT grp, basket, n_baskets, unnest(items) AS item
            FROM (
                SELECT {key} AS grp, items, row_number() OVER () AS basket,
                       count(*) OVER (PARTITION BY {key}) AS n_baskets
                FROM {baskets}
            )
        ),
        singles AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY grp, item) AS freq FROM lines
            QUALIFY {support_denominator} * freq >= n_baskets AND freq >= {min_freq}
        ),
        grown(grp, basket, n_baskets, items, freq) AS (
            SELECT grp, basket, n_baskets, [item], freq FROM singles
            UNION ALL
            SELECT g.grp, g.basket, g.n_baskets, list_append(g.items, s.item),
                   count(*) OVER (PARTITION BY g.grp, g.items, s.item) AS together
            FROM grown g JOIN singles s ON s.basket = g.basket AND s.item > g.items[-1]
            QUALIFY {support_denominator} * together >= g.n_baskets AND together >= {min_freq}
        )
        SELECT DISTINCT grp, items, freq, n_baskets FROM grown
    )"""
