"""A small dataset of edge cases. All data, including the corrupted text, is synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

from tests.helpers import make_line_rows

HUGE_ID = 999_999_999_999_999_999
USER_IDS = [-4, 1, 2, 3, 789, *range(1000, 1022), 5_000_000_001, HUGE_ID]
MOVIE_IDS = [-9, 0, 7, 123, 567, *range(600, 624), 6_000_000_002, HUGE_ID]

# Code-point order puts the fullwidth letter before the emoji; UTF-16 order would not.
ITEMS = ["412", "0412", "k412", "K412", "é", "Ａ", "😀", "a\tb", "x,y"]


def _make_ratings(rng):
    rating_values = [
        1.0,
        2.0,
        3.0,
        3.5,
        4.0,
        4.0,
        5.0,
        5.0,
        0.0,
        -2.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    timestamps = [
        None,
        -1,
        0,
        86_399,
        86_400,
        1_710_037_800,
        1_710_037_800,
        253_402_300_799,
        253_402_300_800,
    ]
    users = [*USER_IDS[:-4], HUGE_ID, 77, 78]
    movies = [*MOVIE_IDS[:20], HUGE_ID, 55]
    rows = [
        (
            rng.choice(users),
            rng.choice(movies),
            rng.choice(rating_values),
            rng.choice(timestamps),
        )
        for _ in range(400)
    ]
    return [
        *rows,
        *rows[:40],
        *[(1, 7, 5.0, 100)] * 220,
        *((3, movie, None, None) for movie in MOVIE_IDS[3:]),
    ]


def _factors(ids, seed):
    vectors = np.random.default_rng(seed).normal(size=(len(ids), 50)).astype(np.float32)
    vectors[1] = vectors[0]
    vectors[2] = vectors[-2] = 0
    vectors[5] = 2 * vectors[4]
    vectors[6:18] = vectors[4]
    return list(zip(ids, vectors.tolist()))[::-1]


def _make_movies(rng):
    titles = [
        None,
        "",
        " Padded ",
        "Twice",
        "Twice",
        "Amélie à 東京",
        'A "quoted" | title',
    ]
    flags = [
        None,
        [],
        [0, 0],
        [1],
        [1, 1, 1, 1, 1, 1, 1, 1],
        [None, 2, 1, -1],
        [0, 1, 0, 1],
        [0, 0, 0, 0, 1, 1],
    ]
    return [
        (movie, rng.choice(titles), rng.choice(flags))
        for movie in [*MOVIE_IDS[2:-3], HUGE_ID, 4242]
    ]


def _make_rating_lines(rng):
    invalid_lines = [
        *(
            "",
            " ",
            "user\tmovie\trating",
            "1,7,3",
            "1\t7",
            " 1\t7\t3",
            "1\t7\t3 ",
            '"1"\t7\t3',
            "+1\t7\t3",
        ),
        *(
            "1\t7\t3.",
            "1\t7\t.5",
            "1\t7\t1e3",
            "1\t7\tNaN",
            "1\t7\t1234567890",
            "１\t7\t3",
            "1\t7\t3\u2028",
        ),
        "1234567890123456789\t7\t3",
    ]
    edge_cases = [
        *(
            "001\t007\t05\t000100",
            "1\t7\t5\t100",
            "1\t7\t2\t100",
            "2\t7\t-0.50",
            "2\t0\t4\t",
            "2\t123\t4\t-5",
        ),
        *(
            "3\t7\t4\t12\u0085",
            "3\t0\t4\t9\textra\t\u2028",
            f"{HUGE_ID}\t{HUGE_ID}\t3.25\t{HUGE_ID}",
        ),
    ]
    timestamps = ["", "0", "86400", "1710037800"]
    clean_lines = [
        f"{rng.choice(USER_IDS[1:])}\t{rng.choice(MOVIE_IDS[1:])}\t{rng.randint(1, 5)}\t{rng.choice(timestamps)}"
        for _ in range(300)
    ]
    rows_with_gaps = [
        ("gaps.tsv", line_no, "2\t7\t1") for line_no in (3, 9, 20, 21, 40, 41, 99)
    ]
    return [
        *make_line_rows("mixed.tsv", [*edge_cases, *invalid_lines, *edge_cases]),
        *make_line_rows("clean.tsv", clean_lines),
        *rows_with_gaps,
        ("blank", 1, ""),
    ]


def _make_movie_lines():
    lines = [
        *(
            "7|Caf\xe9 \x85 (1999)|d||u|1|0|1",
            '7|"Second" entry|d||u|0|1|1|1|01| 1|1|1',
            "0900|",
            "901|Short|d",
        ),
        *(
            "902",
            "",
            "x|Bad id",
            " 903|Padded id",
            "904|No flags|d||u",
            "905|Empty flag|d||u|",
            "904|No flags|d||u",
        ),
    ]
    return [
        (line_no, line.encode("latin-1")) for line_no, line in enumerate(lines, start=1)
    ]


def _make_genre_lines():
    lines = [
        "Old|0",
        "",
        "  ",
        "No index",
        "Heist|0",
        "Café Tale|1|x",
        "Twin|2",
        "Twin|3",
        "Zero|04",
        "Pad| 5",
        "|6",
    ]
    return list(enumerate(lines, start=1))[::-1]


def _make_subscribers(rng):
    flags = ["no"] * 6 + ["yes", "yes", "No", "no ", "", None]
    districts = ["North", "north", None, "unknown", "Ünter, Berg"]
    rows = []
    for subscriber_id in [-3, *range(240), HUGE_ID]:
        usage = [
            7.0,
            rng.choice([0.0, -0.0, 1e300]),
            *(float(rng.randint(0, 6)) for _ in range(12)),
        ]
        churn = (
            "yes" if usage[-1] > 4 or usage[5] > 5 else rng.choice(["no"] * 40 + flags)
        )
        if rng.random() < 0.15:
            usage[rng.choice([3, 13])] = rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        rows.append(
            (
                subscriber_id,
                rng.choice(districts),
                rng.choice(flags),
                rng.choice(flags),
                *usage,
                churn,
            )
        )
    return [*rows, (900, "Loyal", "no", "no", 7.0, *[1.0] * 13, "no")]


def _make_subscriber_lines(rng):
    def make_line(
        key='"5"', district='"North"', first_usage="1.5", last_usage=0, churn='"no"'
    ):
        return ",".join(
            [
                key,
                district,
                "many",
                '"z"',
                '"no"',
                "yes",
                first_usage,
                *["2"] * 12,
                str(last_usage),
                churn,
            ]
        )

    edge_cases = [
        *(
            make_line(),
            make_line(),
            make_line(key="007"),
            make_line(district='"Ünter, Berg"'),
            make_line(district=""),
            make_line(churn=""),
        ),
        *(
            make_line(district='""'),
            make_line(first_usage='"-3.25"'),
            make_line(churn='"no "'),
            make_line(churn="no\u2028"),
        ),
        *(
            make_line(district='","'),
            "",
            "id,district",
            make_line(key='""'),
            make_line(first_usage="NA"),
            make_line(first_usage="3 min"),
        ),
        *(
            make_line(district='"a""b"'),
            make_line(district='a"b'),
            make_line(district=' "a"'),
        ),
        *(make_line() + ",", make_line()[:-5], make_line().replace(",", ";")),
    ]
    call_counts = [rng.randint(0, 7) for _ in range(60)]
    clean_lines = [
        make_line(key=str(n), last_usage=count, churn='"yes"' if count > 4 else '"no"')
        for n, count in enumerate(call_counts)
    ]
    return [
        *make_line_rows("odd.csv", edge_cases),
        *make_line_rows("plain.csv", ["header", *clean_lines]),
        ("only-header.csv", 1, "id"),
    ]


def _make_activity_log(rng):
    # Daylight saving time starts on this night in the test session's time zone.
    start = datetime(2024, 3, 10, 1, 30)
    offsets_by_account = {
        -1: [0, 4000, 8000, 12000],
        2: [0, 5999, 5999.999999, 6000, 6000, 11999.5],
        3: [0, 86_410],
        4: [50] * 60,
        HUGE_ID: np.cumsum(
            [rng.choice([0, 0.25, 500, 1500, 2999, 3000]) for _ in range(300)]
        ).tolist(),
        **{
            account: [rng.randrange(90_000) for _ in range(rng.randint(1, 25))]
            for account in range(10, 22)
        },
    }
    events = [
        (account, start + timedelta(seconds=offset))
        for account, offsets in offsets_by_account.items()
        for offset in offsets
    ]
    events += [
        (2, None),
        (5, None),
        (6, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
        (6, datetime(1970, 1, 1)),
    ]
    rows = [
        (n, *event, rng.choice([*ITEMS, *ITEMS, "", " ", None]))
        for n, event in enumerate(events)
    ]
    rows += [*rows[::7], *[rows[5]] * 150]
    rng.shuffle(rows)
    return rows


def _make_log_lines(rng):
    timestamps = [
        *(
            "2024/3/10 上午 02:30:00",
            "2024/03/10 上午 12:00:01",
            "2024/3/10 下午 12:30:00",
            "2024/3/10 下午 3:04:05",
        ),
        *(
            "2024/3/10 下午 15:04:05",
            "2024/3/10 上午 13:00:00",
            "2024/3/10 下午 0:10:00",
            "2024/3/10 下午 00:10:00",
        ),
        *(
            "2024/2/29 下午 11:59:59",
            "0001/1/1 上午 12:00:00",
            "1582/10/10 上午 1:00:00",
            "9999/12/31 下午 11:59:59",
        ),
        *(
            "2023/2/29 上午 1:00:00",
            "1500/2/29 上午 1:00:00",
            "0000/1/1 上午 1:00:00",
            "2024/13/1 上午 1:00:00",
        ),
        *(
            "2024/0/1 上午 1:00:00",
            "2024/1/0 上午 1:00:00",
            "2024/1/1 下午 24:00:00",
            "2024/1/1 上午 1:60:00",
        ),
        *(
            "2024/1/1 上午 1:00:60",
            "2024/1/1 上午 1:0:00",
            "2024/1/1 01:00:00",
            " 2024/1/1 上午 1:00:00",
        ),
        *("24/1/1 上午 1:00:00", "2024/1/1 上午 1:00:00 ", "2024/1/1 上午 001:00:00"),
    ]
    valid_timestamp = "2024/3/10 上午 9:00:00".encode("big5")
    suffixes = [
        b",1,\xa4,1,broken",
        b',1,"x,1,"q"',
        b",1,n,1,a,extra",
        b",,,,~",
        b",1,n,1,",
        b",1,n,1,a b",
        b",1,n,1",
    ]
    edge_cases = [
        *(f"{ts},1,門市,1,i{n}".encode("big5") for n, ts in enumerate(timestamps)),
        b"",
        valid_timestamp,
    ]
    edge_cases += [
        valid_timestamp + suffix
        for suffix in [*suffixes, b",1,n,1,a\x85", b",1,n,1,\xa4W"]
    ]
    edge_cases.append("2024/3/10 上午 9:00:00,1,n,1,utf8".encode())
    random_lines = [
        f"2024/5/{rng.randint(1, 2)} 上午 {rng.randint(0, 23)}:{rng.randint(10, 59)}:00,1,n,1,{rng.choice('abcAB')}"
        for _ in range(120)
    ]
    return [
        *make_line_rows("odd.csv", [valid_timestamp + b",1,n,1,header", *edge_cases]),
        *make_line_rows(
            "busy.csv", [b"header", *(line.encode("big5") for line in random_lines)]
        ),
        ("only-header.csv", 1, b"header"),
    ]


def _make_basket_lines(rng):
    def make_random_baskets(file_name, items, n_lines):
        return make_line_rows(
            file_name,
            [
                " ".join(rng.choices([*items, ""], k=rng.randint(0, 6)))
                for _ in range(n_lines)
            ],
        )

    long_basket = " ".join([*ITEMS[:3], *(f"rare{n}" for n in range(300))])
    return [
        *make_random_baskets("big.trans", ITEMS[:4], 180),
        *make_random_baskets("other.trans", ITEMS[3:], 70),
        *make_line_rows(
            "edge.trans", ["p q"] * 3 + ["q r"] * 2 + ["   "] * 24 + [long_basket]
        ),
        ("single.trans", 1, "a b c"),
    ]


def build_tables():
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "user_factors": _factors(USER_IDS, seed=1),
        "movie_factors": _factors(MOVIE_IDS, seed=2),
        "subscribers": _make_subscribers(rng),
        "activity_log": _make_activity_log(rng),
        "lineitem": [
            (rng.randrange(120), rng.choice([None, 99, *range(8)])) for _ in range(400)
        ],
        "part": list(enumerate(["A", "A", "a", "B b", "", None, "Ａ", "😀"])),
        "rating_lines": _make_rating_lines(rng),
        "subscriber_lines": _make_subscriber_lines(rng),
        "basket_lines": _make_basket_lines(rng),
        "log_lines": _make_log_lines(rng),
        "movie_lines": _make_movie_lines(),
        "genre_lines": _make_genre_lines(),
    }
