"""Tests for time baskets anchored at their first event, checked against a sequential reference implementation."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from habitlens.limits import (
    BROADCAST_ROWS,
    MAX_TASK_ROWS,
    MIN_TASK_ROWS,
    RANGE_ENTRIES,
    RANGES_PER_GROUP,
)
from habitlens.operators.time_baskets import (
    assign_baskets,
    build_time_baskets_for_limits,
)
from habitlens.plans.baskets import collect_time_baskets, single_sequence_baskets
from habitlens.plans.baskets_sql import ACCOUNT_BASKETS
from habitlens.runtime import create_small_df
from tests import brute_force
from tests.helpers import assert_dataframes_equal, run_sql, settings, write_tables

START = datetime(2024, 1, 1)
LIMITS = (1, 6, 40)

# Spread small inputs over many tasks, so some keys become hot and their baskets span ranges and range groups.
SMALL_TASKS_CONF = {
    MIN_TASK_ROWS.setting: 1,
    MAX_TASK_ROWS.setting: 25,
    RANGES_PER_GROUP.setting: 3,
}

_EVENT_STRATEGY = st.tuples(
    st.sampled_from(["a", "a", "a", None, None, "b"]),
    st.integers(0, 1),
    st.integers(0, 400),
)


@given(st.lists(_EVENT_STRATEGY, min_size=30, max_size=200))
@example([("a", 0, quarter_secs) for quarter_secs in range(400)])
@example([("a", 0, 7)] * 50)
@example([(None, 0, 0)])
@hypothesis_settings(max_examples=10, deadline=None, derandomize=True, database=None)
def test_baskets_match_sequential_reference(spark, events):
    rows = [
        (n, *key, START + timedelta(seconds=quarter_secs / 4), n % 5)
        for n, (*key, quarter_secs) in enumerate(events)
    ]
    expected = set()
    for key, limit in product({row[1:3] for row in rows}, LIMITS):
        key_events, duration = [row[3:] for row in rows if row[1:3] == key], timedelta(
            seconds=limit
        )
        for basket_no, start in enumerate(
            brute_force.basket_starts([ts for ts, _ in key_events], duration), start=1
        ):
            timestamps, items = zip(
                *(
                    (ts, item)
                    for ts, item in key_events
                    if start <= ts < start + duration
                )
            )
            expected.add(
                (
                    *key,
                    limit,
                    basket_no,
                    start,
                    max(timestamps),
                    len(timestamps),
                    *sorted(set(items)),
                )
            )

    with settings(spark, SMALL_TASKS_CONF):
        df = create_small_df(
            spark,
            rows + rows[::3],
            "id long, shop string, till int, ts timestamp_ntz, item int",
        )
        baskets = build_time_baskets_for_limits(df, ["shop", "till"], LIMITS).collect()

    assert {(*basket[:-1], *basket.items) for basket in baskets} == expected
    assert len(baskets) == len(expected)


@pytest.mark.parametrize("seconds", [3, 20])
@pytest.mark.parametrize("group_size", [2, 256], ids=["a deep tree", "one group"])
def test_dense_logs_match_reference_with_low_range_entry_limit(
    spark, seconds, group_size
):
    rng = random.Random(seconds)
    rows = [(n % 2, START + timedelta(seconds=rng.uniform(0, 60))) for n in range(3000)]

    with settings(
        spark,
        {
            MAX_TASK_ROWS.setting: 350,
            RANGE_ENTRIES.setting: 3,
            RANGES_PER_GROUP.setting: group_size,
        },
    ):
        assigned_df = assign_baskets(
            create_small_df(spark, rows, "shop int, ts timestamp_ntz"),
            ["shop"],
            seconds,
        )
        actual = sorted(assigned_df.drop("ts").distinct().collect())

    starts = [
        brute_force.basket_starts(
            [ts for _, ts in rows[shop::2]], timedelta(seconds=seconds)
        )
        for shop in (0, 1)
    ]
    assert actual == [
        (shop, basket_no, start)
        for shop in (0, 1)
        for basket_no, start in enumerate(starts[shop], start=1)
    ]


@pytest.mark.parametrize(
    ("seconds", "numbers"),
    [
        ([0, 4000, 8000, 12000], [1, 1, 2, 2]),
        ([0, 5999, 6000], [1, 1, 2]),
        ([0, 86_410], [1, 2]),
    ],
    ids=[
        "the gap to the previous event is irrelevant",
        "the limit is exclusive",
        "whole days count",
    ],
)
def test_time_limit_determines_basket_boundaries(spark, seconds, numbers):
    events = create_small_df(
        spark,
        [(START + timedelta(seconds=second),) for second in seconds],
        "ts timestamp_ntz",
    )
    assert [
        row.basket_no for row in sorted(assign_baskets(events).collect())
    ] == numbers


@pytest.mark.parametrize(
    "sizes", [{}, {MIN_TASK_ROWS.setting: 1000}], ids=["one task", "many tasks"]
)
def test_baskets_are_independent_of_shuffle_placement(spark, medium_dir, sizes):
    planner_conf = {
        "spark.sql.requireAllClusterKeysForDistribution": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, planner_conf | sizes):
        assert_dataframes_equal(
            collect_time_baskets(spark, medium_dir).toArrow(),
            run_sql(medium_dir, ACCOUNT_BASKETS),
        )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["notes broadcast", "notes shuffled"]
)
def test_map_in_arrow_receives_no_null_arrays(spark, monkeypatch, broadcast_rows):
    events = create_small_df(
        spark,
        [(START + timedelta(seconds=second),) for second in range(100)],
        "ts timestamp_ntz",
    )
    input_dfs = []
    original_map_in_arrow = type(events).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(events), "mapInArrow", spy_map_in_arrow)
    # The low entry limit forces a second pass, which receives the open baskets from the first pass.
    with settings(
        spark,
        {
            MAX_TASK_ROWS.setting: 35,
            RANGE_ENTRIES.setting: 2,
            BROADCAST_ROWS.setting: broadcast_rows,
        },
    ):
        assign_baskets(events, seconds=15)
        array_dfs = [
            df.select(name)
            for df in input_dfs
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        ]
        assert len(array_dfs) > 1
        assert {df.toArrow()[0].null_count for df in array_dfs} == {0}


@pytest.mark.parametrize(
    "task_rows", [1000, 4, 1], ids=["one task", "a few ranges", "empty ranges"]
)
def test_single_sequence_handles_null_duplicate_and_blank_values(
    spark, tmp_path, task_rows
):
    start_1, end_1, start_2, start_3 = (
        START + timedelta(seconds=seconds) for seconds in (0, 5999, 6000, 90_000)
    )
    # Synthetic test events.
    events = [
        (1, 7, start_1, "b"),
        (2, None, start_1, ""),
        (3, 8, end_1, "b"),
        (4, 7, start_2, " a"),
        (5, 9, start_3, "07"),
    ]
    events += [
        (5, 9, start_3, "7"),
        (6, 7, None, "c"),
        (7, 7, start_1 - timedelta(seconds=1), None),
    ]

    with settings(spark, {MAX_TASK_ROWS.setting: task_rows}):
        baskets = single_sequence_baskets(
            spark, write_tables(tmp_path, activity_log=events * 2)
        ).collect()

    assert sorted(baskets) == [
        (1, start_1, end_1, 3, ["", "b"]),
        (2, start_2, start_2, 1, [" a"]),
        (3, start_3, start_3, 2, ["07", "7"]),
    ]
