"""Test FP-growth and level-wise itemset mining against brute-force subset counts."""

import random

import pytest
from pyspark.sql import functions as F

from habitlens.limits import BROADCAST_ROWS, FP_GROWTH_ITEMS, MAX_TASK_ROWS
from habitlens.operators.itemsets import (
    association_rules,
    frequent_itemsets,
    suggest_items,
)
from habitlens.plans.itemsets import order_brand_itemsets
from habitlens.runtime import checkpoint, create_small_df
from tests import brute_force
from tests.helpers import get_query_plan, settings, write_tables

LEVELWISE_CONF = {FP_GROWTH_ITEMS.setting: 0}

RULES = [(["a"], "b", 0.5), (["a", "c"], "b", 0.75), (["b"], "", 1.0)]


def mine_itemsets(spark, shops, min_support, keys=()):
    rows = [(shop, basket) for shop, baskets in shops.items() for basket in baskets]
    baskets_df = create_small_df(spark, rows, "shop int, items array<bigint>")
    return sorted(
        map(tuple, frequent_itemsets(baskets_df, min_support, keys=keys).collect())
    )


def brute_force_itemsets(baskets, min_support_pct):
    counts = brute_force.itemset_counts(baskets)
    return sorted(
        (list(items), n, len(baskets))
        for items, n in counts.items()
        if 100 * n >= min_support_pct * len(baskets)
    )


def run_suggest_items(spark, visits, rules):
    baskets_df = checkpoint(
        create_small_df(spark, visits, "visit int, items array<string>")
    )
    rules_df = create_small_df(
        spark, rules, "antecedent array<string>, consequent string, confidence double"
    )
    return suggest_items(
        baskets_df.withColumn("items", F.sort_array("items")), rules_df
    )


@pytest.fixture(scope="module")
def shops():
    rng = random.Random(0)
    return {
        shop: [
            rng.sample(range(5, 14), rng.choice([0, 1, 2, 3, 8]))
            for _ in range(n_baskets)
        ]
        for shop, n_baskets in enumerate([1, 7, 40, 150])
    }


def test_ungrouped_itemsets_match_brute_force(spark, shops):
    assert mine_itemsets(spark, shops, 0.08) == brute_force_itemsets(
        [basket for baskets in shops.values() for basket in baskets], 8
    )


def test_support_is_computed_per_group(spark, shops):
    expected = [
        (shop, *row)
        for shop, baskets in shops.items()
        for row in brute_force_itemsets(baskets, 15)
    ]
    assert mine_itemsets(spark, shops, 0.15, keys=["shop"]) == expected


@pytest.mark.parametrize("keys", [[], ["shop"]])
def test_min_support_is_inclusive(spark, keys):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    actual = mine_itemsets(spark, {0: [[1]] * 7 + [[2]] * 6 + [[]] * 87}, 0.07, keys)
    assert [row[-3:] for row in actual] == [([1], 7, 100)]


def test_association_rules_do_not_recompute_itemset_counts(spark):
    baskets_df = create_small_df(
        spark, [([1, 2],), ([1, 2],), ([1],), ([],), ([3],)], "items array<bigint>"
    )
    with settings(spark, LEVELWISE_CONF):
        rules_df = association_rules(frequent_itemsets(baskets_df, 0.4), 0.5)
    assert "Aggregate" not in get_query_plan(rules_df)
    assert sorted(rules_df.drop("lift").collect()) == [
        ([1], 2, 2, 2 / 5, 2 / 3),
        ([2], 1, 2, 2 / 5, 1.0),
    ]


@pytest.mark.parametrize("keys", [[], ["shop"]])
def test_levelwise_counts_empty_and_duplicate_baskets_but_skips_nulls(spark, keys):
    with settings(spark, LEVELWISE_CONF):
        actual = mine_itemsets(spark, {0: [[2, 1], [2, 1], [1], [], None]}, 0.5, keys)
    assert [row[-3:] for row in actual] == [([1], 3, 4), ([1, 2], 2, 4), ([2], 2, 4)]


def test_suggest_items_evaluates_basket_once_without_rules_subquery(spark):
    plan = get_query_plan(run_suggest_items(spark, [(1, ["a"])], RULES))
    assert plan.count("sort_array(") == 1
    assert "Subquery" not in plan


@pytest.mark.parametrize(
    "bounds",
    [{}, {BROADCAST_ROWS.setting: 0, MAX_TASK_ROWS.setting: 3}],
    ids=["rules broadcast", "rules shuffled"],
)
def test_suggest_items_handles_null_empty_and_duplicate_values(spark, bounds):
    visits = [
        (1, ["a", "a", None, "c", "z"]),
        (2, ["a", "b"]),
        (2, ["b"]),
        (None, ["a"]),
    ]
    visits += [(3, []), (4, None), (5, ["z"]), (6, ["b", ""])]
    with settings(spark, bounds):
        actual = run_suggest_items(spark, visits, RULES).orderBy("visit").collect()
        assert actual == [(None, "b", 1, 0.5), (1, "b", 2, 0.75), (2, "", 2, 1.0)]
        assert run_suggest_items(spark, visits, []).isEmpty()


def test_levelwise_avoids_redundant_scans_and_aggregations(spark, monkeypatch):
    baskets_df = create_small_df(
        spark, [([1, 2, 3],), ([1, 2],), ([3],)], "items array<bigint>"
    )
    plans = []

    def with_plan_capture(action):
        return lambda df: plans.append(get_query_plan(df)) or action(df)

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            type(baskets_df), name, with_plan_capture(getattr(type(baskets_df), name))
        )
    with settings(spark, LEVELWISE_CONF):
        frequent_itemsets(baskets_df, 0.5)

    executed_plans = "".join(plans)
    # Expect three scans of the baskets: size statistics, item counts and pruning.
    assert executed_plans.count(") InMemoryTableScan") == 3
    assert executed_plans.count("partial_collect_list(") == 1
    assert "partial_avg(" not in executed_plans


def test_ungrouped_levelwise_matches_brute_force_across_multiple_levels(spark, shops):
    with settings(spark, LEVELWISE_CONF):
        large_baskets = [
            basket
            for baskets in shops.values()
            for basket in baskets
            if len(basket) > 3
        ]
        assert mine_itemsets(spark, {0: large_baskets}, 0.6) == brute_force_itemsets(
            large_baskets, 60
        )
        assert mine_itemsets(spark, shops, 1) == []


@pytest.mark.parametrize(
    "bounds", [{}, LEVELWISE_CONF], ids=["FP-growth", "level by level"]
)
def test_brand_itemsets_with_null_and_duplicate_keys(spark, tmp_path, bounds):
    # Synthetic part and lineitem rows.
    part = [(1, "A"), (2, "B"), (2, "B"), (3, None), (None, "C"), (4, ""), (4, "A")]
    line_items = [
        (10, 1),
        (10, 1),
        (10, 2),
        (None, 1),
        (None, 2),
        (11, 3),
        (11, None),
        (12, 4),
        (13, 9),
    ]
    with settings(spark, bounds):
        actual = order_brand_itemsets(
            spark,
            write_tables(tmp_path, part=part, lineitem=line_items),
            min_support=0.3,
        )
    assert sorted(actual.collect()) == [(["", "A"], 2, 1), (["A", "B"], 2, 2)]
