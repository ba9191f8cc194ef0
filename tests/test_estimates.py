"""Test approximate jobs against exact results, on inputs large enough to trigger approximation."""

import random
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitlens.limits import MATRIX_ROWS
from habitlens.operators.ratings import estimate_distinct_raters
from habitlens.plans import churn, evaluation, itemsets, ratings, recommendations
from habitlens.sources.subscribers import USAGE_COLUMNS
from tests import brute_force
from tests.helpers import make_line_rows, read, settings, load_vectors, write_tables


def compute_top_k_precision(rows, queries, items, skip_own=False):
    """Validate the top-10 lists and return the fraction of entries scoring at least the exact 10th-best score."""
    item_ids = np.array(list(items))
    matrix = np.array(list(items.values()))
    entries_by_query = defaultdict(list)
    for query_id, *entry in sorted(rows):
        entries_by_query[query_id].append(entry)
    assert entries_by_query.keys() == queries.keys()
    n_hits = 0
    for query_id, entries in entries_by_query.items():
        ranks, ranked_ids, scores = zip(*entries)
        assert ranks == tuple(range(1, 11))
        assert len(set(ranked_ids) - ({query_id} if skip_own else set())) == 10
        assert list(scores) == sorted(scores, reverse=True)
        np.testing.assert_allclose(
            scores, [items[item] @ queries[query_id] for item in ranked_ids], atol=1e-12
        )
        exact_scores = (matrix @ queries[query_id])[
            (item_ids != query_id) | (not skip_own)
        ]
        n_hits += sum(np.array(scores) >= np.sort(exact_scores)[-10] - 1e-9)
    return n_hits / len(rows)


def load_normalized_user_vectors(data_dir):
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in load_vectors(data_dir, "user").items()
        if vector.any()
    }


def test_approx_recommendations_meet_precision_threshold(spark, medium_dir):
    rows = recommendations.approx_recommend_all_users(spark, medium_dir).collect()
    assert (
        compute_top_k_precision(
            rows, load_vectors(medium_dir, "user"), load_vectors(medium_dir, "movie")
        )
        >= 0.95
    )


def test_candidate_set_expands_for_uncorrelated_factors(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=(5200, 50)).tolist()
    data_dir = write_tables(
        tmp_path,
        user_factors=enumerate(noise[:1200]),
        movie_factors=enumerate(noise[1200:]),
    )
    rows = recommendations.approx_recommend_all_users(spark, data_dir).collect()
    assert (
        compute_top_k_precision(
            rows, load_vectors(data_dir, "user"), load_vectors(data_dir, "movie")
        )
        >= 0.95
    )


def test_similar_users_meet_precision_threshold(spark, medium_dir):
    rows = recommendations.approx_similar_users(spark, medium_dir).collect()
    assert (
        compute_top_k_precision(
            rows,
            load_normalized_user_vectors(medium_dir),
            load_normalized_user_vectors(medium_dir),
            skip_own=True,
        )
        >= 0.85
    )


def test_similar_users_with_random_duplicate_and_zero_vectors_in_small_blocks(
    spark, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(1800, 50))
    vectors[:600] = vectors[0]
    vectors[600:620] = 0
    data_dir = write_tables(tmp_path, user_factors=enumerate(vectors.tolist()))

    with settings(spark, {MATRIX_ROWS.setting: 100}):
        rows = recommendations.approx_similar_users(spark, data_dir).collect()

    assert (
        compute_top_k_precision(
            rows,
            load_normalized_user_vectors(data_dir),
            load_normalized_user_vectors(data_dir),
            skip_own=True,
        )
        >= 0.85
    )


def test_similar_users_are_exact_on_small_input(spark, awkward_dir):
    rows = recommendations.approx_similar_users(spark, awkward_dir).collect()
    assert (
        compute_top_k_precision(
            rows,
            load_normalized_user_vectors(awkward_dir),
            load_normalized_user_vectors(awkward_dir),
            skip_own=True,
        )
        == 1
    )


@pytest.mark.parametrize("error", [0.002, 0.15])
def test_mean_average_precision_is_within_tolerance_and_deterministic(
    spark, medium_dir, error
):
    exact = evaluation.mean_average_precision_full(spark, medium_dir).first()
    estimate = evaluation.approx_mean_average_precision(
        spark, medium_dir, error=error
    ).first()
    assert estimate.n_users == exact.n_users
    assert estimate.approx_mean_ap == pytest.approx(exact.mean_ap, abs=min(error, 0.01))
    assert (
        evaluation.approx_mean_average_precision(spark, medium_dir, error=error).first()
        == estimate
    )


def test_sampled_mean_average_precision_is_within_default_tolerance(spark, tmp_path):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(40_000, 4))
    movies = rng.normal(size=(200, 4))
    rating_rows = [
        (user, movie, 4.0, 0)
        for user in range(len(users))
        for movie in rng.integers(200, size=8)
    ]
    factors = {
        "user_factors": enumerate(users.tolist()),
        "movie_factors": enumerate(movies.tolist()),
    }
    data_dir = write_tables(tmp_path, ratings=rating_rows, **factors)

    exact = evaluation.mean_average_precision_full(spark, data_dir).first().mean_ap
    estimate = (
        evaluation.approx_mean_average_precision(spark, data_dir).first().approx_mean_ap
    )
    assert 1e-9 < abs(estimate - exact) <= 0.002


def test_sampled_itemsets_are_within_default_tolerances(spark, tmp_path):
    item_probs = {"a": 0.5, "b": 0.25, "c": 0.1, "d": 0.028}
    item_mask = np.random.default_rng(0).random((700_000, len(item_probs))) < list(
        item_probs.values()
    )
    baskets = [list(compress(item_probs, row)) for row in item_mask.tolist()]
    data_dir = write_tables(
        tmp_path, basket_lines=make_line_rows("shop", map(" ".join, baskets))
    )
    exact = {
        " ".join(items): n / len(baskets)
        for items, n in brute_force.itemset_counts(baskets).items()
    }

    estimates = {
        row.itemset: row.approx_support
        for row in itemsets.approx_frequent_itemsets(spark, data_dir).collect()
    }

    assert {
        itemset
        for itemset, support in exact.items()
        if " " in itemset and support >= 0.012
    } <= estimates.keys()
    assert all(
        exact[itemset] >= 0.008 and support != exact[itemset]
        for itemset, support in estimates.items()
    )
    assert estimates == pytest.approx(
        {itemset: exact[itemset] for itemset in estimates}, abs=0.002, rel=0.05
    )


def test_sampled_itemsets_are_within_custom_tolerances(spark, tmp_path):
    rng = random.Random(0)
    item_probs = {"a": 0.8, "b": 0.6, "c": 0.5, "d": 0.1}
    baskets = [
        [item for item, prob in item_probs.items() if rng.random() < prob]
        for _ in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path, basket_lines=make_line_rows("shop", map(" ".join, baskets))
    )
    counts = brute_force.itemset_counts(baskets)
    exact = {
        " ".join(items): n / len(baskets)
        for items, n in counts.items()
        if len(items) > 1
    }

    itemsets_df = itemsets.approx_frequent_itemsets(
        spark, data_dir, min_support=0.15, absolute_error=0.02, relative_error=0.1
    )

    estimates = {row.itemset: row.approx_support for row in itemsets_df.collect()}
    frequent = {
        itemset: support for itemset, support in exact.items() if support > 0.15
    }
    assert estimates != frequent
    assert estimates == pytest.approx(frequent, abs=0.02)


def test_low_cardinality_rater_counts_are_within_tolerance(spark, medium_dir):
    pairs = list(
        zip(
            *read(medium_dir, "ratings")
            .select(["movie_id", "user_id"])
            .to_pydict()
            .values()
        )
    )
    raters = Counter(movie for movie, _ in set(pairs))
    rows = ratings.approx_rater_counts(spark, medium_dir).collect()
    assert {row.movie_id: row.n_rows for row in rows} == Counter(
        movie for movie, _ in pairs
    )
    assert all(
        abs(row.approx_users - raters[row.movie_id])
        <= max(2, 0.05 * raters[row.movie_id])
        for row in rows
    )


def test_high_cardinality_rater_counts_ignore_duplicates_and_row_order(spark):
    ratings_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id % 5 AS movie_id", "id AS user_id"
    )
    duplicated_df = (
        ratings_df.union(ratings_df)
        .repartition(7)
        .sortWithinPartitions(F.hash("user_id"))
    )

    baseline, with_duplicates = (
        dict(estimate_distinct_raters(df).drop("n_rows").collect())
        for df in (ratings_df, duplicated_df)
    )

    assert baseline == with_duplicates
    assert baseline == pytest.approx(dict.fromkeys(range(5), 60_000), rel=0.05)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_feature_bins_are_within_rank_error(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    subscribers = read(data_dir, "subscribers")
    rows = churn.approx_churn_feature_bins(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == [
        (name, n) for name in sorted(USAGE_COLUMNS) for n in range(1, 32)
    ]
    for row in rows:
        values = subscribers[row.feature].to_numpy()
        values = values[np.isfinite(values)]
        target_rank = row.cut_no / 32 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert row.cut in values
        assert (values < row.cut).sum() <= target_rank + tolerance
        assert (values <= row.cut).sum() >= target_rank - tolerance


def test_empty_tables_give_empty_estimates(spark, empty_dir):
    assert evaluation.approx_mean_average_precision(spark, empty_dir).collect() == [
        (0, None)
    ]
    assert recommendations.approx_similar_users(spark, empty_dir).collect() == []
    assert recommendations.approx_recommend_all_users(spark, empty_dir).collect() == []
    assert itemsets.approx_frequent_itemsets(spark, empty_dir).collect() == []
    assert ratings.approx_rater_counts(spark, empty_dir).collect() == []
    assert churn.approx_churn_feature_bins(spark, empty_dir).collect() == []
