"""Tests for k-means segmentation, checked against saved centres and synthetic clusters."""

import numpy as np
import pytest

from habitlens.operators.kmeans import (
    select_lowest_cost,
    fit_kmeans,
    measure,
    refine_centres,
)
from habitlens.plans import segments
from habitlens.runtime import create_small_df
from tests import brute_force
from tests.helpers import read, load_vectors


def create_points_df(spark, points):
    return create_small_df(
        spark,
        enumerate(np.array(points, float).tolist()),
        "id long, features array<double>",
    )


def read_cluster_centres(model_dir, side=None):
    rows = [
        row for row in read(model_dir, "centres").to_pylist() if row.get("side") == side
    ]
    return [row["centre"] for row in sorted(rows, key=lambda row: row["cluster_id"])]


@pytest.mark.parametrize(
    ("job", "side"),
    [
        (segments.cluster_user_vectors, "user"),
        (segments.cluster_movie_vectors, "movie"),
    ],
)
def test_lowest_cost_fit_is_saved_and_its_centres_reproduce_assignments(
    spark, job, side, medium_dir, tmp_path
):
    rows = job(spark, medium_dir, str(tmp_path)).collect()

    vectors = load_vectors(medium_dir, side)
    points = np.array([vectors[row[0]] for row in rows])
    clusters, distances = brute_force.find_nearest_centres(
        points, read_cluster_centres(tmp_path)
    )
    assert sorted(row[0] for row in rows) == sorted(vectors)
    assert [row.cluster_id for row in rows] == clusters.tolist()
    np.testing.assert_allclose([row.sq_dist for row in rows], distances)
    assert set(clusters) == set(range(5))
    assert distances.sum() <= 1.05 * sum(
        brute_force.scatter(points[clusters == c]) for c in range(5)
    )
    assert distances.sum() <= 0.65 * brute_force.scatter(points)
    costs = read(tmp_path, "start_costs")["cost"].to_pylist()
    assert len(costs) == 3
    assert min(costs) == pytest.approx(distances.sum())


def test_saved_centres_can_be_applied_by_another_job(spark, small_dir, tmp_path):
    fitted_df = segments.cluster_user_vectors(spark, small_dir, str(tmp_path), k=3)
    assigned_df = segments.assign_users_to_centres(
        spark, small_dir, centres_dir=str(tmp_path)
    )
    assert sorted(assigned_df.collect()) == sorted(fitted_df.collect())


def test_saved_centres_reproduce_user_and_movie_costs_and_assignments(
    spark, small_dir, tmp_path
):
    model_dir = str(tmp_path)
    fitted_df = segments.segment_from_rating_files(
        spark, small_dir, model_dir, rank=4, factor_iterations=2
    )

    costs_df = (
        segments.cluster_cost_by_split(spark, model_dir, centres_dir=model_dir)
        .groupBy("side")
        .sum("cost")
    )
    assert dict(costs_df.collect()) == pytest.approx(
        dict(zip(*read(model_dir, "costs").to_pydict().values()))
    )
    assigned_df = segments.place_in_saved_segments(
        spark, small_dir, model_dir=model_dir
    )
    assert sorted(assigned_df.drop("is_new").collect()) == sorted(
        fitted_df.drop("n_ratings", "features").collect()
    )


@pytest.mark.parametrize(
    ("tables", "has_newcomers"), [("awkward_dir", False), ("small_dir", True)]
)
def test_new_users_and_movies_are_folded_in_and_assigned_to_segments(
    spark, tables, has_newcomers, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    rows = segments.place_in_saved_segments(spark, data_dir, str(tmp_path)).collect()

    by_user = brute_force.finite_ratings(read(tmp_path, "delivered_ratings"))
    by_movie = [(movie, user, rating) for user, movie, rating in by_user]
    for side, other_side, ratings in (
        ("user", "movie", by_user),
        ("movie", "user", by_movie),
    ):
        vectors, fixed_vectors = load_vectors(data_dir, side), load_vectors(
            data_dir, other_side
        )
        fold_in_ratings = [
            row for row in ratings if row[0] not in vectors and row[1] in fixed_vectors
        ]
        points = dict(
            sorted(
                (
                    vectors
                    | brute_force.solve_ridge(fold_in_ratings, fixed_vectors, 0.1)
                ).items()
            )
        )
        clusters, distances = brute_force.find_nearest_centres(
            list(points.values()), read_cluster_centres(tmp_path, side)
        )
        side_rows = sorted(row for row in rows if row.side == side)
        assert [row[1:4] for row in side_rows] == [
            (key, key not in vectors, c) for key, c in zip(points, clusters)
        ]
        np.testing.assert_allclose(
            [row.sq_dist for row in side_rows], distances, atol=1e-9
        )
    assert any(row.is_new for row in rows) == has_newcomers


def check_sweep(rows, vectors_dir):
    assert sorted((row["side"], row["k"]) for row in rows) == [
        (side, k) for side in ("movie", "user") for k in segments.SEGMENT_COUNTS
    ]
    for side in ("user", "movie"):
        vectors = load_vectors(vectors_dir, side)
        train = [
            vector
            for key, vector in vectors.items()
            if brute_force.is_in_train_split(key)
        ]
        test = [
            vector
            for key, vector in vectors.items()
            if not brute_force.is_in_train_split(key)
        ]
        by_k = {row["k"]: row for row in rows if row["side"] == side}
        for k, row in by_k.items():
            assert (row["n_train"], row["n_test"]) == (len(train), len(test))
            assert len(row["centres"]) == min(k, len(np.unique(train, axis=0)))
            assert row["train_cost"] == pytest.approx(
                brute_force.find_nearest_centres(train, row["centres"])[1].sum()
            )
            assert row["test_cost"] == pytest.approx(
                brute_force.find_nearest_centres(test, row["centres"])[1].sum()
            )
        assert by_k[2]["train_cost"] > by_k[5]["train_cost"] > by_k[20]["train_cost"]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_sweep_costs_are_consistent_with_centres(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    check_sweep(segments.cluster_count_sweep(spark, data_dir).collect(), data_dir)


def test_sweep_from_files_matches_written_output(spark, small_dir, tmp_path):
    returned_rows = segments.segment_count_sweep_from_rating_files(
        spark, small_dir, str(tmp_path)
    ).collect()
    sweep_table = read(tmp_path, "sweep")
    check_sweep(sweep_table.to_pylist(), tmp_path)
    assert sorted(returned_rows) == sorted(
        zip(*sweep_table.drop_columns("centres").to_pydict().values())
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_segments_from_files_fit_ratings_and_reduce_user_and_movie_costs(
    spark, tables, request, tmp_path
):
    rows = segments.segment_from_rating_files(
        spark, request.getfixturevalue(tables), str(tmp_path)
    ).collect()

    costs = dict(zip(*read(tmp_path, "costs").to_pydict().values()))
    factors = {}
    for side in ("user", "movie"):
        side_rows = [row for row in rows if row.side == side]
        factors[side] = {row.id: np.array(row.features) for row in side_rows}
        clusters, distances = brute_force.find_nearest_centres(
            [row.features for row in side_rows], read_cluster_centres(tmp_path, side)
        )
        assert [row.cluster_id for row in side_rows] == clusters.tolist()
        np.testing.assert_allclose([row.sq_dist for row in side_rows], distances)
        assert costs[side] == pytest.approx(distances.sum())
        assert distances.sum() <= 0.8 * brute_force.scatter(
            [row.features for row in side_rows]
        )
    ratings = brute_force.finite_ratings(read(tmp_path, "delivered_ratings"))
    assert brute_force.relative_rmse(ratings, factors["user"], factors["movie"]) < 0.7
    assert sum(row.n_ratings for row in rows) == 2 * len(ratings)


def test_report_from_files_lists_catalog_movies_nearest_each_centre(
    spark, small_dir, tmp_path
):
    rows = segments.movie_segment_report_from_rating_files(
        spark, small_dir, str(tmp_path)
    ).collect()

    titles = {
        movie["movie_id"]: movie["title"]
        for movie in read(small_dir, "movies").to_pylist()
    }
    movies = {
        key: vector
        for key, vector in load_vectors(tmp_path, "movie").items()
        if key in titles
    }
    members = sorted(
        zip(
            *brute_force.find_nearest_centres(
                list(movies.values()), read_cluster_centres(tmp_path)
            ),
            movies,
        )
    )
    expected = [
        (cluster, rank, movie, titles[movie])
        for cluster in range(5)
        for rank, movie in enumerate(
            [movie for label, _, movie in members if label == cluster][:20], start=1
        )
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_kmeans_recovers_synthetic_clusters(spark):
    true_centres = np.array([[0, 0], [20, 0], [0, 20]])
    points = np.repeat(true_centres, 500, axis=0) + np.random.default_rng(0).normal(
        size=(1500, 2)
    )

    fits = fit_kmeans(create_points_df(spark, points), ks=[2, 3])

    best_fit = select_lowest_cost(fits[3])
    assert best_fit.sizes.tolist() == [500] * 3
    assert (
        brute_force.find_nearest_centres(true_centres, best_fit.centres)[1].max() < 0.1
    )
    assert best_fit.cost < select_lowest_cost(fits[2]).cost / 10


@pytest.mark.parametrize("seed", range(5))
def test_kmeans_recovers_imbalanced_clusters(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = [19_900, 19_900, 70, 70, 60]
    true_centres = np.array([[0, 0], [40, 0], [0, 40], [40, 40], [80, 40]])
    clusters = [
        centre + rng.normal(size=(size, 2)) for centre, size in zip(true_centres, sizes)
    ]

    fits = fit_kmeans(create_points_df(spark, np.vstack(clusters)), ks=[5], seed=seed)[
        5
    ]

    assert max(fit.cost for fit in fits) <= 1.05 * sum(
        map(brute_force.scatter, clusters)
    )
    assert sorted(select_lowest_cost(fits).sizes, reverse=True) == sizes


def test_initialisation_is_independent_of_partitioning(spark):
    df = create_points_df(spark, np.random.default_rng(0).normal(size=(3000, 4)))
    fits, repartitioned_fits = (
        fit_kmeans(df.repartition(n), ks=[6], iterations=1)[6] for n in (1, 5)
    )
    np.testing.assert_allclose(
        [fit.centres for fit in fits], [fit.centres for fit in repartitioned_fits]
    )
    assert len({fit.cost for fit in fits}) == 3


def test_empty_cluster_is_reseeded_and_fit_continues(spark):
    df = create_points_df(spark, [[0, 0], [1, 0], [10, 0], [11, 0]])
    (fit,) = refine_centres(
        df, [np.array([[0.0, 0.0], [99.0, 99.0]])], iterations=5, allow_empty=False
    )
    assert sorted(fit.centres.tolist()) == [[0.5, 0.0], [10.5, 0.0]]


def test_rare_vectors_get_centres_when_most_rows_are_duplicates(spark):
    points = [[1.0, 1.0]] * 20_000 + [[2.0, 0.0], [3.0, 0.0], [4.0, 0.0], [5.0, 0.0]]
    best_fit = select_lowest_cost(
        fit_kmeans(create_points_df(spark, points), ks=[5])[5]
    )
    assert sorted(best_fit.sizes) == [1, 1, 1, 1, 20_000]
    assert best_fit.cost == 0


def test_empty_cluster_centre_is_unchanged_by_default(spark):
    (fit,) = refine_centres(
        create_points_df(spark, [[0, 0], [3, 4]]),
        [np.array([[0.0, 0.0], [99.0, 99.0]])],
        iterations=3,
    )
    assert fit.centres.tolist() == [[1.5, 2.0], [99.0, 99.0]]
    assert (fit.sizes.tolist(), fit.costs.tolist()) == ([2, 0], [12.5, 0.0])


def test_partial_aggregates_are_merged_across_many_partitions(spark):
    points = [[float(n), 1.0] for n in range(300)]
    (totals,) = measure(
        create_points_df(spark, points).repartition(70), [np.zeros((1, 2))]
    )
    assert (totals.sizes.tolist(), totals.means.tolist()) == ([300], [[149.5, 1.0]])


def test_empty_input_returns_no_segments_and_null_costs(spark, empty_dir):
    assert segments.cluster_user_vectors(spark, empty_dir).collect() == []
    assert segments.place_in_saved_segments(spark, empty_dir).collect() == []
    assert segments.segment_from_rating_files(spark, empty_dir).collect() == []
    assert (
        segments.movie_segment_report_from_rating_files(spark, empty_dir).collect()
        == []
    )
    sweep_rows = segments.segment_count_sweep_from_rating_files(
        spark, empty_dir
    ).collect()
    assert [row[2:] for row in sweep_rows] == [(0, 0, None, None)] * 12
