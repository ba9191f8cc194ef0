"""Test factor models against NumPy reference implementations, Spark ML's ALS and held-out ratings."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from habitlens.plans import recommendations, training
from tests import awkward_tables, brute_force
from tests.helpers import read, load_vectors, write_tables


def check_warm_start(spark, data_dir, output_dir, iterations):
    actual = training.refit_factors_warm_start(
        spark, data_dir, output_dir, iterations=iterations
    ).collect()

    movies = load_vectors(data_dir, "movie")
    valid_ratings = [
        row
        for row in brute_force.finite_ratings(read(data_dir, "ratings"))
        if row[1] in movies
    ]
    expected = []
    for iteration in range(1, iterations + 1):
        users = brute_force.solve_ridge(valid_ratings, movies, 0.01)
        movies = brute_force.solve_ridge(
            [(movie, user, rating) for user, movie, rating in valid_ratings],
            users,
            0.01,
        )
        rmse = brute_force.rmse(valid_ratings, users, movies)
        penalty = 0.01 * sum(
            users[user] @ users[user] + movies[movie] @ movies[movie]
            for user, movie, _ in valid_ratings
        )
        expected.append((iteration, rmse, rmse**2 * len(valid_ratings) + penalty))

    np.testing.assert_allclose(sorted(actual), expected, rtol=1e-9)
    for side, expected_factors in (("user", users), ("movie", movies)):
        saved_factors = load_vectors(output_dir, side)
        assert saved_factors.keys() == expected_factors.keys()
        np.testing.assert_allclose(
            [saved_factors[key] for key in expected_factors],
            list(expected_factors.values()),
            atol=1e-8,
        )


@pytest.fixture(scope="module")
def independent_start_dir(tmp_path_factory):
    """Write the edge-case ratings with independently sampled initial movie vectors.

    ALS is unstable when initialised with many identical vectors: after a few iterations even the brute-force
    result depends on row order, so there would be no exact reference to compare against.
    """
    initial_factors = zip(
        awkward_tables.MOVIE_IDS,
        np.random.default_rng(0).normal(size=(99, 50)).tolist(),
    )
    ratings = awkward_tables.build_tables()["ratings"]
    return write_tables(
        tmp_path_factory.mktemp("independent"),
        ratings=ratings,
        movie_factors=initial_factors,
    )


@pytest.mark.parametrize("tables", ["independent_start_dir", "small_dir"])
def test_warm_start_matches_exact_least_squares(spark, tables, request, tmp_path):
    check_warm_start(
        spark, request.getfixturevalue(tables), str(tmp_path), iterations=10
    )


def test_warm_start_handles_duplicate_and_zero_vectors(spark, awkward_dir, tmp_path):
    check_warm_start(spark, awkward_dir, str(tmp_path), iterations=2)


@pytest.mark.usefixtures("nothing_fits")
def test_warm_start_matches_reference_when_movies_cannot_be_broadcast(
    spark, independent_start_dir, tmp_path
):
    check_warm_start(spark, independent_start_dir, str(tmp_path), iterations=3)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_fold_in_matches_exact_ridge_solution(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    existing_users = load_vectors(data_dir, "user")
    movies = load_vectors(data_dir, "movie")
    ratings = brute_force.finite_ratings(read(data_dir, "ratings"))
    new_user_ratings = [
        row for row in ratings if row[0] not in existing_users and row[1] in movies
    ]
    expected = brute_force.solve_ridge(new_user_ratings, movies, 0.01)

    rows = training.fold_in_new_users(spark, data_dir).collect()

    assert (
        {row.user_id: row.n_ratings for row in rows}
        == Counter(user for user, _, _ in new_user_ratings)
        != {}
    )
    for row in rows:
        np.testing.assert_allclose(
            row.features, expected[row.user_id], rtol=0, atol=1e-10
        )


def test_training_preserves_64_bit_ids_and_fits_ratings(spark, medium_dir):
    ratings = brute_force.finite_ratings(read(medium_dir, "ratings"))
    rows = training.train_rating_factors(spark, medium_dir).collect()

    for col_idx, side in enumerate(("user", "movie")):
        assert {row.id: row.n_ratings for row in rows if row.side == side} == Counter(
            r[col_idx] for r in ratings
        )
    assert max(row.id for row in rows) > 2**32
    assert {len(row.features) for row in rows} == {50}
    users, movies = (
        {row.id: np.array(row.features) for row in rows if row.side == s}
        for s in ("user", "movie")
    )
    assert brute_force.relative_rmse(ratings, users, movies) < 0.6


def test_holdout_predictions_outperform_mean_baseline(spark, medium_dir):
    ratings = brute_force.finite_ratings(read(medium_dir, "ratings"))
    train = [row for row in ratings if brute_force.is_in_train_split(*row[:2])]
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    holdout = [
        row
        for row in ratings
        if not brute_force.is_in_train_split(*row[:2])
        and row[0] in users
        and row[1] in movies
    ]

    rows = training.holdout_rating_predictions(spark, medium_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(holdout)
    labels, predictions = np.array([row[2:] for row in rows]).T
    assert np.sqrt(np.mean((labels - predictions) ** 2)) < 0.95 * labels.std()


def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path):
    pairs = [(user, movie) for user in range(12) for movie in range(9)]

    def train_and_predict(holdout_rating):
        rows = [
            (
                *pair,
                (
                    float(sum(pair) % 5)
                    if brute_force.is_in_train_split(*pair)
                    else holdout_rating
                ),
                0,
            )
            for pair in pairs
        ]
        data_dir = write_tables(tmp_path / str(holdout_rating), ratings=rows)
        predictions_df = training.holdout_rating_predictions(
            spark, data_dir, rank=4, iterations=2
        )
        return sorted(predictions_df.drop("rating").collect())

    assert train_and_predict(1.0) == train_and_predict(5.0) != []


def test_saved_factors_reproduce_recommendations(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    training.recommend_from_rating_files(
        spark, small_dir, output_dir, rank=3, iterations=1, k=30
    )
    rows = training.recommend_from_rating_files(spark, small_dir, output_dir).collect()

    ratings = brute_force.finite_ratings(read(output_dir, "delivered_ratings"))
    users = load_vectors(output_dir, "user")
    movies = load_vectors(output_dir, "movie")
    titles = {
        movie["movie_id"]: movie["title"]
        for movie in read(small_dir, "movies").to_pylist()
    }
    expected = [
        (
            user,
            rank,
            movie,
            titles.get(movie),
            brute_force.dot(user_vector, movies[movie]),
        )
        for user, user_vector in sorted(users.items())
        for rank, movie in enumerate(
            brute_force.rank_movies(user_vector, movies)[:10], start=1
        )
    ]
    assert sorted(rows) == expected
    assert users.keys() == {user for user, _, _ in ratings}
    assert brute_force.relative_rmse(ratings, users, movies) < 0.6
    recommended_pairs = {(row.user_id, row.movie_id) for row in rows}
    assert np.mean(
        [row[2] for row in ratings if row[:2] in recommended_pairs]
    ) > np.mean([row[2] for row in ratings])
    assert read(output_dir, "recommendations").num_rows == len(rows)
    assert (
        len(ratings) + read(output_dir, "rejected_lines").num_rows
        == read(small_dir, "rating_lines").num_rows
    )

    recomputed_rows = recommendations.recommend_all_users(spark, output_dir).collect()
    assert sorted(recomputed_rows) == [
        (user, rank, movie, score) for user, rank, movie, _, score in expected
    ]


def test_similar_movies_match_cosine_similarity_of_returned_vectors(spark, small_dir):
    rows = training.similar_movies_from_rating_files(spark, small_dir).collect()

    index_by_id = {row.movie_id: idx for idx, row in enumerate(rows)}
    unit_vectors = np.array(
        [row.features / np.linalg.norm(row.features) for row in rows]
    )
    for idx, row in enumerate(rows):
        cosines = unit_vectors @ unit_vectors[idx]
        assert row.movie_id not in row.similar_ids
        np.testing.assert_allclose(
            row.cosines,
            [cosines[index_by_id[similar_id]] for similar_id in row.similar_ids],
            atol=1e-12,
        )
        np.testing.assert_allclose(
            row.cosines, np.sort(np.delete(cosines, idx))[::-1][:10], atol=2e-9
        )
        assert row.similar_titles == [
            rows[index_by_id[similar_id]].title for similar_id in row.similar_ids
        ]


def test_movie_with_only_zero_ratings_has_no_neighbours_and_is_not_a_neighbour(
    spark, tmp_path
):
    lines = [
        ("f", n, line)
        for n, line in enumerate(
            ["1\t10\t4", "1\t11\t5", "2\t11\t2", "3\t12\t0"], start=1
        )
    ]
    data_dir = write_tables(tmp_path, rating_lines=lines, movies=[(10, "Ten", [])])

    rows = training.similar_movies_from_rating_files(
        spark, data_dir, iterations=2
    ).collect()

    neighbours_by_movie = {
        row.movie_id: (row.similar_ids, row.similar_titles) for row in rows
    }
    assert neighbours_by_movie == {
        10: ([11], [None]),
        11: ([10], ["Ten"]),
        12: ([], []),
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_saved_factors_reproduce_evaluation_metrics(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    (metrics,) = training.evaluate_recommender_from_rating_files(
        spark, data_dir, str(tmp_path)
    ).collect()

    ratings = brute_force.finite_ratings(read(tmp_path, "delivered_ratings"))
    users = load_vectors(tmp_path, "user")
    movies = load_vectors(tmp_path, "movie")
    relevant = defaultdict(set)
    for user, movie, _ in ratings:
        relevant[user].add(movie)
    rankings = {
        user: brute_force.rank_movies(user_vector, movies)
        for user, user_vector in users.items()
    }
    rmse = brute_force.rmse(ratings, users, movies)
    map_scores = [
        np.mean(
            [
                brute_force.average_precision(rankings[user], relevant[user], k)
                for user in users
            ]
        )
        for k in (10, 2000, None)
    ]
    assert metrics == pytest.approx(
        (len(ratings), len(users), len(movies), rmse**2, rmse, *map_scores), rel=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_rating_factors,
        training.holdout_rating_predictions,
        training.refit_factors_warm_start,
        training.fold_in_new_users,
        training.recommend_from_rating_files,
        training.similar_movies_from_rating_files,
    ],
)
def test_empty_ratings_return_no_rows(spark, job, empty_dir):
    assert job(spark, empty_dir).collect() == []


def test_empty_ratings_return_null_metrics(spark, empty_dir):
    assert training.evaluate_recommender_from_rating_files(
        spark, empty_dir
    ).collect() == [(0, 0, 0, *[None] * 5)]
