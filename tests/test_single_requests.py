"""Tests for single-user and single-movie requests, and for users with no movies to rank."""

import pytest

from habitlens.plans import evaluation, ratings, recommendations
from tests.exact_jobs import EXACT_JOBS
from tests.helpers import assert_dataframes_equal, run_sql, write_tables


@pytest.mark.parametrize(
    "job",
    [
        ratings.top_rated_per_user,
        recommendations.history_vs_recommendations,
        evaluation.average_precision_per_user,
    ],
)
def test_single_user_result_matches_reference_sql(spark, job, awkward_dir):
    expected = run_sql(
        awkward_dir, f"SELECT * FROM ({EXACT_JOBS[job]}) WHERE user_id = 789"
    )
    assert expected.num_rows
    assert_dataframes_equal(job(spark, awkward_dir, user_id=789).toArrow(), expected)


def test_query_movie_is_excluded_by_id_when_vectors_are_duplicated(spark, awkward_dir):
    all_movies_sql = EXACT_JOBS[recommendations.similar_movies_all]
    columns = "rank, similar_id AS movie_id, similar_title AS title, cosine"
    expected = run_sql(
        awkward_dir,
        f"SELECT {columns} FROM ({all_movies_sql}) lists WHERE lists.movie_id = 605",
    )
    similar_df = recommendations.similar_to_one_movie(
        spark, awkward_dir, movie_id=605, include_itself=False
    )
    assert_dataframes_equal(similar_df.toArrow(), expected)


def test_unknown_ids_and_zero_vectors_return_no_rows(spark, awkward_dir):
    assert (
        recommendations.recommend_for_one_user(
            spark, awkward_dir, user_id=404
        ).collect()
        == []
    )
    assert (
        recommendations.predict_one_rating(spark, awkward_dir, user_id=404).collect()
        == []
    )
    assert (
        recommendations.similar_to_one_movie(spark, awkward_dir, movie_id=404).collect()
        == []
    )
    assert (
        recommendations.similar_to_one_movie(spark, awkward_dir, movie_id=7).collect()
        == []
    )


def test_ranking_is_empty_without_movie_factors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_factors=[(1, [1.0])], movie_factors=[], ratings=[(1, 5, 3.0, 0)]
    )
    assert recommendations.rank_catalog_per_user(spark, data_dir).collect() == [
        (1, [], None, None)
    ]
    assert recommendations.recommend_unseen_movies(spark, data_dir).collect() == []
    assert recommendations.top_users_per_movie(spark, data_dir).collect() == []
    assert evaluation.average_precision_per_user(spark, data_dir).collect() == [
        (1, 1, 0, 0.0)
    ]
    assert evaluation.mean_average_precision_full(spark, data_dir).collect() == [
        (1, 0.0)
    ]
