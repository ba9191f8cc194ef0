"""Test that genre profiles match the reference SQL and are computed in partitions of bounded size."""

import pytest
from pyspark.sql import functions as F

from habitlens.limits import AGGREGATE_ROWS, MIN_TASK_ROWS
from habitlens.plans.ratings import genre_rating_profile
from habitlens.plans.ratings_sql import GENRE_PROFILES
from tests.helpers import assert_dataframes_equal, run_sql, settings, write_tables


@pytest.mark.parametrize("n_users, n_hot_rows", [(500, 0), (2000, 8000)])
def test_partition_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, n_users, n_hot_rows
):
    uniform_rows = [
        (user, movie, (user + movie) % 5 + 1, 0)
        for user in range(n_users)
        for movie in range(4)
    ]
    hot_key_rows = [(-1, n % 5, n % 7 or None, 0) for n in range(n_hot_rows)]
    data_dir = write_tables(
        tmp_path,
        ratings=uniform_rows + hot_key_rows,
        movies=[(0, "A", [1, 0]), (1, "B", [1, 1]), (2, "C", [0, 1]), (3, "D", [0, 0])],
        genre_lines=[(1, "Drama|0"), (2, "Comedy|1")],
    )

    with settings(spark, {AGGREGATE_ROWS.setting: 200, MIN_TASK_ROWS.setting: 100}):
        profiles = (
            genre_rating_profile(spark, data_dir)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )

    assert_dataframes_equal(
        profiles.drop_columns("task"), run_sql(data_dir, GENRE_PROFILES)
    )
    assert profiles.to_pandas().groupby("task")["user_id"].nunique().max() < 100
