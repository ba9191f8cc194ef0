"""Tests for streaming jobs, including out-of-order input and recovery from a mid-batch failure."""

import os

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from habitlens.operators.online_factors import (
    update_lists_incrementally,
    build_ranked_lists,
)
from habitlens.operators.recommend import FactorModel
from habitlens.plans.churn_sql import FEATURE_VECTORS
from habitlens.plans.steps import load_factor_model
from habitlens.sources.commits import CommittedTable
from habitlens.streaming import baskets, pairs, ratings, refresh, scoring
from habitlens.streaming.runner import Pace
from tests import brute_force
from tests.exact_jobs import EXACT_JOBS
from tests.helpers import (
    add_parquet_file,
    assert_dataframes_equal,
    make_line_rows,
    read,
    run_sql,
    load_vectors,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def shuffle_and_split(table, n_parts):
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, n_parts)]


@pytest.mark.parametrize(
    ("job", "table", "stop_after"),
    [
        (ratings.stream_rating_files, "rating_lines", "delivered_ratings"),
        (ratings.stream_current_ratings, "ratings", "current_ratings"),
        (ratings.stream_rating_error_daily, "ratings", "daily_errors"),
        (scoring.stream_segment_totals, "user_factors", "segment_totals"),
        (baskets.stream_time_baskets, "activity_log", "events"),
        (pairs.stream_frequent_pairs, "basket_lines", "item_counts"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_result_is_independent_of_batching_input_order_and_restart(
    spark, job, table, stop_after, awkward_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for part in shuffle_and_split(read(awkward_dir, table), 3):
        add_parquet_file(data_dir, table, part)
    for static_table in {"user_factors", "movie_factors"} - {table}:
        add_parquet_file(data_dir, static_table, read(awkward_dir, static_table))
    original_commit = CommittedTable.commit

    def commit_then_fail(self, commit_no, df):
        original_commit(self, commit_no, df)
        if (tmp_path / "out" / stop_after / "commit=2" / "_SUCCESS").exists():
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patcher.setattr(CommittedTable, "commit", commit_then_fail)
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)

    resumed_df = job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    assert_dataframes_equal(resumed_df.toArrow(), run_sql(awkward_dir, EXACT_JOBS[job]))


def test_new_rating_files_are_ingested_regardless_of_file_age(spark, tmp_path):
    feed_dir = tmp_path / "rating_lines"
    output_dir = str(tmp_path / "out")
    feed_dir.mkdir()
    (feed_dir / "monday.tsv").write_text("1\t7\t4\t100\nbad\n")
    assert ratings.stream_rating_files(spark, str(tmp_path), output_dir).collect() == [
        (7, 1, 4.0, 100)
    ]

    (feed_dir / "tuesday.tsv").write_text("\n2\t7\t2\t50\n")
    old_mtime = (feed_dir / "monday.tsv").stat().st_mtime - 90 * 86_400
    os.utime(feed_dir / "tuesday.tsv", (old_mtime, old_mtime))
    assert ratings.stream_rating_files(spark, str(tmp_path), output_dir).collect() == [
        (7, 2, 3.0, 100)
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_lines").drop("commit")
    assert sorted(rejected_df.collect()) == [
        ("monday.tsv", 2, "bad"),
        ("tuesday.tsv", 1, ""),
    ]


def test_late_event_rebuilds_later_baskets_and_duplicate_event_is_ignored(
    spark, tmp_path
):
    def run_batch(*seconds):
        write_tables(
            tmp_path,
            activity_log=[
                (second, 1, second * 1_000_000, str(second)) for second in seconds
            ],
        )
        rows = baskets.stream_time_baskets(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        assert all(row.n_events == len(row.item_list) for row in rows)
        return sorted(sorted(map(int, row.item_list)) for row in rows)

    assert run_batch(0, 24_000, 28_000, 32_000) == [[0], [24_000, 28_000], [32_000]]
    assert run_batch(20_000) == [[0], [20_000, 24_000], [28_000, 32_000]]
    assert run_batch(32_000) == run_batch() == [[0], [20_000, 24_000], [28_000, 32_000]]


def test_newly_frequent_pairs_have_full_counts_and_infrequent_pairs_are_excluded(
    spark, tmp_path
):
    def run_batch(name, lines):
        write_tables(tmp_path, basket_lines=make_line_rows(name, lines))
        return sorted(
            pairs.stream_frequent_pairs(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        )

    assert run_batch("first", ["a b"] * 4 + ["x y"] + [""] * 35) == [("a", "b", 4, 40)]
    assert run_batch("second", ["y x"] * 9 + [""] * 51) == [("x", "y", 10, 100)]
    assert run_batch("third", ["x y"]) == [("x", "y", 11, 101)]
    assert run_batch("fourth", ["a b"] * 10) == [("a", "b", 14, 111)]


def test_resumed_churn_scoring_reuses_model_and_scores_each_example_once(
    spark, medium_dir, tmp_path
):
    data_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    *initial_parts, last_part = shuffle_and_split(read(medium_dir, "subscribers"), 10)
    for part in initial_parts:
        add_parquet_file(data_dir, "subscribers", part)
    initial_rows = set(
        scoring.stream_churn_scoring(
            spark, data_dir, str(output_dir), pace=Pace(5)
        ).collect()
    )
    model_files = sorted((output_dir / "churn_tree").rglob("*"))

    add_parquet_file(data_dir, "subscribers", last_part)
    rows = scoring.stream_churn_scoring(spark, data_dir, str(output_dir)).collect()

    assert sorted((output_dir / "churn_tree").rglob("*")) == model_files
    assert initial_rows < set(rows)
    examples = run_sql(medium_dir, FEATURE_VECTORS)
    assert sorted(row.subscriber_id for row in rows) == sorted(
        examples["subscriber_id"].to_pylist()
    )
    assert all(
        (row.fold == "train") == brute_force.is_in_train_split(row.subscriber_id)
        for row in rows
    )
    assert (
        brute_force.balanced_accuracy([row for row in rows if row.fold == "test"])
        >= 0.75
    )


def load_updated_vectors(spark, data_dir, output_dir, side):
    updates = (
        spark.read.parquet(f"{output_dir}/{side}_updates").orderBy("batch_no").collect()
    )
    return load_vectors(data_dir, side) | {
        row[0]: np.array(row.features) for row in updates
    }


def test_refresh_matches_brute_force_and_rewrites_only_affected_lists(spark, tmp_path):
    factors = (np.random.default_rng(0).normal(size=(160, 50)) / 3).tolist()
    data_dir = write_tables(
        tmp_path,
        user_factors=enumerate(factors[:60]),
        movie_factors=enumerate(factors[60:]),
    )
    output_dir = str(tmp_path / "out")
    cold_start_ratings = [
        (900, 3, 5.0, 0),
        (2, 800, 5.0, 0),
        (901, 801, 5.0, 0),
        (3, 3, None, 0),
    ]
    users, movies = load_vectors(data_dir, "user"), load_vectors(data_dir, "movie")

    for batch in (
        [(0, 0, 5.0, 0), *cold_start_ratings],
        [(1, 1, 4.0, 0)] * 3,
        [(0, 2, -3.0, 0)],
    ):
        write_tables(data_dir, ratings=batch)
        rmse_before = brute_force.rmse([batch[0][:3]], users, movies)
        rows = refresh.stream_refresh_recommendations(
            spark, data_dir, output_dir
        ).collect()

        users, movies = (
            load_updated_vectors(spark, data_dir, output_dir, side)
            for side in ("user", "movie")
        )
        assert brute_force.rmse([batch[0][:3]], users, movies) < rmse_before
        assert sorted(row[:3] for row in rows) == [
            (user, rank, movie)
            for user, user_vector in sorted(users.items())
            for rank, movie in enumerate(
                brute_force.rank_movies(user_vector, movies)[:10], start=1
            )
        ]

    assert {900, 901} <= users.keys() and {800, 801} <= movies.keys()
    assert (
        spark.read.parquet(f"{output_dir}/recommendations/commit=3").count()
        < len(users) / 2
    )


def test_incremental_update_avoids_full_reranking_for_most_lists(spark, medium_dir):
    old_model = load_factor_model(spark, medium_dir)
    is_updated = F.xxhash64("movie_id") % 15 == 0
    scaled_features = F.when(
        is_updated, F.transform("features", lambda x: 0.99 * x)
    ).otherwise(F.col("features"))
    new_model = FactorModel(
        old_model.users, old_model.movies.withColumn("features", scaled_features)
    )
    changed_factors = FactorModel(
        new_model.users.limit(0), new_model.movies.filter(is_updated)
    )

    updated_lists = update_lists_incrementally(
        new_model, changed_factors, build_ranked_lists(old_model, 15), 15
    ).collect()

    expected = dict(build_ranked_lists(new_model, 15).collect())
    assert all(
        row.entries == expected[row.user_id][: len(row.entries)]
        for row in updated_lists
    )
    assert sum(len(row.entries) >= 10 for row in updated_lists) > 0.95 * len(expected)
    assert any(row.has_changed for row in updated_lists)


def test_refresh_handles_edge_case_ratings_and_reduces_rmse(
    spark, awkward_dir, tmp_path
):
    rows = refresh.stream_refresh_recommendations(
        spark, awkward_dir, str(tmp_path)
    ).collect()

    old_vectors = [load_vectors(awkward_dir, side) for side in ("user", "movie")]
    new_vectors = [
        load_updated_vectors(spark, awkward_dir, tmp_path, side)
        for side in ("user", "movie")
    ]
    finite_ratings = brute_force.finite_ratings(read(awkward_dir, "ratings"))
    matched_ratings = [
        row
        for row in finite_ratings
        if row[0] in old_vectors[0] and row[1] in old_vectors[1]
    ]
    assert (
        brute_force.rmse(matched_ratings, *new_vectors)
        < brute_force.rmse(matched_ratings, *old_vectors) / 2
    )
    assert sorted(row[:2] for row in rows) == [
        (user, rank) for user in sorted(new_vectors[0]) for rank in range(1, 11)
    ]


@pytest.mark.parametrize(
    "job", [refresh.stream_refresh_recommendations, scoring.stream_churn_scoring]
)
def test_ml_streaming_jobs_handle_empty_tables(spark, job, empty_dir):
    assert job(spark, empty_dir).collect() == []
