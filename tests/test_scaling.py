"""Scalability tests for cluster execution: query plans, data skew handling and shared storage."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from habitlens.limits import BROADCAST_ROWS, MAX_TASK_ROWS
from habitlens.operators.arrays import rebatch_by_key
from habitlens.operators.catalog import attach_titles
from habitlens.operators.late_events import find_affected_baskets
from habitlens.operators.relational import with_running_totals, top_k_rows
from habitlens.operators.skew import join_dimension, salted_join
from habitlens.operators.time_baskets import assign_baskets
from habitlens.plans import evaluation, ratings, recommendations
from habitlens.runtime import cached, get_shared_dir
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table
from tests.helpers import get_query_plan, settings

N_ROWS = 48_000


@pytest.fixture
def plain_shuffles(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MAX_TASK_ROWS.setting: N_ROWS // 8,
    }
    with settings(spark, conf):
        yield


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == N_ROWS
    return max(sizes) / N_ROWS


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, key_type):
    key = (
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id"))
        .cast(key_type)
        .alias("key")
    )
    joined_df = salted_join(
        spark.range(N_ROWS, numPartitions=64).select(key),
        spark.range(N_ROWS).toDF("key"),
        "key",
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.usefixtures("plain_shuffles")
def test_attach_titles_handles_skew_and_keeps_unmatched_movies(spark):
    df = spark.range(N_ROWS).withColumn(
        "movie_id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    movies = spark.range(N_ROWS // 2).selectExpr(
        "id AS movie_id", "string(id) AS title"
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = attach_titles(df, movies).filter(
            f"title <=> if(movie_id < {N_ROWS // 2}, string(movie_id), NULL)"
        )
        assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.usefixtures("plain_shuffles")
def test_join_dimension_spreads_skewed_basket_file_across_partitions(spark):
    file_name = (
        F.when(F.col("id") % 2 == 0, -1)
        .otherwise(F.col("id") % 1000)
        .cast("string")
        .alias("file_name")
    )
    suffixes = spark.range(N_ROWS).select(
        file_name, F.array(F.lit("a")).alias("prefix"), F.array("id").alias("rest")
    )
    with settings(
        spark,
        {BROADCAST_ROWS.setting: 0, "spark.sql.adaptive.skewJoin.enabled": "false"},
    ):
        joined_df = join_dimension(
            suffixes, suffixes.drop("rest").distinct(), 1000, "file_name", "prefix"
        )
        assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    "job", [evaluation.rating_error_metrics, evaluation.rating_error_by_genre]
)
def test_rating_error_jobs_scan_ratings_once(spark, job, small_dir):
    spark.sparkContext.setJobGroup(job.__name__, "planning only")
    plan = get_query_plan(job(spark, small_dir))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
    assert (
        plan.count("ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>")
        == 1
    )
    assert "ReadSchema: struct<>" not in plan


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("gap", [0, 0.01, 100])
def test_assign_baskets_spreads_single_log_across_partitions(spark, gap):
    ts = F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id") * gap
    )
    assigned_df = assign_baskets(spark.range(N_ROWS).withColumn("ts", ts), seconds=200)
    assert max_partition_fraction(assigned_df) < 0.25
    assert assigned_df.filter(
        F.col("basket_no") != F.floor(F.col("id") * gap / 200) + 1
    ).isEmpty()


@pytest.mark.usefixtures("plain_shuffles")
def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(N_ROWS).withColumn("group", F.col("id") >= 10)
    totals_df = with_running_totals(df, ["group"], ["id"], place=F.lit(1))
    assert totals_df.filter("place != id + if(group, -9, 1)").isEmpty()
    assert max_partition_fraction(totals_df) < 0.6


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = [None, None, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 5, 5]
    batches = rebatch_by_key(pa.table({"key": keys}).to_batches(1), ["key"], n_rows=3)
    assert [batch["key"].to_pylist() for batch in batches] == [
        [None, None],
        [1, *[2] * 7, 3],
        [4, 5, 5],
    ]


def test_top_k_rows_supports_offset(spark):
    top_df = top_k_rows(
        spark.range(100, numPartitions=7), [F.desc("id")], k=2, offset=1
    )
    assert top_df.collect() == [(98, 2), (97, 3)]


@pytest.mark.parametrize(
    "job",
    [
        ratings.user_history_lookup,
        ratings.top_rated_per_user,
        recommendations.recommend_for_one_user,
    ],
)
def test_user_filter_is_pushed_down_to_scan(spark, job, small_dir):
    assert "EqualTo(user_id,42)" in get_query_plan(job(spark, small_dir, user_id=42))


@pytest.mark.parametrize(
    "job", [ratings.top_rated_per_user, recommendations.top_users_per_movie]
)
def test_window_group_limit_is_applied_before_shuffle(spark, job, small_dir):
    assert "row_number(), 10, Partial" in get_query_plan(job(spark, small_dir))


def test_very_late_event_widens_scan_only_for_its_account(spark, small_dir):
    events = read_table(spark, small_dir, "activity_log")
    day = (
        F.when(F.col("id") == 7, "2024-01-02")
        .otherwise("2024-12-02")
        .cast("timestamp_ntz")
    )
    batch_df = spark.range(7, 9).select(
        F.col("id").alias("account_id"), day.alias("ts")
    )
    _, affected_df = find_affected_baskets(
        events.withColumnRenamed("ts", "started_at"), events, batch_df, seconds=86_400
    )
    pushed_filter = "Or(And(GreaterThan(ts,2024-01-01T00:00),EqualTo(account_id,7)),And(GreaterThan(ts,2024-12-01T00:00)"
    assert pushed_filter in get_query_plan(affected_df)


def test_ranking_metrics_prune_ratings_to_id_columns(spark, small_dir):
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in get_query_plan(
        evaluation.map_at_k(spark, small_dir)
    )


def test_outputs_default_to_unique_path_under_shared_dir(spark):
    assert Outputs(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Outputs(spark).folder != Outputs(spark).folder


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_cached_unpersists_only_what_it_persisted(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
