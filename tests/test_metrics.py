"""Test metrics and their column functions against hand-computed examples and Spark ML evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    RankingEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F

from habitlens.functions.labels import binary_flag, binarize_score
from habitlens.functions.text import format_percent
from habitlens.functions.timestamps import parse_meridiem_timestamp
from habitlens.functions.vectors import cosine, dot, norm, squared_distance
from habitlens.operators import metrics
from habitlens.plans import evaluation, recommendations
from habitlens.runtime import create_small_df


def compute_list_hits(spark, ranked, relevant):
    ranked_rows = [
        (user, rank, movie)
        for user, movies in ranked.items()
        for rank, movie in enumerate(movies, start=1)
    ]
    relevant_rows = [
        (user, movie) for user, movies in relevant.items() for movie in movies
    ]
    return metrics.compute_ranking_hits(
        create_small_df(spark, [(user,) for user in ranked], "user_id long"),
        create_small_df(spark, ranked_rows, "user_id long, rank int, movie_id long"),
        create_small_df(spark, relevant_rows, "user_id long, movie_id long"),
    )


def test_average_precision_is_normalized_by_max_possible_hits(spark):
    hits = compute_list_hits(spark, {1: [1, 9, 2]}, {1: [1, 2, 3, 4, 4]})
    actual = hits.select(
        metrics.average_precision(3), metrics.average_precision()
    ).first()
    assert actual == pytest.approx((5 / 9, 5 / 12))


def test_ranking_metrics_for_user_with_no_relevant_items(spark):
    hits = compute_list_hits(spark, {1: [5], 2: [5]}, {1: [5], 3: [5]})
    assert hits.filter("user_id = 2").select(metrics.average_precision(10)).first() == (
        1.0,
    )
    assert metrics.mean_average_precision_at(hits, [10]).collect() == [(10, 2, 1, 0.5)]
    assert metrics.mean_average_precision(hits).collect() == [(1, 1.0)]


def test_ranking_metrics_match_spark_ml(spark):
    rng = random.Random(0)
    ranked = {user: rng.sample(range(30), 30) for user in range(25)}
    relevant = {user: rng.sample(range(35), rng.randint(1, 12)) for user in ranked}
    hits = compute_list_hits(spark, ranked, relevant)
    rows = zip(ranked.values(), relevant.values())
    predictions_df = create_small_df(
        spark, rows, "prediction array<double>, label array<double>"
    )

    expected_map_at_5 = RankingEvaluator(
        metricName="meanAveragePrecisionAtK", k=5
    ).evaluate(predictions_df)
    assert metrics.mean_average_precision_at(
        hits, [5]
    ).first().mean_ap == pytest.approx(expected_map_at_5)
    assert metrics.mean_average_precision(hits).first().mean_ap == pytest.approx(
        RankingEvaluator().evaluate(predictions_df)
    )


def test_rating_rmse_matches_spark_ml(spark, awkward_dir):
    expected = RegressionEvaluator(labelCol="rating").evaluate(
        recommendations.predict_rated_pairs(spark, awkward_dir)
    )
    assert evaluation.rating_error_metrics(
        spark, awkward_dir
    ).first().rmse == pytest.approx(expected)


@pytest.mark.parametrize(
    "counts", [(30, 8, 12, 150), (0, 0, 5, 15), (5, 15, 0, 0), (0, 4, 5, 11)]
)
def test_auc_matches_spark_ml_with_same_pr_curve_start(spark, counts):
    rows = [
        pair
        for pair, n in zip([(1, 1), (1, 0), (0, 1), (0, 0)], counts)
        for _ in range(n)
    ]
    predictions_df = create_small_df(spark, rows, "prediction double, label double")
    confusion = metrics.classification_metrics(predictions_df).select(
        *metrics.CONFUSION_COLUMNS
    )

    actual = metrics.with_classification_metrics(
        confusion, pr_starts_at_one=False
    ).first()

    assert actual[:4] == counts
    for name, auc in (("areaUnderROC", actual.roc_auc), ("areaUnderPR", actual.pr_auc)):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="prediction", metricName=name
        )
        assert auc == pytest.approx(evaluator.evaluate(predictions_df))


def test_vector_functions_accept_any_dimension(spark):
    pairs = create_small_df(
        spark, [([0, 0], [3, 4]), ([4, 3], [3, 4])], "a array<float>, b array<double>"
    )
    rows = pairs.select(
        dot("a", "b"), norm("b"), cosine("a", "b"), squared_distance("a", "b")
    ).collect()
    assert rows == [(0, 5, None, 25), (24, 5, 0.96, 2)]


def test_flags_and_thresholds_are_strict(spark):
    flags = (
        binary_flag(F.lit(text).cast("string")) for text in ("no", "yes", "No", None)
    )
    scores = (binarize_score(F.lit(score)) for score in (0.5, 0.51))
    assert spark.range(1).select(*flags, *scores).first() == (0, 1, 1, 1, 0, 1)


def test_format_percent_rounds_half_up(spark):
    ratios = [(201, 20_000), (1, 3), (0, 7), (5, 5), (1, 0)]
    percent_cols = (
        format_percent(*(F.lit(number).cast("decimal(20, 0)") for number in ratio))
        for ratio in ratios
    )
    assert spark.range(1).select(*percent_cols).first() == (
        "1.01%",
        "33.33%",
        "0.00%",
        "100.00%",
        None,
    )


def test_parses_timestamps_with_unicode_am_pm_markers(spark):
    texts = [
        "2015/6/1 下午 03:04:05",
        "2015/06/01 上午 12:00:01",
        "2015/2/30 上午 1:00:00",
    ]
    parsed = (
        spark.range(1)
        .select(
            *(parse_meridiem_timestamp(F.lit(text)).cast("string") for text in texts)
        )
        .first()
    )
    assert parsed == ("2015-06-01 15:04:05", "2015-06-01 00:00:01", None)
