"""Jobs that evaluate a stored factor model against the stored ratings.

A movie is relevant to a user if they have a rating row for it, regardless of the rating value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators import metrics
from habitlens.operators.ratings import RATING_KEY, get_rated_pairs
from habitlens.operators.recommend import compute_catalog_hits, recommend
from habitlens.plans.steps import (
    read_movie_genres,
    filter_by_user,
    repartition_model,
    load_factor_model,
    with_titles,
)
from habitlens.runtime import create_small_df
from habitlens.sources.tables import read_table


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MSE and RMSE of the predicted ratings, with counts of scored and skipped rows."""
    return metrics.regression_metrics(
        read_table(spark, data_dir, "ratings"), load_factor_model(spark, data_dir)
    )


def rating_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE, mean rating and mean prediction per genre to show prediction error and bias."""
    cell_errors = metrics.compute_cell_errors(
        read_table(spark, data_dir, "ratings"), load_factor_model(spark, data_dir)
    )
    # Pre-aggregate by movie so the genre join only fans out one row per movie.
    movie_totals = cell_errors.groupBy("movie_id").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum(F.col("n_scored") * F.col("mean_rating")).alias("rating"),
        F.sum(F.col("n_scored") * F.col("prediction")).alias("prediction"),
        F.sum("sq_error").alias("sq_error"),
    )
    n_scored = F.sum("n_scored")
    return (
        movie_totals.filter(F.col("n_scored") > 0)
        .join(read_movie_genres(spark, data_dir), "movie_id")
        .groupBy("genre")
        .agg(
            n_scored.alias("n_scored"),
            (F.sum("rating") / n_scored).alias("mean_rating"),
            (F.sum("prediction") / n_scored).alias("mean_prediction"),
            F.sqrt(F.sum("sq_error") / n_scored).alias("rmse"),
        )
    )


def running_precision(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Compute cumulative hits and precision at each recommendation rank for users with ratings."""
    recommendations = recommend(
        repartition_model(load_factor_model(spark, data_dir)), k
    )
    precision_by_rank = metrics.with_running_precision(
        recommendations, read_table(spark, data_dir, "ratings")
    )
    return precision_by_rank.select(
        "user_id", "rank", "movie_id", "hit", "hits", "precision_at_rank"
    )


def average_precision_per_user(
    spark: SparkSession, data_dir: str, *, k: int = 10, user_id: int | None = None
) -> DataFrame:
    """Compute average precision at k for each user, or only ``user_id``. Users with no relevant movies score 1.0."""
    model = load_factor_model(spark, data_dir, user_id)
    recommendations = recommend(repartition_model(model), k)
    hits = metrics.compute_ranking_hits(
        model.users,
        recommendations,
        filter_by_user(read_table(spark, data_dir, "ratings"), user_id),
    )
    return hits.select(
        "user_id",
        "n_relevant",
        F.size("hit_ranks").alias("n_hits"),
        metrics.average_precision(k).alias("ap"),
    )


def map_at_k(
    spark: SparkSession, data_dir: str, *, ks: tuple[int, ...] = (10, 2000)
) -> DataFrame:
    """Compute MAP@k for each cutoff in ``ks`` from a single ranking. Users without ratings contribute 0."""
    hits = compute_catalog_hits(
        repartition_model(load_factor_model(spark, data_dir)),
        read_table(spark, data_dir, "ratings"),
    )
    return metrics.mean_average_precision_at(hits, ks)


def mean_average_precision_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision (MAP) over the full rankings of users with ratings."""
    hits = compute_catalog_hits(
        repartition_model(load_factor_model(spark, data_dir)),
        read_table(spark, data_dir, "ratings"),
    )
    return metrics.mean_average_precision(hits)


def approx_mean_average_precision(
    spark: SparkSession, data_dir: str, *, error: float = 0.002
) -> DataFrame:
    """Estimate full-ranking MAP from a sample of users, with absolute error tolerance ``error``."""
    model = repartition_model(load_factor_model(spark, data_dir))
    ratings = read_table(spark, data_dir, "ratings")
    estimate = metrics.estimate_mean_average_precision(model, ratings, error)
    return create_small_df(spark, [estimate], "n_users bigint, approx_mean_ap double")


def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Compare how often each movie is recommended with how often it is rated."""
    model = load_factor_model(spark, data_dir)
    recommended_pairs = recommend(repartition_model(model), k).select(
        *RATING_KEY, F.lit(True).alias("listed")
    )
    rated_pairs = get_rated_pairs(read_table(spark, data_dir, "ratings")).withColumn(
        "rated", F.lit(True)
    )
    counts = (
        recommended_pairs.join(rated_pairs, RATING_KEY, "full")
        .groupBy("movie_id")
        .agg(
            F.count("listed").alias("n_lists"),
            F.count_if(F.col("listed") & F.col("rated")).alias("n_hits"),
            F.count("rated").alias("n_raters"),
        )
    )
    return (
        with_titles(model.movies.select("movie_id"), data_dir)
        .join(counts, "movie_id", "left")
        .fillna(0)
    )
