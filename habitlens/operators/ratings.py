"""Filters and aggregations over a ratings table (``user_id, movie_id, rating, rated_at``).

A shared login can heavily skew the table by rating the same movies repeatedly. Per-user operations therefore
first reduce to one row per user and movie, which Spark partially aggregates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.numbers import is_finite
from habitlens.operators.relational import first_per_group, top_k_per_group

RATING_KEY = ["user_id", "movie_id"]


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows whose rating is a finite number."""
    return ratings.filter(is_finite("rating"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs, regardless of rating value."""
    return ratings.select(RATING_KEY).distinct()


def aggregate_rating_cells(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_ratings``, ``mean_rating`` and ``scatter`` per user, movie and any additional ``keys``.

    ``scatter`` is the sum of squared deviations from the mean. A cell's total squared error against a
    prediction is ``scatter + n_ratings * (mean_rating - prediction)^2``, so these are sufficient
    statistics for training.
    """
    return ratings.groupBy(*RATING_KEY, *keys).agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        (F.var_pop("rating") * F.count("*")).alias("scatter"),
    )


def weighted_mean_rating() -> Column:
    """Return an aggregate expression for the mean rating across cells, weighted by ``n_ratings``."""
    return F.sum(F.col("n_ratings") * F.col("mean_rating")) / F.sum("n_ratings")


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, users, movies and rated pairs, plus the mean rating and density."""
    finite_rating = F.when(is_finite("rating"), F.col("rating"))
    cells = ratings.groupBy(RATING_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_rating).alias("n_rated"),
        F.sum(finite_rating).alias("rating_sum"),
    )
    totals = cells.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count("*").alias("n_pairs"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("n_rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return totals.select(
        "*",
        F.try_divide("rating_sum", "n_rated").alias("rating_mean"),
        F.try_divide(
            "n_pairs", F.col("n_users").cast("double") * F.col("n_movies")
        ).alias("density"),
    )


def movies_by_user(ratings: DataFrame) -> DataFrame:
    """Return each user's distinct movie ids in ascending order, with their movie count and row count."""
    movie_ids = F.sort_array(F.collect_set("movie_id"))
    return ratings.groupBy("user_id").agg(
        movie_ids.alias("movie_ids"),
        F.size(movie_ids).cast("bigint").alias("n_movies"),
        F.count("*").alias("n_rows"),
    )


def get_top_rated(ratings: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` movies with ``rank``, ordered by the user's highest rating for each movie."""
    max_ratings = (
        filter_finite_ratings(ratings)
        .groupBy(RATING_KEY)
        .agg(F.max("rating").alias("rating"))
    )
    return top_k_per_group(max_ratings, ["user_id"], [F.desc("rating"), "movie_id"], k)


def aggregate_movie_stats(cells: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_users`` and ``mean_rating`` per ``keys`` and movie from :func:`aggregate_rating_cells` output."""
    return cells.groupBy(*keys, "movie_id").agg(
        F.count("*").alias("n_users"), weighted_mean_rating().alias("mean_rating")
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact ``n_rows`` and ``approx_users``, a HyperLogLog distinct count accurate to about 1%.

    Each task shuffles at most 8 kB per movie, regardless of the number of users.
    """
    sketches = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("user_id", 13).alias("sketch")
    )
    # Union the sketch with itself: a merged sketch is estimated from its registers alone, independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.select("movie_id", "n_rows", estimate.alias("approx_users"))


def current_ratings(ratings: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest row per user and movie, treating a null ``rated_at`` as oldest.

    Ties are broken by ``tie_breakers``, then by highest rating.
    """
    return first_per_group(
        ratings,
        RATING_KEY,
        [F.desc_nulls_last("rated_at"), *tie_breakers, F.desc("rating")],
    )
