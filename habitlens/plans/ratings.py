"""Summary and lookup jobs for the stored ratings and movie catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED, TRAIN_FRACTION, train_test_label
from habitlens.functions.text import join_with_spaces
from habitlens.operators.catalog import decode_genres
from habitlens.operators.ratings import (
    RATING_KEY,
    aggregate_movie_stats,
    get_top_rated,
    estimate_distinct_raters,
    matrix_summary,
    weighted_mean_rating,
    movies_by_user,
    aggregate_rating_cells,
    filter_finite_ratings,
)
from habitlens.operators.relational import top_k_rows
from habitlens.operators.skew import aggregate_within_keys
from habitlens.plans.steps import (
    read_movie_genres,
    filter_by_user,
    read_genres,
    with_titles,
)
from habitlens.runtime import broadcast_if_small
from habitlens.sources.tables import read_table


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rating rows, users, movies and observed matrix cells, plus the mean rating."""
    return matrix_summary(read_table(spark, data_dir, "ratings"))


def user_history_lookup(
    spark: SparkSession, data_dir: str, *, user_id: int = 789
) -> DataFrame:
    """Return a user's full rating history with movie titles."""
    history = filter_by_user(read_table(spark, data_dir, "ratings"), user_id)
    return with_titles(history, data_dir).select(
        "movie_id", "title", "rating", "rated_at"
    )


def rated_movies_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct rated movies, used as ground truth for ranking evaluation."""
    return movies_by_user(read_table(spark, data_dir, "ratings"))


def top_rated_per_user(
    spark: SparkSession, data_dir: str, *, k: int = 10, user_id: int | None = None
) -> DataFrame:
    """Return the ``k`` highest-rated movies, with titles, for each user or only ``user_id``."""
    top_rated = get_top_rated(
        filter_by_user(read_table(spark, data_dir, "ratings"), user_id), k
    )
    return with_titles(top_rated, data_dir).select(
        "user_id", "rank", "movie_id", "title", "rating"
    )


def most_rated_movies(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` movies with the most distinct raters, as a fallback for cold-start users."""
    movie_stats = aggregate_movie_stats(
        aggregate_rating_cells(
            filter_finite_ratings(read_table(spark, data_dir, "ratings"))
        )
    )
    top_movies = top_k_rows(movie_stats, [F.desc("n_users"), "movie_id"], k)
    return with_titles(top_movies, data_dir).select(
        "rank", "movie_id", "title", "n_users", "mean_rating"
    )


def approx_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rater count per movie using sketches to avoid shuffling user IDs."""
    return estimate_distinct_raters(read_table(spark, data_dir, "ratings"))


def decode_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each movie's genre flags into names, as both an array and a space-separated string."""
    decoded = decode_genres(
        read_table(spark, data_dir, "movies"), read_genres(spark, data_dir)
    )
    return decoded.select(
        "movie_id", "title", "genres", join_with_spaces("genres").alias("genre_text")
    )


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct movie count and mean rating per user and genre."""
    genres = read_movie_genres(spark, data_dir)
    genres = broadcast_if_small(genres, genres.count())

    def aggregate_by_user_genre(ratings: DataFrame) -> DataFrame:
        return (
            aggregate_rating_cells(ratings)
            .join(genres, "movie_id")
            .groupBy("user_id", "genre")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.count("*").alias("n_movies"),
                weighted_mean_rating().alias("mean_rating"),
            )
        )

    return aggregate_within_keys(
        filter_finite_ratings(read_table(spark, data_dir, "ratings")),
        ["user_id"],
        aggregate_by_user_genre,
    )


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Assign each rating to "train" or "test", keeping all rows for a user-movie pair in the same split."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.withColumn(
        "fold", train_test_label(*RATING_KEY, share=train_share, seed=seed)
    )
