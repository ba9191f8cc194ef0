"""Pipeline steps shared by multiple jobs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import join_with_spaces
from habitlens.operators.arrays import features_sorted_by_id
from habitlens.operators.catalog import attach_titles, decode_genres, movie_genres
from habitlens.operators.factorization import Factorization, fit_factors
from habitlens.operators.kmeans import MAX_CENTRES, lowest_id_centres
from habitlens.operators.recommend import FactorModel
from habitlens.operators.trees import Tree
from habitlens.runtime import repartition_scan, repartition_vectors
from habitlens.sources.catalog import parse_genre_lines
from habitlens.sources.outputs import Outputs
from habitlens.sources.ratings import parse_rating_lines
from habitlens.sources.tables import read_table, table_path

_TREE_FOLDER = "churn_tree"


def filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    """Filter to one user's rows, or return all rows if ``user_id`` is None."""
    return df if user_id is None else df.filter(F.col("user_id") == user_id)


def load_factor_model(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> FactorModel:
    """Load the factor tables from a data or training output directory, optionally filtered to one user."""
    users = filter_by_user(read_table(spark, data_dir, "user_factors"), user_id)
    return FactorModel(users, read_table(spark, data_dir, "movie_factors"))


def repartition_model(model: FactorModel) -> FactorModel:
    """Repartition user factors across all cores, since ranking or clustering them costs far more than the scan."""
    return FactorModel(repartition_vectors(model.users), model.movies)


def read_vectors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Read the "user" or "movie" factor table, repartitioned across all cores."""
    return repartition_vectors(read_table(spark, data_dir, f"{side}_factors"))


def read_feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's raw lines, repartitioned across all cores because parsing is expensive."""
    return repartition_scan(read_table(spark, data_dir, feed), "file_name", "line_no")


def existing_centres(
    vectors: DataFrame, centres_dir: str | None = None, side: str = "user"
) -> np.ndarray:
    """Load a clustering job's ``centres``, or use the five lowest-id vectors if ``centres_dir`` is None.

    If the table contains both user and movie centres, it is filtered to ``side``.
    """
    if centres_dir is None:
        return lowest_id_centres(vectors, 5)
    centres_df = vectors.sparkSession.read.parquet(table_path(centres_dir, "centres"))
    centres_df = (
        centres_df.filter(F.col("side") == side)
        if "side" in centres_df.columns
        else centres_df
    )
    limited_df = centres_df.select(
        "cluster_id", F.col("centre").alias("features")
    ).limit(MAX_CENTRES + 1)
    cluster_ids, centres = features_sorted_by_id(limited_df.toArrow(), "cluster_id")
    if not np.array_equal(cluster_ids, np.arange(min(len(cluster_ids), MAX_CENTRES))):
        raise ValueError(
            f"{centres_dir} must hold one set of at most {MAX_CENTRES} centres, numbered from 0."
        )
    return centres


def with_titles(
    df: DataFrame, data_dir: str, join_key: str = "movie_id", output_col: str = "title"
) -> DataFrame:
    """Add titles from the stored catalog."""
    return attach_titles(
        df, read_table(df.sparkSession, data_dir, "movies"), join_key, output_col
    )


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the genre lookup table."""
    return parse_genre_lines(read_table(spark, data_dir, "genre_lines"))


def read_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``movie_id, genre`` pairs for the stored catalog."""
    return movie_genres(
        read_table(spark, data_dir, "movies"), read_genres(spark, data_dir)
    )


def read_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``movie_id, title, genres`` for reports, with genres as a space-separated string."""
    decoded = decode_genres(
        read_table(spark, data_dir, "movies"), read_genres(spark, data_dir)
    )
    return decoded.select(
        "movie_id", "title", join_with_spaces("genres").alias("genres")
    )


def stage_rating_files(data_dir: str, outputs: Outputs) -> DataFrame:
    """Parse raw rating lines, write ``delivered_ratings`` and ``rejected_lines``, and return the valid ratings."""
    lines = read_table(outputs.spark, data_dir, "rating_lines")
    return outputs.load("delivered_ratings", parse_rating_lines(lines))[0]


def fit_and_save(ratings: DataFrame, outputs: Outputs, **fit_params) -> Factorization:
    """Fit factors and write ``user_factors`` and ``movie_factors`` in single precision to match the stored schema.

    The returned model reads from those tables, so downstream results can be reproduced from them.
    """

    def save_model(model: FactorModel) -> FactorModel:
        float_features = F.col("features").cast("array<float>")
        users = model.users.withColumn("features", float_features)
        movies = model.movies.withColumn("features", float_features)
        return FactorModel(*outputs.write_all(user_factors=users, movie_factors=movies))

    return fit_factors(ratings, save=save_model, **fit_params)


def save_tree(tree: Tree, outputs: Outputs) -> None:
    """Save a decision tree in Spark ML's format as ``churn_tree``."""
    tree.write().overwrite().save(outputs.path(_TREE_FOLDER))


def load_tree(model_dir: str) -> Tree:
    """Load the decision tree saved in a job's output directory by this or an earlier session."""
    return Tree.load(f"{model_dir}/{_TREE_FOLDER}")


def filter_basket_events(activity_log: DataFrame) -> DataFrame:
    """Return the events eligible for basket assignment: those with a non-null timestamp and item."""
    return activity_log.select("event_id", "account_id", "ts", "item").dropna(
        subset=["ts", "item"]
    )
