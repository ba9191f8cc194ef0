"""Serving jobs for a stored factor model: predictions, recommendations and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.vectors import dot
from habitlens.operators.metrics import score_ratings, squared_error
from habitlens.operators.ratings import get_top_rated, get_rated_pairs
from habitlens.operators.recommend import (
    recommend_users_for_movies,
    find_coverage_gaps,
    compute_pair_similarity,
    rank_catalog,
    recommend,
    recommend_for_user,
    recommend_from_shortlist,
    lookup_vector,
)
from habitlens.operators.relational import union_with_label
from habitlens.operators.similarity import (
    approximate_neighbours,
    nearest_neighbours,
    find_similar,
)
from habitlens.plans.steps import (
    filter_by_user,
    repartition_model,
    load_factor_model,
    read_vectors,
    with_titles,
)
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table


def factor_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies that have ratings but no factor vector, or a vector but no ratings."""
    return find_coverage_gaps(
        load_factor_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def predict_one_rating(
    spark: SparkSession, data_dir: str, *, user_id: int = 789, movie_id: int = 123
) -> DataFrame:
    """Return the predicted rating for one user-movie pair, with the movie's title and factor vector."""
    model = load_factor_model(spark, data_dir)
    pair = (
        model.movies.filter(F.col("movie_id") == movie_id)
        .withColumn("taste", lookup_vector(model.users, user_id))
        .filter(F.col("taste").isNotNull())
    )
    return with_titles(pair, data_dir).select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        "movie_id",
        "title",
        dot("taste", "features").alias("prediction"),
        F.col("features").alias("movie_features"),
    )


def predict_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite rating with its prediction and squared error."""
    scored = score_ratings(
        read_table(spark, data_dir, "ratings"), load_factor_model(spark, data_dir)
    )
    return scored.withColumn("sq_error", squared_error())


def rated_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vector similarity metrics for each rated user-movie pair."""
    return compute_pair_similarity(
        get_rated_pairs(read_table(spark, data_dir, "ratings")),
        load_factor_model(spark, data_dir),
    )


def recommend_for_one_user(
    spark: SparkSession, data_dir: str, *, user_id: int = 789, k: int = 10
) -> DataFrame:
    """Return one user's top-k recommendations with titles. Already rated movies are not excluded."""
    recommendations = recommend_for_user(load_factor_model(spark, data_dir), user_id, k)
    return with_titles(recommendations, data_dir).select(
        "rank", "movie_id", "title", "score"
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Compute exact top-k recommendations for every user. Already rated movies are not excluded.

    Writes ``recommendations``.
    """
    recommendations = recommend(
        repartition_model(load_factor_model(spark, data_dir)), k
    )
    return Outputs(spark, output_dir).write("recommendations", recommendations)


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, *, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Approximate each user's top-k from a candidate shortlist, trading a little recall for much less scoring."""
    return recommend_from_shortlist(
        repartition_model(load_factor_model(spark, data_dir)), k, recall
    )


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each user's top-k recommendations, excluding movies they have a rating row for."""
    model = repartition_model(load_factor_model(spark, data_dir))
    return recommend(model, k, seen=read_table(spark, data_dir, "ratings"))


def rank_catalog_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalog by predicted score for each user."""
    return rank_catalog(repartition_model(load_factor_model(spark, data_dir)))


def history_vs_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10, user_id: int | None = None
) -> DataFrame:
    """Return the union of each user's top-rated and recommended movies, optionally filtered to one user."""
    top_rated = get_top_rated(
        filter_by_user(read_table(spark, data_dir, "ratings"), user_id), k
    )
    recommendations = recommend(
        repartition_model(load_factor_model(spark, data_dir, user_id)), k
    )
    combined = union_with_label(
        "kind",
        {
            "rated": top_rated.withColumnRenamed("rating", "score"),
            "recommended": recommendations,
        },
    )
    return with_titles(combined, data_dir).select(
        "user_id", "kind", "rank", "movie_id", "title", "score"
    )


def top_users_per_movie(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top-k users by predicted score for each movie, as the target audience for a promotion."""
    return recommend_users_for_movies(
        repartition_model(load_factor_model(spark, data_dir)), k
    )


def similar_to_one_movie(
    spark: SparkSession,
    data_dir: str,
    *,
    movie_id: int = 567,
    k: int = 10,
    include_itself: bool = True
) -> DataFrame:
    """Return the top-k movies by cosine similarity to the query movie, with titles.

    If ``include_itself`` is False, the query movie is excluded by id, so others with an identical vector are kept.
    """
    neighbours = find_similar(
        read_table(spark, data_dir, "movie_factors"), movie_id, k, include_itself
    )
    return with_titles(neighbours, data_dir).select(
        "rank", "movie_id", "title", "cosine"
    )


def similar_movies_all(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Build the item-item similarity table: each movie's k nearest neighbours (excluding itself), with titles."""
    neighbours = nearest_neighbours(read_vectors(spark, data_dir, "movie"), k)
    return with_titles(neighbours, data_dir, "similar_id", "similar_title").select(
        F.col("id").alias("movie_id"), "rank", "similar_id", "similar_title", "cosine"
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, *, k: int = 10, recall: float = 0.9
) -> DataFrame:
    """Find each user's approximate nearest neighbours by cosine similarity, scoring only a small candidate set."""
    neighbours = approximate_neighbours(
        read_vectors(spark, data_dir, "user"), k, recall
    )
    return neighbours.withColumnRenamed("id", "user_id")
