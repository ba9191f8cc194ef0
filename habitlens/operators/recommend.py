"""Predictions and rankings from newly fitted or previously exported factor tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.vectors import dot, norm, squared_distance
from habitlens.limits import MATRIX_ROWS
from habitlens.operators.ratings import RATING_KEY, get_rated_pairs
from habitlens.operators.relational import sample_by_key, top_k_rows
from habitlens.operators.skew import join_lookup_table, salted_join
from habitlens.operators.vector_search import build_vector_search
from habitlens.runtime import checkpoint, will_be_broadcast

_INITIAL_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class FactorModel:
    """User factors (``user_id, features``) and movie factors (``movie_id, features``).

    A predicted rating is the unclipped dot product of a user vector and a movie vector.
    """

    users: DataFrame
    movies: DataFrame

    @property
    def user_vectors(self) -> DataFrame:
        """The ``user_id`` and ``features`` columns of the user factors."""
        return self.users.select("user_id", "features")

    @property
    def movie_vectors(self) -> DataFrame:
        """The ``movie_id`` and ``features`` columns of the movie factors."""
        return self.movies.select("movie_id", "features")

    @property
    def sides(self) -> dict[str, DataFrame]:
        """Both factor tables, keyed by "user" and "movie", with the id column renamed to ``id``."""
        return {
            "user": self.users.withColumnRenamed("user_id", "id"),
            "movie": self.movies.withColumnRenamed("movie_id", "id"),
        }


def lookup_vector(vectors: DataFrame, vector_id: int) -> Column:
    """Return the vector for ``vector_id`` as a scalar subquery, which is null if the id is not found."""
    return (
        vectors.filter(F.col(vectors.columns[0]) == vector_id)
        .select("features")
        .scalar()
    )


def predict_ratings(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` to user-movie pairs, which may contain duplicates. Rows missing either vector are dropped."""
    users, movies = _alias_feature_columns(model)
    with_factors = _join_factors(
        pairs, lambda df: salted_join(df, users, "user_id"), movies
    )
    return with_factors.select(
        *pairs.columns,
        dot("user_features", "movie_features", unrolled=True).alias("prediction"),
    )


def predict_cells(cells: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` to rows already aggregated by user and movie; it is null if either vector is missing.

    The catalog size bounds the rows per user, so the join needs no salting.
    """
    users, movies = _alias_feature_columns(model)
    with_factors = _join_factors(
        cells, lambda df: df.join(users, "user_id", "left"), movies, "left"
    )
    return with_factors.select(
        *cells.columns,
        dot("user_features", "movie_features", unrolled=True).alias("prediction"),
    )


def compute_pair_similarity(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Compute dot product, norms, cosine similarity and squared distance for distinct pairs that have both vectors."""
    users, movies = (
        vectors.select("id", "features", norm("features")).toDF(
            f"{side}_id", f"{side}_features", f"{side}_norm"
        )
        for side, vectors in model.sides.items()
    )
    dot_product = dot("user_features", "movie_features", unrolled=True)
    with_factors = _join_factors(pairs, lambda df: df.join(users, "user_id"), movies)
    return with_factors.select(
        *RATING_KEY,
        dot_product.alias("dot"),
        "user_norm",
        "movie_norm",
        F.try_divide(dot_product, F.col("user_norm") * F.col("movie_norm")).alias(
            "cosine"
        ),
        squared_distance("user_features", "movie_features", unrolled=True).alias(
            "sq_dist"
        ),
    )


def _alias_feature_columns(model: FactorModel) -> tuple[DataFrame, DataFrame]:
    return model.user_vectors.toDF(
        "user_id", "user_features"
    ), model.movie_vectors.toDF("movie_id", "movie_features")


def _join_factors(
    pairs: DataFrame,
    join_users: Callable[[DataFrame], DataFrame],
    movies: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join user and movie factors to ``pairs``.

    Movie factors that can be broadcast are joined last to keep them out of the shuffle. Otherwise they are
    joined first, while the rows are still narrow.
    """
    if will_be_broadcast(movies):
        return join_users(pairs).join(movies, "movie_id", how)
    # The planner greatly overestimates the size of join output, so count the vectors before shuffling one per row.
    if movies.count() <= MATRIX_ROWS.of(movies.sparkSession):
        return join_users(pairs).join(F.broadcast(movies), "movie_id", how)
    return join_users(join_lookup_table(pairs, movies, "movie_id", how))


def recommend_for_user(model: FactorModel, user_id: int, k: int) -> DataFrame:
    """Return one user's top ``k`` movies as ``movie_id, score, rank``, or no rows for an unknown user."""
    scored = (
        model.movie_vectors.withColumn(
            "taste", lookup_vector(model.user_vectors, user_id)
        )
        .filter(F.col("taste").isNotNull())
        .select("movie_id", dot("taste", "features").alias("score"))
    )
    return top_k_rows(scored, [F.desc("score"), "movie_id"], k)


def recommend(model: FactorModel, k: int, seen: DataFrame | None = None) -> DataFrame:
    """Return each user's exact top ``k`` movies as ``user_id, rank, movie_id, score``, excluding pairs in ``seen``."""
    exclude = None if seen is None else seen.select(RATING_KEY)
    matches = build_vector_search(model.movie_vectors).best_items(
        model.user_vectors, k, exclude
    )
    return matches.toDF("user_id", "rank", "movie_id", "score")


def recommend_from_shortlist(
    model: FactorModel, k: int, target_recall: float
) -> DataFrame:
    """Approximate :func:`recommend` by scoring only a shortlist that covers about ``target_recall`` of its results.

    The shortlist is every movie in the exact top ``k`` of a sample of users. A movie recommended only once would
    have been missed without that user, so the fraction of such singletons estimates the miss rate for other users.
    The sample grows until that rate is low enough, falling back to exact recommendations if it reaches all users.
    """
    search = build_vector_search(model.movie_vectors)
    fraction = _INITIAL_SAMPLE_SIZE / max(model.users.count(), 1)
    while fraction < 1:
        matches = search.best_items(
            sample_by_key(model.user_vectors, ["user_id"], fraction), k
        )
        shortlist = checkpoint(
            matches.groupBy(F.col("item_id").alias("movie_id")).count()
        )
        n_singletons, n_entries = shortlist.agg(
            F.count_if(F.col("count") == 1), F.sum("count")
        ).first()
        if n_entries and n_singletons <= (1 - target_recall) * n_entries:
            return recommend(
                replace(
                    model, movies=model.movies.join(shortlist, "movie_id", "left_semi")
                ),
                k,
            )
        fraction *= 4
    return recommend(model, k)


def recommend_users_for_movies(model: FactorModel, k: int) -> DataFrame:
    """Return each movie's top ``k`` users by predicted rating as ``movie_id, rank, user_id, score``."""
    matches = build_vector_search(model.movie_vectors).best_queries(
        model.user_vectors, k
    )
    return matches.toDF("user_id", "rank", "movie_id", "score").select(
        "movie_id", "rank", "user_id", "score"
    )


def rank_catalog(model: FactorModel) -> DataFrame:
    """Rank the full catalog for each user, returning ``user_id, movie_ids, best_score, worst_score``."""
    rankings = build_vector_search(model.movie_vectors).whole_order(model.user_vectors)
    return rankings.toDF("user_id", "movie_ids", "best_score", "worst_score")


def compute_catalog_hits(model: FactorModel, ground_truth: DataFrame) -> DataFrame:
    """Compute ``user_id, n_relevant, hit_ranks`` for every user in the model against the full catalog ranking.

    Tasks emit only the ranks of relevant movies, so the output scales with ``ground_truth`` rather than
    the number of users times the number of movies.
    """
    ranks = build_vector_search(model.movie_vectors).ranks_of(
        model.user_vectors, get_rated_pairs(ground_truth)
    )
    return ranks.toDF("user_id", "n_relevant", "hit_ranks")


def find_coverage_gaps(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return ``side, id, gap, n_rows`` for ids that have ratings but no vector, or a vector but no ratings."""

    def find_gaps(side: str) -> DataFrame:
        rating_counts = ratings.groupBy(F.col(f"{side}_id").alias("id")).agg(
            F.count("*").alias("n_rows")
        )
        vector_ids = model.sides[side].select("id", F.lit(True).alias("has_vector"))
        return (
            rating_counts.join(vector_ids, "id", "full")
            .filter(F.col("n_rows").isNull() | F.col("has_vector").isNull())
            .select(
                F.lit(side).alias("side"),
                "id",
                F.when(F.col("has_vector"), "no_ratings")
                .otherwise("no_vector")
                .alias("gap"),
                F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            )
        )

    return find_gaps("user").unionByName(find_gaps("movie"))
