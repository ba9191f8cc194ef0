"""Incrementally update a factor model from a single batch of ratings and refresh the affected recommendations."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.operators.factorization import observations_of
from habitlens.operators.least_squares import ridge_by_key
from habitlens.operators.recommend import FactorModel, predict_cells, recommend
from habitlens.operators.relational import top_k_per_group
from habitlens.runtime import broadcast_if_small, checkpoint


def mean_vector(vectors: DataFrame) -> Column:
    """Return the mean of the user or movie vectors as a literal, or null if there are none."""
    if vectors.isEmpty():
        return F.lit(None).cast("array<double>")
    return F.lit(
        vectors.agg(Summarizer.mean(array_to_vector("features"))).first()[0].tolist()
    )


def get_initial_vectors(
    vectors: DataFrame, cells: DataFrame, default: Column
) -> DataFrame:
    """Look up the vectors of the users or movies in ``cells``, falling back to ``default`` for ids without one."""
    id_column = vectors.columns[0]
    joined = cells.select(id_column).distinct().join(vectors, id_column, "left")
    return checkpoint(
        joined.select(
            id_column, F.coalesce("features", default).alias("features")
        ).dropna()
    )


def update_vectors(
    initial: DataFrame, cells: DataFrame, fixed: DataFrame, inertia: float
) -> DataFrame:
    """Fit the vectors from :func:`get_initial_vectors` to ``cells``, holding the other side's factors ``fixed``.

    Each vector's update minimises its squared error on these cells plus ``inertia`` times the update's
    squared L2 norm.
    """
    if inertia <= 0:
        raise ValueError("inertia must be positive.")
    id_column = initial.columns[0]
    model = (
        FactorModel(initial, fixed)
        if id_column == "user_id"
        else FactorModel(fixed, initial)
    )
    predictions = predict_cells(cells, model).dropna(subset=["prediction"])
    residuals = observations_of(
        predictions, id_column, F.col("mean_rating") - F.col("prediction")
    )
    deltas = ridge_by_key(residuals, fixed, reg=0.0, damping=inertia).withColumnRenamed(
        "key", id_column
    )
    updated = F.zip_with("origin", "features", lambda value, delta: value + delta)
    return deltas.join(initial.toDF(id_column, "origin"), id_column).select(
        id_column, updated.alias("features")
    )


def build_ranked_lists(model: FactorModel, list_size: int) -> DataFrame:
    """Return ``user_id, entries`` with one row per user holding their top ``list_size`` movies."""
    return _group_into_lists(recommend(model, list_size))


def update_lists_incrementally(
    model: FactorModel, updates: FactorModel, lists: DataFrame, list_size: int
) -> DataFrame:
    """Refresh the lists of users who are not in ``updates`` by rescoring only the updated movies.

    An unchanged movie outside a list cannot outrank its previous last entry. The listed and updated movies that rank
    at or above that cutoff therefore form an exact prefix of the new ranking. It may be shorter than before, or empty.
    """
    existing_lists = lists.select("user_id", "entries").join(
        updates.users, "user_id", "left_anti"
    )
    updated_ids = broadcast_if_small(
        updates.movies.select("movie_id"), updates.movies.count()
    )
    unchanged_entries = existing_lists.select("user_id", F.inline("entries")).join(
        updated_ids, "movie_id", "left_anti"
    )
    unchanged_users = model.user_vectors.join(updates.users, "user_id", "left_anti")
    candidates = unchanged_entries.unionByName(
        recommend(FactorModel(unchanged_users, updates.movies), list_size)
    )
    merged = _group_into_lists(
        top_k_per_group(
            candidates, ["user_id"], [F.desc("score"), "movie_id"], list_size
        )
    )

    def meets_cutoff(entry: Column) -> Column:
        cutoff = F.element_at("previous", -1)
        wins_tie = (entry["score"] == cutoff["score"]) & (
            entry["movie_id"] <= cutoff["movie_id"]
        )
        return (entry["score"] > cutoff["score"]) | wins_tie

    with_previous = merged.join(
        existing_lists.withColumnRenamed("entries", "previous"), "user_id"
    )
    return with_previous.withColumn(
        "entries", F.filter("entries", meets_cutoff)
    ).select(
        "user_id",
        "entries",
        (F.col("entries") != F.col("previous")).alias("has_changed"),
    )


def compute_changed_lists(
    model: FactorModel, updates: FactorModel, lists: DataFrame, k: int, list_size: int
) -> DataFrame:
    """Return the changed lists. Only updated users and lists left with fewer than ``k`` entries are fully reranked."""
    refreshed = checkpoint(
        update_lists_incrementally(model, updates, lists, list_size).filter(
            F.size("entries") >= k
        )
    )
    users_to_rerank = model.user_vectors.join(refreshed, "user_id", "left_anti")
    reranked = build_ranked_lists(FactorModel(users_to_rerank, model.movies), list_size)
    return refreshed.filter("has_changed").drop("has_changed").unionByName(reranked)


def _group_into_lists(entries: DataFrame) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score")))
    return entries.groupBy("user_id").agg(sorted_entries.alias("entries"))
