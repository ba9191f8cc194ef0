"""Incremental updates to a factor model and its recommendations between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators.online_factors import (
    compute_changed_lists,
    mean_vector,
    update_vectors,
    build_ranked_lists,
    get_initial_vectors,
)
from habitlens.operators.ratings import aggregate_rating_cells, filter_finite_ratings
from habitlens.operators.recommend import FactorModel
from habitlens.plans.merged_tables import published_lists_table, vector_updates_table
from habitlens.plans.steps import load_factor_model
from habitlens.runtime import cached
from habitlens.sources.commits import MergeTable
from habitlens.sources.outputs import Outputs
from habitlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    inertia: float = 10.0,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update factor vectors from incoming ratings and republish only the recommendation lists that may be affected.

    Each batch updates its users' vectors, then its movies' vectors; ``inertia`` is the regularisation strength
    towards a vector's previous value. After every batch, each published list is the exact top ``k`` under the
    current vectors. Lists store about ``1.5 * k`` entries, so most can be updated without ranking the full catalog.
    The stored factors are never modified and must not change between runs of a resumed stream.
    Maintains ``user_updates``, ``movie_updates`` and ``recommendations``.
    """
    outputs = Outputs(spark, output_dir)
    base_model = load_factor_model(spark, data_dir)
    user_updates = vector_updates_table(outputs, "user")
    movie_updates = vector_updates_table(outputs, "movie")
    recommendations = published_lists_table(outputs)
    list_length = k + (k + 1) // 2
    mean_user_vector = mean_vector(base_model.users)
    mean_movie_vector = mean_vector(base_model.movies)

    def process_batch(ratings: DataFrame, commit_no: int) -> None:
        def commit(table: MergeTable, df: DataFrame) -> None:
            table.commit(commit_no, df.withColumn("batch_no", F.lit(commit_no)))

        def update_and_commit(
            updates: MergeTable, initial_vectors: DataFrame, fixed: DataFrame
        ) -> DataFrame:
            commit(updates, update_vectors(initial_vectors, cells, fixed, inertia))
            return (
                updates.read(commit_no)
                .filter(F.col("batch_no") == commit_no)
                .drop("batch_no")
            )

        with cached(aggregate_rating_cells(filter_finite_ratings(ratings))) as cells:
            # Initialise both user and movie vectors first, so a new user's rating of a new movie is included.
            users = get_initial_vectors(
                _upsert_vectors(base_model.users, user_updates.read(commit_no - 1)),
                cells,
                mean_user_vector,
            )
            movies = get_initial_vectors(
                _upsert_vectors(base_model.movies, movie_updates.read(commit_no - 1)),
                cells,
                mean_movie_vector,
            )
            users = update_and_commit(user_updates, users, fixed=movies)
            updated_factors = FactorModel(
                users, update_and_commit(movie_updates, movies, fixed=users)
            )

        model = FactorModel(
            _upsert_vectors(base_model.users, user_updates.read(commit_no)),
            _upsert_vectors(base_model.movies, movie_updates.read(commit_no)),
        )
        if commit_no == 1:
            commit(recommendations, build_ranked_lists(model, list_length))
        else:
            commit(
                recommendations,
                compute_changed_lists(
                    model,
                    updated_factors,
                    recommendations.read(commit_no - 1),
                    k,
                    list_length,
                ),
            )

    run_stream(data_dir, "ratings", outputs, process_batch, pace)
    return recommendations.read().select("user_id", F.inline(F.slice("entries", 1, k)))


def _upsert_vectors(base_vectors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the base vectors with updated vectors replaced and new ones added."""
    unchanged = base_vectors.join(updates, base_vectors.columns[0], "left_anti")
    return updates.select(base_vectors.columns).unionByName(unchanged)
