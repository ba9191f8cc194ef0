"""Jobs that train factor models from the ratings table or directly from raw rating files.

Jobs that read raw files also write ``delivered_ratings`` and ``rejected_lines``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED, TRAIN_FRACTION
from habitlens.functions.vectors import cast_to_double
from habitlens.operators.factorization import observations_of
from habitlens.operators.least_squares import ridge_by_key
from habitlens.operators.metrics import (
    average_precision,
    regression_metrics,
    score_ratings,
)
from habitlens.operators.ratings import (
    RATING_KEY,
    aggregate_rating_cells,
    filter_finite_ratings,
)
from habitlens.operators.recommend import compute_catalog_hits, recommend
from habitlens.operators.relational import union_with_label, train_test_split
from habitlens.operators.similarity import nearest_neighbours
from habitlens.plans.steps import (
    fit_and_save,
    stage_rating_files,
    repartition_model,
    load_factor_model,
    with_titles,
)
from habitlens.runtime import (
    checkpoint,
    run_concurrently,
    create_small_df,
    repartition_vectors,
)
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table


def train_rating_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Factorize the stored ratings into one factor vector per user and per movie.

    Writes ``user_factors`` and ``movie_factors``.
    """
    ratings = read_table(spark, data_dir, "ratings")
    fit = fit_and_save(
        ratings,
        Outputs(spark, output_dir),
        rank=rank,
        iterations=iterations,
        reg=reg,
        seed=seed,
    )
    return union_with_label("side", fit.model.sides).select(
        "side", "id", "n_ratings", cast_to_double("features")
    )


def holdout_rating_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.1,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train on a fraction of the user-movie pairs and predict the holdout set to measure generalisation.

    Writes ``user_factors`` and ``movie_factors``.
    """
    train, test = train_test_split(
        read_table(spark, data_dir, "ratings"), RATING_KEY, train_share, seed
    )
    fit = fit_and_save(
        train,
        Outputs(spark, output_dir),
        rank=rank,
        iterations=iterations,
        reg=reg,
        seed=seed,
    )
    return score_ratings(test, fit.model)


def refit_factors_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 10,
    reg: float = 0.01,
) -> DataFrame:
    """Retrain on the current ratings, starting from the stored movie factors, and return the error per iteration.

    Writes ``user_factors`` and ``movie_factors``.
    """
    # Checkpoint the initial factors so the job can overwrite their source table when output_dir is data_dir.
    initial_factors = checkpoint(read_table(spark, data_dir, "movie_factors"))
    ratings = read_table(spark, data_dir, "ratings")
    fit = fit_and_save(
        ratings,
        Outputs(spark, output_dir),
        iterations=iterations,
        reg=reg,
        start=initial_factors,
    )
    return create_small_df(
        spark, fit.progress, "round_no int, rmse double, loss double"
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, *, reg: float = 0.01
) -> DataFrame:
    """Compute factors for users missing from the stored model, holding the movie factors fixed."""
    model = load_factor_model(spark, data_dir)
    ratings = filter_finite_ratings(read_table(spark, data_dir, "ratings"))
    new_user_cells = aggregate_rating_cells(ratings).join(
        model.users, "user_id", "left_anti"
    )
    user_factors = ridge_by_key(
        observations_of(new_user_cells, "user_id"), model.movies, reg
    )
    return user_factors.select(
        F.col("key").alias("user_id"), F.col("weight").alias("n_ratings"), "features"
    )


def recommend_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.01,
    k: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Train a factor model on rating files and write each user's top ``k`` recommendations with movie titles.

    Writes ``user_factors``, ``movie_factors`` and ``recommendations``.
    """
    outputs = Outputs(spark, output_dir)
    ratings = stage_rating_files(data_dir, outputs)
    model = fit_and_save(
        ratings, outputs, rank=rank, iterations=iterations, reg=reg, seed=seed
    ).model
    recommendations = with_titles(recommend(repartition_model(model), k), data_dir)
    return outputs.write(
        "recommendations",
        recommendations.select("user_id", "rank", "movie_id", "title", "score"),
    )


def similar_movies_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.01,
    k: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Train a factor model on rating files and return each movie's vector and ``k`` nearest neighbours.

    Writes ``user_factors``, ``movie_factors`` and ``similar_movies``.
    """
    outputs = Outputs(spark, output_dir)
    ratings = stage_rating_files(data_dir, outputs)
    model = fit_and_save(
        ratings, outputs, rank=rank, iterations=iterations, reg=reg, seed=seed
    ).model
    neighbours = with_titles(
        nearest_neighbours(repartition_vectors(model.movie_vectors), k),
        data_dir,
        "similar_id",
    )
    neighbour_lists = neighbours.groupBy(F.col("id").alias("movie_id")).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "similar_id", "title", "cosine"))
        ).alias("alike")
    )
    fields = {
        "similar_ids": "similar_id",
        "similar_titles": "title",
        "cosines": "cosine",
    }
    array_cols = (
        F.coalesce(F.col("alike")[field], F.array()).alias(name)
        for name, field in fields.items()
    )
    movies = with_titles(model.movie_vectors, data_dir).join(
        neighbour_lists, "movie_id", "left"
    )
    return outputs.write(
        "similar_movies",
        movies.select("movie_id", "title", cast_to_double("features"), *array_cols),
    )


def evaluate_recommender_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Train a factor model on rating files and report counts, regression and ranking metrics on the training data.

    Writes ``user_factors``, ``movie_factors`` and ``metrics``.
    """
    outputs = Outputs(spark, output_dir)
    ratings = stage_rating_files(data_dir, outputs)
    model = fit_and_save(
        ratings, outputs, rank=rank, iterations=iterations, reg=reg, seed=seed
    ).model
    precision_exprs = [F.avg(average_precision(k)) for k in (10, 2000, None)]
    errors, ranking_metrics, n_movies = run_concurrently(
        spark,
        lambda: regression_metrics(ratings, model).first(),
        lambda: compute_catalog_hits(repartition_model(model), ratings)
        .agg(F.count("*"), *precision_exprs)
        .first(),
        model.movies.count,
    )
    n_users, *map_scores = ranking_metrics
    metrics = create_small_df(
        spark,
        [(errors.n_scored, n_users, n_movies, errors.mse, errors.rmse, *map_scores)],
        "n_ratings bigint, n_users bigint, n_movies bigint, mse double, rmse double, "
        "map_10 double, map_2000 double, map_full double",
    )
    return outputs.write("metrics", metrics)
