"""Jobs that segment users and movies by running k-means on their factor vectors.

Randomly initialised clustering keeps the lowest-cost fit of several restarts. *Deterministic* clustering is
initialised from the vectors with the lowest ids, so any engine produces the same centres. Jobs that need existing
centres default to those same initial vectors, unless given a ``centres`` table written by another job.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED, train_test_label
from habitlens.functions.vectors import cast_to_double
from habitlens.operators.factorization import observations_of
from habitlens.operators.kmeans import (
    Clustering,
    assign_clusters,
    select_lowest_cost,
    fit_kmeans,
    lowest_id_centres,
    measure,
    refine_centres,
)
from habitlens.operators.least_squares import ridge_by_key
from habitlens.operators.ratings import (
    aggregate_movie_stats,
    aggregate_rating_cells,
    filter_finite_ratings,
)
from habitlens.operators.relational import (
    first_per_group,
    with_running_totals,
    union_with_label,
    top_k_per_group,
    train_test_split,
)
from habitlens.plans.steps import (
    read_movie_details,
    existing_centres,
    fit_and_save,
    read_movie_genres,
    stage_rating_files,
    repartition_model,
    load_factor_model,
    read_vectors,
    with_titles,
)
from habitlens.runtime import run_concurrently, create_small_df
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table

SEGMENT_COUNTS = (2, 3, 4, 5, 10, 20)

_CENTRES_SCHEMA = "cluster_id int, centre array<double>, n_members bigint, cost double"
_SWEEP_SCHEMA = (
    "side string, k int, n_train bigint, n_test bigint, centres array<array<double>>, "
    "train_cost double, test_cost double"
)

# Reports round distances to this many decimals before sorting, so row order is the same on every engine.
_DISTANCE_DECIMALS = 9


def cluster_user_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    iterations: int = 10,
    starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the stored user factors using k-means with random restarts.

    Writes ``centres``, ``start_costs`` and ``segments``.
    """
    vectors = read_vectors(spark, data_dir, "user")
    return _fit_segments(
        vectors, Outputs(spark, output_dir), k, iterations, starts, seed
    )


def cluster_movie_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    iterations: int = 10,
    starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the stored movie factors using k-means with random restarts.

    Writes ``centres``, ``start_costs`` and ``segments``.
    """
    vectors = read_vectors(spark, data_dir, "movie")
    return _fit_segments(
        vectors, Outputs(spark, output_dir), k, iterations, starts, seed
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: tuple[int, ...] = SEGMENT_COUNTS,
    iterations: int = 10,
    starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compare cluster counts for the stored user and movie vectors by their held-out cost."""
    return _sweep_cluster_counts(
        spark,
        repartition_model(load_factor_model(spark, data_dir)).sides,
        ks,
        iterations,
        starts,
        seed,
    )


def iterate_user_centres(
    spark: SparkSession, data_dir: str, *, k: int = 5, iterations: int = 10
) -> DataFrame:
    """Run deterministic k-means on the user vectors and return each cluster's centre, size and cost."""
    clustering = _fit_deterministic_kmeans(
        read_vectors(spark, data_dir, "user"), k, iterations
    )
    return create_small_df(spark, _centre_rows(clustering), _CENTRES_SCHEMA)


def assign_users_to_centres(
    spark: SparkSession, data_dir: str, *, centres_dir: str | None = None
) -> DataFrame:
    """Assign each user to the nearest existing centre."""
    vectors = read_vectors(spark, data_dir, "user")
    return assign_clusters(vectors, existing_centres(vectors, centres_dir)).drop(
        "features"
    )


def cluster_cost_by_split(
    spark: SparkSession, data_dir: str, *, centres_dir: str | None = None
) -> DataFrame:
    """Compute the k-means cost of existing user and movie centres on the train and test splits."""
    assignments = _assign_to_saved_centres(
        spark, load_factor_model(spark, data_dir).sides, centres_dir
    )
    return (
        union_with_label("side", assignments)
        .groupBy("side", train_test_label("id").alias("fold"))
        .agg(F.count("*").alias("n_vectors"), F.sum("sq_dist").alias("cost"))
    )


def place_in_saved_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = 5,
    iterations: int = 10,
    reg: float = 0.1,
) -> DataFrame:
    """Assign stored users and movies, plus new ids from rating files, to saved centres without updating the centres.

    ``model_dir`` holds the vectors and centres written by ``segment_from_rating_files``. If omitted, deterministic
    centres are first fitted to the stored vectors and saved as ``centres``. New ids are folded in by ridge regression
    of their ratings on the stored vectors.
    Writes ``delivered_ratings``, ``rejected_lines``, ``segments`` and ``costs`` (per side, for stored and new ids).
    """
    outputs = Outputs(spark, output_dir)
    model = load_factor_model(spark, model_dir or data_dir)
    if model_dir is None:
        fits = _run_per_side(
            spark,
            repartition_model(model).sides,
            partial(_fit_deterministic_kmeans, k=k, iterations=iterations),
        )
        outputs.write("centres", _build_centres_table(spark, fits))
    cells = aggregate_rating_cells(stage_rating_files(data_dir, outputs))

    def fold_in_new_ids(side: str, other_side: str) -> DataFrame:
        stored_vectors = model.sides[side].select("id", cast_to_double("features"))
        unmatched_cells = cells.join(
            stored_vectors.select(F.col("id").alias(f"{side}_id")),
            f"{side}_id",
            "left_anti",
        )
        new_vectors = ridge_by_key(
            observations_of(unmatched_cells, f"{side}_id"), model.sides[other_side], reg
        )
        return stored_vectors.withColumn("is_new", F.lit(False)).union(
            new_vectors.select("key", "features", F.lit(True))
        )

    sides = {
        "user": fold_in_new_ids("user", "movie"),
        "movie": fold_in_new_ids("movie", "user"),
    }
    assignments = union_with_label(
        "side", _assign_to_saved_centres(spark, sides, model_dir or outputs.folder)
    )
    segments = outputs.write("segments", assignments.drop("features"))
    agg_exprs = F.count("*").alias("n_members"), F.sum("sq_dist").alias("cost")
    outputs.write("costs", segments.groupBy("side", "is_new").agg(*agg_exprs))
    return segments


def movie_centre_distances(
    spark: SparkSession, data_dir: str, *, k: int = 5, iterations: int = 10
) -> DataFrame:
    """Return catalog movies with their deterministic cluster, numbered by cluster and distance to its centre."""
    members = _assign_deterministic_clusters(spark, data_dir, "movie", k, iterations)
    enriched = members.join(read_movie_details(spark, data_dir), "movie_id")
    sort_keys = ["cluster_id", F.round("sq_dist", _DISTANCE_DECIMALS), "movie_id"]
    numbered = with_running_totals(enriched, [], sort_keys, row_no=F.lit(1))
    return numbered.select(
        "movie_id", "row_no", "title", "genres", "cluster_id", "sq_dist"
    )


def movie_cluster_exemplars(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    iterations: int = 10,
    n_exemplars: int = 20,
) -> DataFrame:
    """Return the catalog movies nearest to the centre of each deterministic movie cluster."""
    members = _assign_deterministic_clusters(spark, data_dir, "movie", k, iterations)
    return _select_exemplars(
        members, data_dir, F.round("sq_dist", _DISTANCE_DECIMALS), n_exemplars
    )


def movie_cluster_members(
    spark: SparkSession, data_dir: str, *, k: int = 5, iterations: int = 10
) -> DataFrame:
    """Return the movie ids and most common genre of each deterministic movie cluster."""
    members = _assign_deterministic_clusters(spark, data_dir, "movie", k, iterations)
    genre_counts = (
        members.join(read_movie_genres(spark, data_dir), "movie_id")
        .groupBy("cluster_id", F.col("genre").alias("top_genre"))
        .agg(F.count("*").alias("n_top_genre"))
    )
    top_genres = first_per_group(
        genre_counts, ["cluster_id"], [F.desc("n_top_genre"), "top_genre"]
    )
    movies_by_cluster = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_movies"),
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
    )
    return movies_by_cluster.join(top_genres, "cluster_id", "left").fillna(
        {"n_top_genre": 0}
    )


def segment_favourite_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    iterations: int = 10,
    n_movies: int = 10,
) -> DataFrame:
    """Return the top movies of each deterministic user cluster, ranked by how many of its users rated them."""
    members = _assign_deterministic_clusters(spark, data_dir, "user", k, iterations)
    cells = aggregate_rating_cells(
        filter_finite_ratings(read_table(spark, data_dir, "ratings"))
    ).join(members, "user_id")
    top_movies = top_k_per_group(
        aggregate_movie_stats(cells, "cluster_id"),
        ["cluster_id"],
        [F.desc("n_users"), "movie_id"],
        n_movies,
    )
    return with_titles(top_movies, data_dir).select(
        "cluster_id", "rank", "movie_id", "title", "n_users", "mean_rating"
    )


def segment_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    factor_iterations: int = 10,
    reg: float = 0.1,
    k: int = 5,
    iterations: int = 10,
    starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Fit factors from rating files, then cluster the users and the movies.

    Writes both factor tables, ``centres``, ``segments`` and ``costs`` (within-cluster sum of squares per side).
    """
    outputs = Outputs(spark, output_dir)
    sides = _fit_factors_from_files(
        data_dir, outputs, rank, factor_iterations, reg, seed
    )
    fits = _run_per_side(
        spark,
        sides,
        lambda vectors: select_lowest_cost(
            fit_kmeans(vectors, [k], iterations, starts, seed)[k]
        ),
    )
    members = union_with_label(
        "side",
        {side: assign_clusters(sides[side], fit.centres) for side, fit in fits.items()},
    )
    segments, *_ = outputs.write_all(
        segments=members.select(
            "side",
            "id",
            "n_ratings",
            cast_to_double("features"),
            "cluster_id",
            "sq_dist",
        ),
        centres=_build_centres_table(spark, fits),
        costs=create_small_df(
            spark,
            [(side, fit.cost) for side, fit in fits.items()],
            "side string, cost double",
        ),
    )
    return segments


def movie_segment_report_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    factor_iterations: int = 10,
    reg: float = 0.1,
    k: int = 5,
    iterations: int = 10,
    starts: int = 3,
    n_exemplars: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Fit movie clusters from rating files and report the titles and genres of the movies nearest each centre.

    Writes both factor tables, ``centres`` and ``exemplars``.
    """
    outputs = Outputs(spark, output_dir)
    movie_vectors = _fit_factors_from_files(
        data_dir, outputs, rank, factor_iterations, reg, seed
    )["movie"]
    fit = select_lowest_cost(
        fit_kmeans(movie_vectors, [k], iterations, starts, seed)[k]
    )
    members = assign_clusters(movie_vectors, fit.centres).withColumnRenamed(
        "id", "movie_id"
    )
    exemplars, _ = outputs.write_all(
        exemplars=_select_exemplars(members, data_dir, F.col("sq_dist"), n_exemplars),
        centres=create_small_df(spark, _centre_rows(fit), _CENTRES_SCHEMA),
    )
    return exemplars


def segment_count_sweep_from_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 50,
    factor_iterations: int = 10,
    reg: float = 0.1,
    ks: tuple[int, ...] = SEGMENT_COUNTS,
    iterations: int = 10,
    starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Fit factors from rating files and compare cluster counts by their held-out cost.

    Writes both factor tables and ``sweep``, which also holds the centres for every side and k.
    """
    outputs = Outputs(spark, output_dir)
    sides = _fit_factors_from_files(
        data_dir, outputs, rank, factor_iterations, reg, seed
    )
    return outputs.write(
        "sweep", _sweep_cluster_counts(spark, sides, ks, iterations, starts, seed)
    ).drop("centres")


def _fit_factors_from_files(
    data_dir: str, outputs: Outputs, rank: int, iterations: int, reg: float, seed: int
) -> dict[str, DataFrame]:
    ratings = stage_rating_files(data_dir, outputs)
    return fit_and_save(
        ratings, outputs, rank=rank, iterations=iterations, reg=reg, seed=seed
    ).model.sides


def _run_per_side(
    spark: SparkSession, sides: Mapping[str, DataFrame], work: Callable
) -> dict:
    return dict(
        zip(
            sides,
            run_concurrently(
                spark, *(partial(work, vectors) for vectors in sides.values())
            ),
        )
    )


def _assign_to_saved_centres(
    spark: SparkSession, sides: Mapping[str, DataFrame], centres_dir: str | None
) -> dict[str, DataFrame]:
    readers = (
        partial(existing_centres, vectors, centres_dir, side)
        for side, vectors in sides.items()
    )
    return {
        side: assign_clusters(sides[side], centres)
        for side, centres in zip(sides, run_concurrently(spark, *readers))
    }


def _build_centres_table(
    spark: SparkSession, fits: Mapping[str, Clustering]
) -> DataFrame:
    rows = [
        (side, *centre) for side, fit in fits.items() for centre in _centre_rows(fit)
    ]
    return create_small_df(spark, rows, f"side string, {_CENTRES_SCHEMA}")


def _centre_rows(clustering: Clustering) -> list[tuple]:
    cluster_stats = zip(
        clustering.centres.tolist(),
        clustering.sizes.tolist(),
        clustering.costs.tolist(),
    )
    return [(cluster_id, *stats) for cluster_id, stats in enumerate(cluster_stats)]


def _fit_segments(
    vectors: DataFrame,
    outputs: Outputs,
    k: int,
    iterations: int,
    starts: int,
    seed: int,
) -> DataFrame:
    spark = vectors.sparkSession
    candidate_fits = fit_kmeans(vectors, [k], iterations, starts, seed)[k]
    best_fit = select_lowest_cost(candidate_fits)
    costs = [
        (start_no, fit.cost, fit is best_fit)
        for start_no, fit in enumerate(candidate_fits, start=1)
    ]
    segments, *_ = outputs.write_all(
        segments=assign_clusters(vectors, best_fit.centres).drop("features"),
        centres=create_small_df(spark, _centre_rows(best_fit), _CENTRES_SCHEMA),
        start_costs=create_small_df(
            spark, costs, "start_no int, cost double, kept boolean"
        ),
    )
    return segments


def _sweep_cluster_counts(
    spark: SparkSession,
    sides: Mapping[str, DataFrame],
    ks: tuple,
    iterations: int,
    starts: int,
    seed: int,
) -> DataFrame:
    def sweep_side(vectors: DataFrame) -> list[tuple]:
        train, test = train_test_split(vectors, ["id"], seed=seed)
        fits = {
            k: select_lowest_cost(candidate_fits)
            for k, candidate_fits in fit_kmeans(
                train, ks, iterations, starts, seed
            ).items()
        }
        test_results = measure(test, [fit.centres for fit in fits.values()])
        n_test = test.count()
        return [
            (
                k,
                int(fit.sizes.sum()),
                n_test,
                fit.centres.tolist(),
                fit.cost,
                test_result.cost,
            )
            for (k, fit), test_result in zip(fits.items(), test_results)
        ]

    rows_by_side = _run_per_side(spark, sides, sweep_side)
    return create_small_df(
        spark,
        [(side, *row) for side, rows in rows_by_side.items() for row in rows],
        _SWEEP_SCHEMA,
    )


def _fit_deterministic_kmeans(
    vectors: DataFrame, k: int, iterations: int
) -> Clustering:
    return refine_centres(vectors, [lowest_id_centres(vectors, k)], iterations)[0]


def _assign_deterministic_clusters(
    spark: SparkSession, data_dir: str, side: str, k: int, iterations: int
) -> DataFrame:
    vectors = read_vectors(spark, data_dir, side)
    return assign_clusters(
        vectors, _fit_deterministic_kmeans(vectors, k, iterations).centres
    ).drop("features")


def _select_exemplars(
    members: DataFrame, data_dir: str, distance: Column, n_exemplars: int
) -> DataFrame:
    enriched = members.join(
        read_movie_details(members.sparkSession, data_dir), "movie_id"
    )
    nearest = top_k_per_group(
        enriched, ["cluster_id"], [distance, "movie_id"], n_exemplars
    )
    return nearest.select(
        "cluster_id", "rank", "movie_id", "title", "genres", "sq_dist"
    )
