"""Cosine nearest-neighbour search over a table of ids and vectors. Zero vectors are excluded."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED
from habitlens.functions.vectors import cosine, is_nonzero_vector
from habitlens.limits import MATRIX_ROWS
from habitlens.operators.arrays import (
    features_sorted_by_id,
    iter_slices,
    to_lists,
    to_matrix,
)
from habitlens.operators.block_search import MATCHES_SCHEMA, find_nearest_others
from habitlens.operators.kmeans import refine_centres
from habitlens.operators.recommend import lookup_vector
from habitlens.operators.relational import sample_rows, top_k_per_group, top_k_rows
from habitlens.operators.vector_search import (
    COSINE_DECIMALS,
    explode_buckets,
    hash_bucket,
    build_vector_search,
    search_tiles,
)
from habitlens.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    create_small_df,
)

_NEIGHBOUR_COLUMNS = ("id", "rank", "similar_id", "cosine")

# Number of sampled queries used to calibrate the probe count. Enough to estimate recall to about 1%.
_CALIBRATION_QUERIES = 400

# Below this cell size, the per-row overhead outweighs the computation saved.
_MIN_CELL_MEMBERS = 100
_CELL_ITERATIONS = 2


def find_similar(
    vectors: DataFrame, query_id: int, k: int, include_self: bool
) -> DataFrame:
    """Return the id, ``cosine`` and ``rank`` of the ``k`` vectors nearest to ``query_id``; empty for an unknown id."""
    id_column = vectors.columns[0]
    nonzero_vectors = vectors.filter(is_nonzero_vector("features"))
    candidates = (
        nonzero_vectors
        if include_self
        else nonzero_vectors.filter(F.col(id_column) != query_id)
    )
    scored = (
        candidates.withColumn("wanted", lookup_vector(nonzero_vectors, query_id))
        .filter(F.col("wanted").isNotNull())
        .select(id_column, cosine("wanted", "features").alias("cosine"))
    )
    return top_k_rows(scored, [F.round("cosine", COSINE_DECIMALS).desc(), id_column], k)


def nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return each vector's exact ``k`` nearest neighbours, excluding itself, as ``id, rank, similar_id, cosine``."""
    nonzero_vectors = vectors.filter(is_nonzero_vector("features"))
    return (
        build_vector_search(nonzero_vectors)
        .nearest_others(nonzero_vectors, k)
        .toDF(*_NEIGHBOUR_COLUMNS)
    )


def approximate_neighbours(vectors: DataFrame, k: int, recall: float) -> DataFrame:
    """Approximate :func:`nearest_neighbours` at a target ``recall``. The returned cosines are exact.

    Normalised vectors are clustered into the cells of an inverted file (IVF) index, and each vector probes only
    its nearest cells. The required probe count depends on the data, so it is calibrated on a sample.
    """
    directions = checkpoint(
        vectors.toDF("id", "features")
        .filter(is_nonzero_vector("features"))
        .withColumn("features", _l2_normalise("features"))
    )
    if directions.isEmpty():
        return nearest_neighbours(directions, k)

    # Duplicate vectors tie, so only the first k + 1 can appear in a result: k neighbours plus the query itself.
    members = top_k_per_group(
        directions, [F.xxhash64("features"), "features"], ["id"], k + 1
    ).drop("rank")
    (members, centres, cell_sizes), exact_pairs = run_concurrently(
        vectors.sparkSession,
        partial(_build_ivf_index, members),
        partial(_sample_exact_neighbours, directions, k),
    )
    n_probes = _estimate_probe_count(exact_pairs, centres, recall)
    probes = checkpoint(
        directions.withColumn(
            "cells", _nearest_cells(centres, cell_sizes, n_probes, k + 1)
        )
    )
    queries = probes.select(
        F.col("id").alias("query_id"), "features", F.explode("cells").alias("cell")
    )
    items = members.toDF("item_id", "features").withColumn(
        "cell", F.explode(_nearest_cells(centres, cell_sizes, 1, 0))
    )
    matches = _search_cells(queries, items, cell_sizes, k)
    return top_k_per_group(matches, ["query_id"], [F.desc("score"), "item_id"], k).toDF(
        *_NEIGHBOUR_COLUMNS
    )


def _l2_normalise(vector: str) -> Column:
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda squared_norm: F.transform(vector, lambda x: x / F.sqrt(squared_norm)),
    )


def _build_ivf_index(members: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the checkpointed members and their cells' centres and sizes. Dense regions get more centres."""
    members = checkpoint(members)
    n_members = members.count()
    n_cells = math.ceil(min(math.sqrt(n_members) / 4, n_members / _MIN_CELL_MEMBERS))
    _, initial_centres = features_sorted_by_id(
        sample_rows(members, n_cells, ["id"]).toArrow(), "id"
    )
    (cells,) = refine_centres(
        members, [np.unique(initial_centres, axis=0)], _CELL_ITERATIONS
    )
    return members, cells.centres[cells.sizes > 0], cells.sizes[cells.sizes > 0]


def _sample_exact_neighbours(directions: DataFrame, k: int) -> pa.Table:
    """Pair each vector in a bounded sample (``own``) with each of its exact neighbours (``features``)."""
    # Use a different seed from the index: sampling its initial centres would overestimate recall.
    sample = checkpoint(sample_rows(directions, _CALIBRATION_QUERIES, ["id"], SEED + 1))
    matches = (
        build_vector_search(sample)
        .best_queries(directions, k + 1)
        .filter("query_id != item_id")
    )
    pairs = matches.join(sample.toDF("item_id", "own"), "item_id").select(
        F.col("query_id").alias("id"), "own"
    )
    return directions.join(
        broadcast_if_small(pairs, _CALIBRATION_QUERIES * (k + 1)), "id"
    ).toArrow()


def _cell_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to all centres, omitting each point's constant squared-norm term."""
    return np.square(centres).sum(axis=1) - 2 * points @ centres.T


def _estimate_probe_count(
    exact_pairs: pa.Table, centres: np.ndarray, recall: float
) -> int:
    """Return the number of cells to probe to reach the target ``recall`` on the sample."""
    queries = to_matrix(exact_pairs["own"])
    neighbours = to_matrix(exact_pairs["features"])
    cell_ranks = []
    for chunk in iter_slices(len(queries), 256):
        distances = _cell_distances(queries[chunk], centres)
        neighbour_cells = _cell_distances(neighbours[chunk], centres).argmin(
            axis=1, keepdims=True
        )
        cell_ranks.extend(
            (distances <= np.take_along_axis(distances, neighbour_cells, axis=1)).sum(
                axis=1
            )
        )
    return int(np.quantile(cell_ranks or [1], recall, method="higher"))


def _nearest_cells(
    centres: np.ndarray, cell_sizes: np.ndarray, min_cells: int, min_members: int
) -> Column:
    """Select the ``min_cells`` cells nearest to ``features``, adding more until they contain ``min_members``."""
    max_cells = min(max(min_cells, min_members), len(centres))

    @F.arrow_udf("array<int>")
    def nearest_cells(features: pa.Array) -> pa.Array:
        points, results = to_matrix(features), []
        for chunk in iter_slices(len(points), 256):
            distances = _cell_distances(points[chunk], centres)
            order = np.argpartition(distances, max_cells - 1, axis=1)[:, :max_cells]
            order = np.take_along_axis(
                order,
                np.take_along_axis(distances, order, axis=1).argsort(axis=1),
                axis=1,
            )
            preceding_members = np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order]
            mask = (preceding_members < min_members) | (
                np.arange(order.shape[1]) < min_cells
            )
            results.append(
                to_lists(
                    np.append(0, np.cumsum(mask.sum(axis=1))),
                    order[mask].astype(np.int32),
                )
            )
        return pa.concat_arrays(results)

    return nearest_cells("features")


def _search_cells(
    queries: DataFrame, items: DataFrame, cell_sizes: np.ndarray, k: int
) -> DataFrame:
    """Search each cell exhaustively, splitting cells with many members or queries into multiple tiles."""
    spark = queries.sparkSession
    tile_size = MATRIX_ROWS.of(spark)
    query_counts = dict(queries.groupBy("cell").count().collect())
    tile_counts = create_small_df(
        spark,
        [
            (cell, math.ceil(n / tile_size), math.ceil(cell_sizes[cell] / tile_size))
            for cell, n in query_counts.items()
        ],
        "cell int, n_buckets int, n_blocks int",
    )

    def assign_tiles(df: DataFrame, bucket: Column, block: Column) -> DataFrame:
        with_tile_counts = df.join(
            broadcast_if_small(tile_counts, len(query_counts)), "cell"
        )
        return with_tile_counts.select(
            *df.columns, bucket.alias("bucket"), block.alias("block")
        )

    return search_tiles(
        assign_tiles(
            queries,
            hash_bucket("query_id", F.col("n_buckets")),
            explode_buckets(F.col("n_blocks")),
        ),
        assign_tiles(
            items,
            explode_buckets(F.col("n_buckets")),
            hash_bucket("item_id", F.col("n_blocks")),
        ),
        ["cell", "bucket", "block"],
        partial(find_nearest_others, k=k),
        MATCHES_SCHEMA,
    )
