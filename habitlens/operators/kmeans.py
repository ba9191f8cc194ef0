"""Euclidean k-means over a ``features`` column, in double precision.

``pyspark.ml``'s KMeans does not accept initial centres and fits one model at a time. Here any number of
models share each pass over the vectors, so three initialisations for six values of k take as many passes as one.
Vectors are never shuffled; tasks emit only per-cluster sums and a few candidate centres.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED, uniform_draw
from habitlens.operators.arrays import (
    features_sorted_by_id,
    freeze_worker_gc,
    iter_slices,
    to_matrix,
)
from habitlens.runtime import cached

# Maximum number of centres sent to each task, across all models in a pass: 40 MB at 50 dimensions.
MAX_CENTRES = 100_000

# Maximum number of partial aggregates merged by one task, or by the driver in the final step.
_REDUCE_FAN_IN = 64

# Number of full passes that sample candidate initial centres, and candidates sampled per centre in each pass.
_SEEDING_PASSES = 3
_OVERSAMPLING_FACTOR = 3

# Greedy k-means++ trials per initialisation (the lowest-cost one is kept), and candidates evaluated per centre.
_POOL_TRIES = 3
_GREEDY_DRAWS = 8

# Well above the rounding error of a distance computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12

_DISTANCE_CHUNK_SIZE = 200_000


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with the count, sum of squared distances and mean of the vectors assigned to each.

    The mean of an empty cluster is its centre.
    """

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @property
    def cost(self) -> float | None:
        """The within-cluster sum of squares, or None if there are no centres."""
        return float(self.costs.sum()) if len(self.centres) else None


def assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and squared distance ``sq_dist``, breaking ties by lowest id."""

    @F.arrow_udf("cluster_id int, sq_dist double")
    def nearest_centre(features: pa.Array) -> pa.Array:
        labels, distances = _find_nearest_centres(to_matrix(features), centres)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster_id", "sq_dist"]
        )

    return vectors.withColumn("nearest", nearest_centre("features")).select(
        *vectors.columns, "nearest.*"
    )


def lowest_id_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Return the vectors with the ``k`` lowest ids (first column) as deterministic initial centres."""
    id_column = vectors.columns[0]
    return features_sorted_by_id(
        vectors.orderBy(id_column).limit(k).toArrow(), id_column
    )[1]


def measure(vectors: DataFrame, models: Sequence[np.ndarray]) -> list[Clustering]:
    """Compute per-cluster statistics for each set of centres in a single pass over the vectors."""
    return _compute_cluster_stats(vectors.select("features"), models)


def refine_centres(
    vectors: DataFrame,
    models: Sequence[np.ndarray],
    iterations: int,
    allow_empty: bool = True,
) -> list[Clustering]:
    """Run Lloyd's algorithm on each set of centres for ``iterations`` steps or until convergence.

    Unless ``allow_empty`` is set, an empty cluster is reseeded with a vector far from the other centres.
    """
    evaluate = measure if allow_empty else _reseed_empty_clusters
    with cached(vectors):
        states = evaluate(vectors, models)
        for _ in range(iterations):
            unconverged = [
                i
                for i, state in enumerate(states)
                if not np.array_equal(state.means, state.centres)
            ]
            for i, updated in zip(
                unconverged, evaluate(vectors, [states[i].means for i in unconverged])
            ):
                states[i] = updated
    return states


def fit_kmeans(
    vectors: DataFrame,
    ks: Sequence[int],
    iterations: int = 10,
    n_init: int = 3,
    seed: int = SEED,
) -> dict[int, list[Clustering]]:
    """Fit and return ``n_init`` clusterings for every ``k``. The first column of ``vectors`` must be an id.

    Each initialisation samples its centres from all vectors, so small, distant clusters are found at any table size.
    A model has fewer than ``k`` centres only if there are fewer than ``k`` distinct vectors.
    """
    if min(ks) < 1 or n_init < 1:
        raise ValueError("k and starts must be positive.")
    with cached(vectors):
        pools = measure(vectors, _seeding_candidates(vectors, max(ks), n_init, seed))
        initial_centres = [
            _cluster_candidates(
                pool.means, pool.sizes, k, np.random.default_rng([seed, k, init_idx])
            )
            for k in ks
            for init_idx, pool in enumerate(pools)
        ]
        fitted = refine_centres(vectors, initial_centres, iterations, allow_empty=False)
    return {k: fitted[i * n_init : (i + 1) * n_init] for i, k in enumerate(ks)}


def select_lowest_cost(clusterings: Sequence[Clustering]) -> Clustering:
    """Return the clustering with the lowest within-cluster sum of squares."""
    return min(clusterings, key=lambda clustering: clustering.costs.sum())


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return np.square(diffs, out=diffs).sum(axis=1)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Centres are compared by matrix product, falling back to direct distances for near ties.
    """
    sq_norms = np.square(centres).sum(axis=1, keepdims=True)
    partial_distances = sq_norms - 2 * centres @ points.T
    tolerance = _ROUNDING_TOLERANCE * (
        sq_norms.max() + np.einsum("ij,ij->i", points, points)
    )
    is_near_min = partial_distances <= partial_distances.min(axis=0) + tolerance
    labels = is_near_min.argmax(axis=0)
    near_ties = np.flatnonzero(is_near_min.sum(axis=0) > 1)
    if len(near_ties):
        labels[near_ties] = np.argmin(
            [_squared_distances(points[near_ties], centre) for centre in centres],
            axis=0,
        )
    return labels, _squared_distances(points, centres[labels])


def _cluster_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centre holding the count, cost and vector sum of its points, in that order."""
    totals = np.zeros((len(centres), points.shape[1] + 2))
    for chunk in iter_slices(
        len(points), max(_DISTANCE_CHUNK_SIZE // max(centres.shape), 64)
    ):
        labels, distances = _find_nearest_centres(points[chunk], centres)
        cluster_ids, inverse = np.unique(labels, return_inverse=True)
        totals[cluster_ids, 0] += np.bincount(inverse)
        totals[cluster_ids, 1] += np.bincount(inverse, distances)
        totals[cluster_ids, 2:] += (cluster_ids[:, None] == labels).astype(
            float
        ) @ points[chunk]
    return totals


def _compute_cluster_stats(
    points: DataFrame, models: Sequence[np.ndarray]
) -> list[Clustering]:
    n_centres = sum(len(centres) for centres in models)
    if not n_centres:
        return [
            Clustering(centres, np.zeros(0, int), np.zeros(0), centres)
            for centres in models
        ]
    if n_centres > MAX_CENTRES:
        raise ValueError(
            f"At most {MAX_CENTRES} centres can be sent to every task, not {n_centres}."
        )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["features"])
        return np.concatenate([_cluster_totals(matrix, centres) for centres in models])

    totals = _tree_aggregate(
        points, aggregate_batch, np.add, np.zeros((n_centres, models[0].shape[1] + 2))
    )
    states = []
    for centres, model_totals in zip(
        models, np.split(totals, np.cumsum([len(centres) for centres in models]))
    ):
        sizes = model_totals[:, :1]
        means = np.divide(
            model_totals[:, 2:], sizes, out=centres.copy(), where=sizes > 0
        )
        states.append(
            Clustering(centres, sizes[:, 0].astype(int), model_totals[:, 1], means)
        )
    return states


def _tree_aggregate(
    points: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    combine: Callable,
    zero_value: np.ndarray,
) -> np.ndarray:
    """Summarise each batch of points and merge the results, using a tree reduction if there are many partitions."""

    def reduce_to_batch(arrays):
        return pa.record_batch(
            {"numbers": [reduce(combine, arrays, zero_value).tobytes()]}
        )

    def decode_arrays(batches):
        rows = (row for batch in batches for row in batch["numbers"].to_pylist())
        return (np.frombuffer(row).reshape(zero_value.shape) for row in rows)

    def aggregate_partition(batches):
        freeze_worker_gc()
        yield reduce_to_batch(summarise(batch) for batch in batches if batch.num_rows)

    def merge_partials(batches):
        yield reduce_to_batch(decode_arrays(batches))

    partials = points.mapInArrow(aggregate_partition, "numbers binary")
    n_partitions = points.rdd.getNumPartitions()
    while n_partitions > _REDUCE_FAN_IN:
        n_partitions = math.ceil(n_partitions / _REDUCE_FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(
            merge_partials, "numbers binary"
        )
    return reduce(combine, decode_arrays(partials.toArrow().to_batches()), zero_value)


def _sample_by_squared_distance(
    vectors: DataFrame, models: Sequence[np.ndarray], n: int, *seeds: int
) -> list[np.ndarray]:
    """Sample up to ``n`` distinct non-centre vectors per model, weighted by squared distance to the nearest centre.

    Each vector's sampling key is that distance divided by an exponential variate derived from its id, and the top
    ``n`` keys are selected. This takes one pass for all models and is independent of partitioning and row order.
    """
    draws = F.array(
        *(
            uniform_draw(vectors.columns[0], *map(F.lit, (*seeds, i)))
            for i in range(len(models))
        )
    )

    def merge_top_n(*entries: np.ndarray) -> np.ndarray:
        merged = np.concatenate(entries, axis=1)
        return np.take_along_axis(
            merged, np.argsort(-merged[:, :, :1], axis=1)[:, :n], axis=1
        )

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        points, entries = to_matrix(batch["features"]), []
        for centres, uniform in zip(models, to_matrix(batch["chances"]).T):
            chunks = iter_slices(
                len(points), max(_DISTANCE_CHUNK_SIZE // max(centres.shape), 64)
            )
            keys = np.concatenate(
                [_find_nearest_centres(points[chunk], centres)[1] for chunk in chunks]
            ) / -np.log(uniform + 2**-60)
            top_indices = np.argsort(-keys)[:n]
            entries.append(np.column_stack([keys[top_indices], points[top_indices]]))
        return np.array(entries)

    zero_value = np.zeros((len(models), n, models[0].shape[1] + 1))
    samples = _tree_aggregate(
        vectors.select("features", draws.alias("chances")),
        sample_batch,
        merge_top_n,
        zero_value,
    )
    return [np.unique(entries[entries[:, 0] > 0, 1:], axis=0) for entries in samples]


def _seeding_candidates(
    vectors: DataFrame, k: int, n_init: int, seed: int
) -> list[np.ndarray]:
    """Sample a pool of candidate centres for each initialisation with k-means|| (Bahmani et al., 2012).

    Each pool has at least ``k`` distinct vectors, provided that many exist.
    """
    first_centres = to_matrix(
        vectors.orderBy(uniform_draw(vectors.columns[0], seed=seed))
        .limit(n_init)
        .toArrow()["features"]
    )
    if not len(first_centres):
        return [first_centres] * n_init
    pools = [
        first_centres[[init_idx % len(first_centres)]] for init_idx in range(n_init)
    ]
    for pass_no in count(1):
        samples = _sample_by_squared_distance(
            vectors, pools, _OVERSAMPLING_FACTOR * k, seed, pass_no
        )
        pools = [np.vstack(pair) for pair in zip(pools, samples)]
        if (
            not any(map(len, samples))
            or pass_no >= _SEEDING_PASSES
            and min(map(len, pools)) >= k
        ):
            return pools


def _reseed_empty_clusters(
    vectors: DataFrame, models: Sequence[np.ndarray]
) -> list[Clustering]:
    """Reseed empty clusters and return the statistics from :func:`measure`. Each reseeding lowers the cost."""
    states = measure(vectors, models)
    while to_reseed := [i for i, state in enumerate(states) if not state.sizes.all()]:
        non_empty = [states[i].centres[states[i].sizes > 0] for i in to_reseed]
        samples = _sample_by_squared_distance(
            vectors,
            non_empty,
            max(np.count_nonzero(states[i].sizes == 0) for i in to_reseed),
        )
        reseeded = [
            np.vstack(pair)[: len(models[i])]
            for i, *pair in zip(to_reseed, non_empty, samples)
        ]
        for i, state in zip(to_reseed, measure(vectors, reseeded)):
            states[i] = state
    return states


def _cluster_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute initial centres from candidates, each weighted by the number of vectors it represents."""
    if not len(candidates):
        return candidates
    trials = []
    for _ in range(_POOL_TRIES):
        labels, _ = _find_nearest_centres(
            candidates, _greedy_kmeans_plus_plus(candidates, weights, k, rng)
        )
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        trials.append(
            member_weights / member_weights.sum(axis=1, keepdims=True) @ candidates
        )
    return min(
        trials,
        key=lambda centres: weights @ _find_nearest_centres(candidates, centres)[1],
    )


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that lowers the cost most.
    """
    selected = [rng.choice(len(candidates), p=weights / weights.sum())]
    costs = weights * _squared_distances(candidates, candidates[selected[0]])
    while len(selected) < k and costs.any():
        sampled = rng.choice(len(candidates), _GREEDY_DRAWS, p=costs / costs.sum())
        trial_costs = [
            np.minimum(costs, weights * _squared_distances(candidates, candidates[i]))
            for i in sampled
        ]
        best = np.argmin(np.sum(trial_costs, axis=1))
        selected.append(sampled[best])
        costs = trial_costs[best]
    return candidates[selected]
