"""Brute-force reference implementations of the operators, using in-memory Python objects."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def dot(left, right):
    total = 0.0
    for x, y in zip(left, right, strict=True):
        total += float(x) * float(y)
    return total


def rank_movies(user_vector, movies):
    """Return movie ids sorted by descending dot product, breaking ties by ascending id."""
    ids = np.array(sorted(movies))
    scores = np.cumsum(
        np.array([movies[movie] for movie in ids]) * user_vector, axis=1
    )[:, -1]
    return ids[np.argsort(-scores, kind="stable")].tolist()


def average_precision(ranked, relevant, k=None):
    hit_ranks = [
        rank for rank, movie in enumerate(ranked[:k], start=1) if movie in relevant
    ]
    return sum(hits / rank for hits, rank in enumerate(hit_ranks, start=1)) / min(
        len(relevant), k or math.inf
    )


def finite_ratings(table):
    rows = zip(*table.select(["user_id", "movie_id", "rating"]).to_pydict().values())
    return [row for row in rows if row[2] is not None and math.isfinite(row[2])]


def rmse(ratings, users, movies):
    return math.sqrt(
        np.mean(
            [
                (rating - users[user] @ movies[movie]) ** 2
                for user, movie, rating in ratings
            ]
        )
    )


def relative_rmse(ratings, users, movies):
    return rmse(ratings, users, movies) / np.std([rating for _, _, rating in ratings])


def solve_ridge(observations, fixed_vectors, reg):
    """Solve a ridge regression per key from ``(key, fixed vector id, target)`` rows."""
    grouped = defaultdict(list)
    for key, fixed_id, target in observations:
        grouped[key].append([*fixed_vectors[fixed_id], target])
    solutions = {}
    for key, rows in grouped.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        solutions[key] = np.linalg.solve(
            x.T @ x + reg * len(rows) * np.eye(x.shape[1]), x.T @ y
        )
    return solutions


def find_nearest_centres(points, centres):
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = np.square(np.array(points)[:, None, :] - np.array(centres)).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def scatter(points):
    return np.square(np.array(points) - np.mean(points, axis=0)).sum()


def is_in_train_split(*keys):
    return (
        int(hashlib.md5(":".join(map(str, (123, *keys))).encode()).hexdigest()[:8], 16)
        / 2**32
        < 0.6
    )


def decision_path(nodes, features):
    """Return the node ids on an example's root-to-leaf path, given node table rows keyed by id."""
    path = [1]
    while (node := nodes[path[-1]])["feature_no"] is not None:
        path.append(2 * path[-1] + (features[node["feature_no"]] > node["threshold"]))
    return path


def balanced_accuracy(rows):
    confusion = Counter((row.label, row.prediction) for row in rows)
    return (
        sum(
            confusion[label, label] / (confusion[label, 0] + confusion[label, 1])
            for label in (0, 1)
        )
        / 2
    )


def basket_starts(timestamps, limit):
    """Return the earliest timestamp, then each first timestamp at least ``limit`` after the previous basket start."""
    starts, remaining = [], sorted(timestamps)
    while remaining:
        starts.append(remaining[0])
        remaining = [ts for ts in remaining if ts - starts[-1] >= limit]
    return starts


def itemset_counts(baskets):
    subsets_by_size = (
        combinations(sorted(basket), size)
        for basket in baskets
        for size in range(1, len(basket) + 1)
    )
    return Counter(subset for subsets in subsets_by_size for subset in subsets)
