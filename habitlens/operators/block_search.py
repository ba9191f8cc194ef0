"""Per-task vector search kernels that evaluate a table of queries against one block of items."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from habitlens.operators.arrays import (
    features_sorted_by_id,
    from_lists,
    from_matrix,
    bounds_to_row_indices,
    to_lists,
    to_matrix,
    l2_normalise_rows,
)
from habitlens.operators.dot_order import (
    top_k_pairs,
    count_ahead,
    paired_dot,
    iter_full_rankings,
)

# Takes queries with ``query_id`` and ``features``, and a block's ids and vectors sorted by id. Yields column dicts.
BlockSearch = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[dict]]

MATCHES_SCHEMA = "query_id bigint, rank int, item_id bigint, score double"
RANKED_ITEMS_SCHEMA = "query_id bigint, item_ids array<bigint>, scores array<double>"
RANKS_SCHEMA = "query_id bigint, n_pairs bigint, ranks array<bigint>"
COUNTS_AHEAD_SCHEMA = "query_id bigint, item_id bigint, ahead bigint"


def find_best_items(
    queries: pa.Table, item_ids: np.ndarray, items: np.ndarray, k: int
) -> Iterator[dict]:
    """Yield each query's top ``k`` items by dot product, as ``MATCHES_SCHEMA``.

    Items listed in the query's optional ``item_ids`` column are excluded.
    """
    excluded_pairs = None
    if "item_ids" in queries.column_names:
        offsets, excluded_ids = from_lists(queries["item_ids"])
        excluded_pairs = _resolve_item_rows(
            bounds_to_row_indices(offsets), excluded_ids, item_ids
        )
    rows, ranks, columns, scores = top_k_pairs(
        to_matrix(queries["features"]), items, k, excluded_pairs
    )
    query_ids = queries["query_id"].to_numpy()
    yield {
        "query_id": query_ids[rows],
        "rank": ranks,
        "item_id": item_ids[columns],
        "score": scores,
    }


def find_nearest_others(
    queries: pa.Table,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
    decimals: int | None = None,
) -> Iterator[dict]:
    """Yield each query's top ``k`` items by cosine similarity, excluding self-matches, as ``MATCHES_SCHEMA``."""
    query_ids = queries["query_id"].to_numpy()
    self_pairs = _resolve_item_rows(np.arange(len(query_ids)), query_ids, item_ids)
    unit_vectors = l2_normalise_rows(to_matrix(queries["features"]))
    rows, ranks, columns, scores = top_k_pairs(
        unit_vectors, l2_normalise_rows(items), k, self_pairs, decimals
    )
    yield {
        "query_id": query_ids[rows],
        "rank": ranks,
        "item_id": item_ids[columns],
        "score": scores,
    }


def find_best_queries(
    queries: pa.Table, item_ids: np.ndarray, items: np.ndarray, k: int
) -> Iterator[dict]:
    """Yield each item's top ``k`` among the given queries by dot product, as ``MATCHES_SCHEMA``."""
    query_ids, vectors = features_sorted_by_id(queries, "query_id")
    rows, ranks, columns, scores = top_k_pairs(items, vectors, k)
    yield {
        "query_id": query_ids[columns],
        "rank": ranks,
        "item_id": item_ids[rows],
        "score": scores,
    }


def order_items(
    queries: pa.Table, item_ids: np.ndarray, items: np.ndarray, all_scores: bool
) -> Iterator[dict]:
    """Yield all items for each query in descending score order, as ``RANKED_ITEMS_SCHEMA``.

    Only the first and last scores are included unless ``all_scores`` is set.
    """
    query_ids = queries["query_id"].to_numpy()
    vectors = to_matrix(queries["features"])
    empty_rankings = [(slice(None), np.empty((len(query_ids), 0), int))]
    for chunk, order in (
        iter_full_rankings(vectors, items) if len(items) else empty_rankings
    ):
        to_score = order if all_scores or not len(items) else order[:, [0, -1]]
        scores = paired_dot(
            vectors[chunk],
            np.indices(to_score.shape)[0].ravel(),
            items,
            to_score.ravel(),
        )
        yield {
            "query_id": query_ids[chunk],
            "item_ids": from_matrix(item_ids[order]),
            "scores": from_matrix(scores.reshape(to_score.shape)),
        }


def rank_listed_items(
    queries: pa.Table, item_ids: np.ndarray, items: np.ndarray
) -> Iterator[dict]:
    """Yield the ranks of each query's ``item_ids``, as ``RANKS_SCHEMA``. All listed items must be in the block."""
    vectors = to_matrix(queries["features"])
    offsets, target_ids = from_lists(queries["item_ids"])
    scores = paired_dot(
        vectors,
        bounds_to_row_indices(offsets),
        items,
        np.searchsorted(item_ids, target_ids),
    )
    ranks = count_ahead(vectors, item_ids, items, offsets, target_ids, scores) + 1
    yield {
        "query_id": queries["query_id"],
        "n_pairs": queries["n_pairs"],
        "ranks": to_lists(offsets, ranks),
    }


def count_items_ahead(
    queries: pa.Table, item_ids: np.ndarray, items: np.ndarray
) -> Iterator[dict]:
    """Count the items in the block that outrank each of a query's ``item_ids``, given their ``scores``.

    The output follows ``COUNTS_AHEAD_SCHEMA``.
    """
    offsets, target_ids = from_lists(queries["item_ids"])
    _, scores = from_lists(queries["scores"])
    n_ahead = count_ahead(
        to_matrix(queries["features"]), item_ids, items, offsets, target_ids, scores
    )
    yield {
        "query_id": queries["query_id"].to_numpy()[bounds_to_row_indices(offsets)],
        "item_id": target_ids,
        "ahead": n_ahead,
    }


def _resolve_item_rows(
    query_rows: np.ndarray, ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map (query row, item id) pairs to (query row, item row) pairs, dropping ids that are not in this block."""
    in_block = np.isin(ids, item_ids)
    return query_rows[in_block], np.searchsorted(item_ids, ids[in_block])
