"""Rank item vectors by their dot product with query vectors within a Spark task.

Matrix multiplication is fast, but its rounding error depends on row position, so identical vectors may not tie.
It is therefore used only for comparisons outside the error margin. Near ties and all reported scores use
left-to-right summation, which gives the same result in every task and in Spark's own expressions.
"""

from collections.abc import Iterator

import numpy as np

from habitlens.operators.arrays import bounds_to_row_indices, run_bounds, iter_slices

# Well above the rounding error of a dot product, relative to the norms of its vectors.
_ROUNDING_TOLERANCE = 1e-12

# Number of values per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 200_000


def paired_dot(
    queries: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each ``queries[rows[i]]`` and ``items[columns[i]]``, summing left to right."""
    scores = np.empty(len(rows))
    for chunk in iter_slices(len(rows), 256):
        scores[chunk] = np.cumsum(queries[rows[chunk]] * items[columns[chunk]], axis=1)[
            :, -1
        ]
    return scores + 0.0


def top_k_pairs(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    excluded_pairs: tuple[np.ndarray, np.ndarray] | None = None,
    decimals: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` items per query as arrays of query rows, ranks, item rows and scores.

    Ties go to the lower item row. ``excluded_pairs`` holds the query rows (sorted ascending) and item rows of
    pairs to skip. If ``decimals`` is set, scores are rounded before comparison.
    """
    results = [(np.empty(0, int), np.empty(0, np.int32), np.empty(0, int), np.empty(0))]
    for chunk, approx_scores, margin in _iter_approx_scores(queries, items):
        if excluded_pairs is not None:
            start, stop = np.searchsorted(excluded_pairs[0], [chunk.start, chunk.stop])
            approx_scores[
                excluded_pairs[0][start:stop] - chunk.start,
                excluded_pairs[1][start:stop],
            ] = -np.inf
        threshold = (
            _kth_score_lower_bound(approx_scores, k)
            - margin
            - (0 if decimals is None else 10.0**-decimals)
        )
        rows, columns = _nonzero_indices(
            approx_scores >= np.maximum(threshold, np.finfo(float).min)[:, None]
        )
        rows += chunk.start
        scores = paired_dot(queries, rows, items, columns)
        order = np.lexsort(
            (-(scores if decimals is None else scores.round(decimals)), rows)
        )
        ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
            np.int32
        )
        top_indices = order[ranks <= k]
        results.append(
            (
                rows[top_indices],
                ranks[ranks <= k],
                columns[top_indices],
                scores[top_indices],
            )
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*results))


def iter_full_rankings(
    queries: np.ndarray, items: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query chunk's slice and, per query, all item row indices in descending score order."""
    for chunk, approx_scores, margin in _iter_approx_scores(queries, items):
        order = np.argsort(approx_scores, axis=1)[:, ::-1]
        approx_scores.sort(axis=1)
        is_near_tie = (np.diff(approx_scores, axis=1) <= margin[:, None])[:, ::-1]
        rows, positions = _nonzero_indices(
            np.pad(is_near_tie, ((0, 0), (1, 0)))
            | np.pad(is_near_tie, ((0, 0), (0, 1)))
        )
        columns = order[rows, positions]
        scores = paired_dot(queries[chunk], rows, items, columns)
        order[rows, positions] = columns[np.lexsort((columns, -scores, rows))]
        yield chunk, order


def count_ahead(
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    offsets: np.ndarray,
    target_ids: np.ndarray,
    target_scores: np.ndarray,
) -> np.ndarray:
    """Count the items that outrank each target, with either a higher score or an equal score and a lower id.

    The targets of query ``i`` are at ``offsets[i]:offsets[i + 1]``. They do not have to appear in ``item_ids``.
    """
    query_rows = bounds_to_row_indices(offsets)
    n_duplicates, n_earlier_duplicates = _count_duplicate_vectors(
        item_ids, items, target_ids
    )
    # All items tie for an all-zero query, so the number of lower ids is already its final count.
    n_ahead = np.searchsorted(item_ids, target_ids)
    pending_targets = np.flatnonzero(queries.any(axis=1)[query_rows])
    for chunk, approx_scores, margin in _iter_approx_scores(queries, items):
        targets = pending_targets[
            slice(*np.searchsorted(pending_targets, offsets[[chunk.start, chunk.stop]]))
        ]
        rows = query_rows[targets] - chunk.start
        lower_bounds = target_scores[targets] - margin[rows]
        upper_bounds = target_scores[targets] + margin[rows]
        sorted_scores = np.sort(approx_scores, axis=1)
        n_at_or_below = _rowwise_searchsorted(sorted_scores, rows, upper_bounds)
        n_ahead[targets] = len(items) - n_at_or_below + n_earlier_duplicates[targets]
        # Usually only a target's own duplicates fall within its error margin, so rescoring is rarely needed.
        next_lower = n_at_or_below - n_duplicates[targets] - 1
        for i in np.flatnonzero(
            (next_lower >= 0) & (sorted_scores[rows, next_lower] >= lower_bounds)
        ):
            target = targets[i]
            query_scores = approx_scores[rows[i]]
            near_ties = np.flatnonzero(
                (query_scores >= lower_bounds[i]) & (query_scores <= upper_bounds[i])
            )
            score_diffs = (
                paired_dot(
                    queries,
                    np.full(len(near_ties), query_rows[target]),
                    items,
                    near_ties,
                )
                - target_scores[target]
            )
            is_ahead = (score_diffs > 0) | (
                (score_diffs == 0) & (item_ids[near_ties] < target_ids[target])
            )
            n_ahead[target] = len(items) - n_at_or_below[i] + np.count_nonzero(is_ahead)
    return n_ahead


def _count_duplicate_vectors(
    item_ids: np.ndarray, items: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """For each id, count the items with an identical vector (itself included) and how many of them precede it.

    Both counts are 0 for ids that are not in ``item_ids``.
    """
    counts = np.zeros((2, len(ids)), int)
    is_item = np.isin(ids, item_ids)
    if is_item.any():
        vector_bytes = np.ascontiguousarray(items).view(f"V{items[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        offsets = run_bounds(vector_bytes[order])
        positions = np.argsort(order)[np.searchsorted(item_ids, ids[is_item])]
        groups = bounds_to_row_indices(offsets)[positions]
        counts[:, is_item] = np.diff(offsets)[groups], positions - offsets[groups]
    return counts


def _iter_approx_scores(
    queries: np.ndarray, items: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query chunk's slice, approximate scores and per-query error margins.

    All items tie for an all-zero query, so it gets placeholder scores that decrease with the item row index.
    """
    if not len(items):
        return
    margins = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(items, axis=1).max()
    )
    for chunk in iter_slices(len(queries), max(_CHUNK_SIZE // len(items), 32)):
        approx_scores = queries[chunk] @ items.T
        approx_scores[~queries[chunk].any(axis=1)] = -np.arange(len(items))
        yield chunk, approx_scores, margins[chunk]


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's ``k``-th highest score, using the ``k``-th highest group maximum."""
    n_groups = min(16 * k, scores.shape[1])
    grouped = scores[:, : scores.shape[1] // n_groups * n_groups].reshape(
        len(scores), -1, n_groups
    )
    return np.sort(grouped.max(axis=1), axis=1)[:, max(n_groups - k, 0)]


def _rowwise_searchsorted(
    sorted_matrix: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Count the entries of sorted row ``rows[i]`` that are at most ``values[i]``, using a vectorized binary search."""
    width = sorted_matrix.shape[1]
    counts = np.zeros(len(rows), int)
    for power in reversed(range(width.bit_length())):
        candidate_counts = np.minimum(counts + 2**power, width)
        counts = np.where(
            sorted_matrix.take(rows * width + candidate_counts - 1) <= values,
            candidate_counts,
            counts,
        )
    return counts


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
