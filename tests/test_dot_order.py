"""Test the task-local ranking functions against a brute-force sort, including duplicate and zero vectors."""

import numpy as np
import pytest

from habitlens.operators.dot_order import (
    top_k_pairs,
    count_ahead,
    paired_dot,
    iter_full_rankings,
)
from tests import brute_force


@pytest.fixture(params=[(5, 1), (40, 9), (150, 3001)], ids=str, scope="module")
def case(request):
    """Return query vectors, item vectors and the expected ranking of item indices for each query."""
    n_queries, n_items = request.param
    rng = np.random.default_rng(n_items)
    queries = rng.normal(size=(n_queries, 50)) * (rng.random((n_queries, 1)) > 0.1)
    pool = rng.normal(size=(n_items // 2 + 1, 50)) * (
        rng.random((n_items // 2 + 1, 1)) > 0.05
    )
    items = pool[rng.integers(len(pool), size=n_items)]
    return (
        queries,
        items,
        np.array(
            [
                brute_force.rank_movies(query, dict(enumerate(items)))
                for query in queries
            ]
        ),
    )


def test_top_k_pairs_skips_excluded_items(case):
    queries, items, rankings = case
    excluded = (
        np.random.default_rng(0).random(rankings.shape)
        < np.linspace(0, 1, len(queries))[:, None]
    )

    rows, ranks, columns, scores = top_k_pairs(queries, items, 4, np.nonzero(excluded))

    expected = [
        ranking[~excluded[row, ranking]][:4] for row, ranking in enumerate(rankings)
    ]
    assert list(zip(rows, ranks, columns)) == [
        (row, rank, column)
        for row, top_k in enumerate(expected)
        for rank, column in enumerate(top_k, start=1)
    ]
    assert scores.tolist() == [
        brute_force.dot(queries[row], items[column])
        for row, column in zip(rows, columns)
    ]


def test_full_rankings_match_brute_force(case):
    queries, items, rankings = case
    assert np.array_equal(
        np.concatenate([ranking for _, ranking in iter_full_rankings(queries, items)]),
        rankings,
    )


def test_count_ahead_sums_to_rank_across_blocks(case):
    queries, items, rankings = case
    positions = np.arange(0, len(items), 7)
    targets = rankings[:, positions].ravel()
    scores = paired_dot(
        queries, np.repeat(np.arange(len(queries)), len(positions)), items, targets
    )
    offsets = np.arange(len(queries) + 1) * len(positions)

    blocks = (np.arange(start, len(items), 2) for start in (0, 1))
    n_ahead = sum(
        count_ahead(queries, ids, items[ids], offsets, targets, scores)
        for ids in blocks
    )

    assert np.array_equal(n_ahead, np.tile(positions, len(queries)))
