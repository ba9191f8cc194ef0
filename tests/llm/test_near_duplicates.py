"""Test the Chosen Path similarity join and connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from habitlens.llm import jobs, near_duplicates
from habitlens.llm.chosen_path import N_TOKENS, ForestConfig
from habitlens.llm.components import EDGE_SCHEMA, connected_components
from habitlens.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from habitlens.llm.scratch import Scratch
from habitlens.llm.shingles import intersection_sizes, minhash_signatures, shingle_sets
from habitlens.runtime import create_small_df
from tests.helpers import read
from tests.llm.helpers import (
    create_documents_df,
    normalize_rows,
    make_edge_case_rows,
    random_text,
    random_words,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(sets, edges).items()
    )


def replace_random_words(words, n_edits, rng):
    positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


def test_corpus_components_match_brute_force(spark, small_dir):
    rows = zip(
        *read(small_dir, "documents").select(["doc_id", "text"]).to_pydict().values()
    )
    assert sorted(
        jobs.near_duplicate_report(spark, small_dir).collect()
    ) == brute_force_near_duplicates(rows, 85)


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(0)
    base_words = random_words(140)
    chain_words = random_words(400, seed=1)
    texts = [
        replace_random_words(base_words, rng.choice([1, 1, 2, 3]), rng)
        for _ in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{random_text(60, seed=2)} {random_text(rng.randint(3, 30), seed=10 + n)}"
        for n in range(150)
    ]
    for n in range(60):
        words = random_words(104, seed=1000 + n)
        texts += [" ".join(words), " ".join(words[: 89 - n % 2])]
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))

    components_df = near_duplicate_components(
        create_documents_df(spark, rows), ForestConfig(0.85, leaf_size=8)
    )

    assert sorted(components_df.collect()) == brute_force_near_duplicates(rows, 85)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rows = [
        (n, f"{random_text(130)} {random_text(20, seed=1 + n)}") for n in range(600)
    ]
    candidate_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirmed_links_spy(groups, *args):
        candidate_counts.append(groups.measured["n_members"])
        return original_confirmed_links(groups, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    assert (
        near_duplicate_components(
            create_documents_df(spark, rows), ForestConfig(0.85, leaf_size=8)
        )
        .filter("not kept")
        .isEmpty()
    )
    assert sum(candidate_counts) < 5 * len(rows)


@pytest.mark.usefixtures("nothing_fits")
def test_edge_case_rows_are_deduplicated_only_by_word_shingles(spark):
    long_text = dict(make_edge_case_rows())[4]
    duplicate_rows = [
        (10, "SAID\t twice"),
        (11, "With two  texts"),
        (12, f"{long_text} more"),
    ]
    expected_rows = [
        *make_edge_case_rows(),
        (13, "no id at all"),
        (14, "twice said"),
        (15, "said twice"),
    ]
    docs_df = create_documents_df(spark, expected_rows + duplicate_rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert normalize_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalize_rows(expected_rows)


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_long_path_and_star_centered_on_max_id(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(300, 400)
    ]
    with Scratch(spark) as scratch:
        actual = connected_components(
            create_small_df(spark, edges * 2, EDGE_SCHEMA), scratch
        ).rows.collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_hashed_shingle_intersection_sizes_match_exact_sets():
    rng = random.Random(0)
    texts = [
        "",
        "a",
        "a a",
        "a a a a a a a",
        *(" ".join(rng.choices(["a", "B", "b\x00"], k=n)) for n in range(40)),
    ]
    expected = [
        [len(shingles(left) & shingles(right)) for right in texts] for left in texts
    ]
    assert intersection_sizes(shingle_sets(pa.array(texts), 5)).tolist() == expected


def test_minhash_values_collide_independently_with_jaccard_probability():
    originals = [random_words(104, seed) for seed in range(2000)]
    full, truncated = (
        shingle_sets(pa.array([" ".join(words[:n]) for words in originals]), 5)
        for n in (104, 89)
    )
    n_equal = (
        minhash_signatures(full, N_TOKENS, 0)
        == minhash_signatures(truncated, N_TOKENS, 0)
    ).sum(axis=1)
    assert n_equal.mean() == pytest.approx(0.85 * N_TOKENS, abs=0.5)
    assert n_equal.std() == pytest.approx(np.sqrt(N_TOKENS * 0.85 * 0.15), rel=0.1)
    assert n_equal.min() >= ForestConfig(0.85).min_equal_tokens


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(0.8, recall=0.9).n_trees < ForestConfig(0.8, recall=0.999).n_trees
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(0.8, recall=1)
