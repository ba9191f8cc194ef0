"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from habitlens.llm.fingerprints import OrderMinHash, fingerprint_documents
from habitlens.runtime import create_small_df
from tests.helpers import get_query_plan
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
)


def likeness(spark, pairs, hasher=OrderMinHash(n_tuples=512)):
    fingerprints = (hasher.fingerprint(F.col(column)) for column in ("one", "other"))
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    return [row[0] for row in pairs_df.select(hasher.likeness(*fingerprints)).collect()]


def test_tuples_contain_lowest_ranked_kmer_occurrences_in_text_order(spark):
    words = random.Random(0).choices("abc", k=60)
    hasher = OrderMinHash(tuple_size=3, n_tuples=8)
    kmer_counts, occurrences = Counter(), []
    for position, kmer in enumerate(zip(words, words[1:])):
        occurrences.append((position, *kmer, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    hashed_df = create_small_df(
        spark, occurrences, "position int, a string, b string, occurrence int"
    ).selectExpr(
        "position", "bigint(hash(a, b)) AS kmer", "hash(0, kmer, occurrence) AS rank"
    )
    rows, tuples = hashed_df.collect(), []
    for origin in range(0, 2**32, 2**32 // 8):
        lowest_ranked = sorted(((row.rank - origin) % 2**32, row) for row in rows)[:3]
        tuples.append(([row.kmer for row in sorted(row for _, row in lowest_ranked)],))
    digests = (
        create_small_df(spark, tuples, "kmers array<long>")
        .select(F.xxhash64("kmers"))
        .collect()
    )

    (actual,) = fingerprint_documents(
        create_documents_df(spark, [(1, " ".join(words))]), hasher
    ).collect()
    assert actual.fingerprint == "".join(
        f"{digest % 2**64 >> 32:08x}" for (digest,) in digests
    )


def test_similarity_decreases_with_fraction_of_text_replaced(spark):
    words = random_words(2000)
    replacements = random_words(2000, seed=1)
    fractions = [0, 0.1, 0.5, 1]
    pairs = [
        (
            " ".join(words),
            " ".join(replacements[: int(2000 * f)] + words[int(2000 * f) :]),
        )
        for f in fractions
    ]
    assert likeness(spark, pairs) == pytest.approx(
        [(1 - f) / (1 + f) for f in fractions], abs=0.07
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = random_text(1000)
    second = random_text(1000, seed=1)
    swapped, repeated = likeness(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    assert swapped == pytest.approx(0.5**0.5, abs=0.07)
    assert repeated == pytest.approx(0.25, abs=0.07)


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x5200)))
    assert likeness(spark, [(text, text[:-10])])[0] > 0.9


def test_edge_case_rows_get_full_length_fingerprints_without_udf_or_shuffle(spark):
    result_df = fingerprint_documents(create_documents_df(spark, make_edge_case_rows()))
    fingerprints = [row.fingerprint for row in result_df.collect()]

    assert [len(fingerprint) for fingerprint in fingerprints] == [512] * len(
        make_edge_case_rows()
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[5] == fingerprints[6]
    )
    assert len(set(fingerprints)) == len(fingerprints) - 3
    assert not any(
        node in get_query_plan(result_df) for node in ("Exchange", "Python", "InArrow")
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
