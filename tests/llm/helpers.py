"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from habitlens.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block branch component count digest features fingerprint first fold ids kept key label locator n_tokens node origin
    path position row salt score size spans template tokens unit value weight words
""".split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def create_invalid_utf8_df(spark):
    """Create a DataFrame with one test document whose text is deliberately invalid UTF-8."""
    return spark.sql("SELECT 1L AS doc_id, string(x'6F6B20FF206F6B') AS text")


def random_words(n, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstuäé", k=rng.randint(2, 11))) for _ in range(n)
    ]


def random_text(n, seed=0):
    return " ".join(random_words(n, seed))


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long text, a duplicate row, and duplicate, null and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, random_text(60_000)),
        (5, "x" * 70_000),
        (6, "said twice"),
        (6, "said twice"),
        (7, "one id"),
        (7, "with two texts"),
        (None, "no id at all"),
        (-(2**63), "İstanbul ΟΔΟΣ 東京 🙂\x00"),
        (2**63 - 1, "the last"),
    ]


def normalize_rows(rows):
    return sorted(map(repr, map(tuple, rows)))
