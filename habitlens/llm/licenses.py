"""Detect license text in documents using k-gram matching and diagonal voting.

When a document contains a template, their shared k-grams all have the same position offset (diagonal). Inserting or
deleting a word shifts later matches to an adjacent diagonal. Each match votes for its diagonal, nearby diagonals are
merged into bands, and each band with enough votes is verified against the template by word-level edit distance.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.llm.columns import evaluate_once
from habitlens.llm.corpus import select_id_and_text
from habitlens.llm.license_templates import TEMPLATES, LicenseTemplate
from habitlens.runtime import broadcast_if_small, checkpoint, create_small_df

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"

# Encode each template word as one private-use character so that Spark's Levenshtein distance counts words.
_FIRST_SYMBOL_CODE_POINT = 0xF0000

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ("doc_id", "text_hash")

_TEMPLATE_SCHEMA = (
    "template string, label string, words array<string>, k int, max_edits int, min_votes int, "
    "symbols map<string, string>, spelled string"
)


def count_words(text: Column) -> Column:
    """Count words using the same tokenization as the license scan."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, k: int = 4
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``template``, ``label``, ``first_word``, ``n_words`` and ``score``.

    Word positions are zero-based and matching ignores ASCII case. The score is 1 minus the ratio of word edits to
    template words. Exact-match templates are reported at every occurrence, including overlapping ones. Fuzzy matches
    must retain at least 20% of the template's k-grams. Templates with fewer than ``k`` words use shorter n-grams.

    Null and empty texts produce no matches. Duplicate rows count once, and a null id is treated like any other id.
    """
    rows = [_build_template_row(template, k) for template in templates]
    templates_df = create_small_df(docs.sparkSession, rows, _TEMPLATE_SCHEMA)
    n_template_words = sum(len(row[2]) for row in rows)
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))

    sizes = sorted({row[3] for row in rows}) or [k]
    template_ngrams = _hash_ngrams(
        templates_df, sizes, "template", "k", "max_edits", "min_votes"
    ).filter(F.col("size") == F.col("k"))
    template_ngrams = template_ngrams.drop("size", "k").withColumnRenamed(
        "position", "template_position"
    )
    doc_ngrams = _hash_ngrams(
        texts.withColumn("words", _split_words(F.col("text"))), sizes, *_DOCUMENT_KEY
    )
    bands = checkpoint(
        _merge_diagonal_bands(
            doc_ngrams.join(
                broadcast_if_small(template_ngrams, n_template_words), "gram"
            )
        )
    )
    return _verify_bands(
        bands, texts, broadcast_if_small(templates_df, n_template_words)
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    )


def _build_template_row(template: LicenseTemplate, k: int) -> tuple:
    words = re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
    if not words or not 0 < template.min_score <= 1:
        raise ValueError(
            f"The template {template.name} needs a word and 0 < min_score <= 1."
        )
    size = k if len(words) >= k else min(len(words), 2)
    n_grams = len(words) - size + 1
    max_edits = math.floor(round(len(words) * (1 - template.min_score), 9))
    min_votes = max(n_grams - size * max_edits, math.ceil(n_grams / 5))
    symbols = {
        word: chr(_FIRST_SYMBOL_CODE_POINT + index)
        for index, word in enumerate(dict.fromkeys(words))
    }
    return (
        template.name,
        template.label,
        words,
        size,
        max_edits,
        min_votes,
        symbols,
        "".join(map(symbols.get, words)),
    )


def _hash_ngrams(df: DataFrame, sizes: Sequence[int], *keep_cols: str) -> DataFrame:
    """Hash the n-gram of each given size starting at each position in ``words``."""
    df = df.select(*keep_cols, "words", F.posexplode("words").alias("position", "word"))
    stack_args = []
    for size in sizes:
        ngram = (F.get("words", F.col("position") + offset) for offset in range(size))
        stack_args += [
            F.lit(size),
            F.when(F.col("position") + size <= F.size("words"), F.xxhash64(*ngram)),
        ]
    ngrams = df.select(
        *keep_cols,
        "position",
        F.stack(F.lit(len(sizes)), *stack_args).alias("size", "gram"),
    )
    return ngrams.filter(F.col("gram").isNotNull())


def _merge_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands and keep those with at least ``min_votes`` votes."""
    keys = [*_DOCUMENT_KEY, "template", "max_edits", "min_votes"]
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    diagonals = matches.groupBy(*keys, diagonal).agg(
        F.collect_set("template_position").alias("voters")
    )

    window = Window.partitionBy(*keys).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    diagonals = diagonals.withColumn("opens_band", gap > F.col("max_edits"))
    bands = diagonals.withColumn("band", F.count_if("opens_band").over(window)).groupBy(
        *keys, "band"
    )
    bands = bands.agg(
        F.sum(F.size("voters")).alias("votes"),
        F.min(F.struct(F.array_min("voters"), -F.size("voters"), "diagonal"))[
            "diagonal"
        ].alias("head_diagonal"),
        F.max(F.struct(F.array_max("voters"), F.size("voters"), "diagonal"))[
            "diagonal"
        ].alias("tail_diagonal"),
    )
    candidates = bands.filter(F.col("votes") >= F.col("min_votes"))
    return candidates.select(
        *_DOCUMENT_KEY, "template", "head_diagonal", "tail_diagonal"
    )


def _verify_bands(
    bands: DataFrame, texts: DataFrame, templates: DataFrame
) -> DataFrame:
    """Verify each band's span against its template by edit distance, tokenizing each document only once."""
    key = F.struct(*_DOCUMENT_KEY).alias("key")
    first_word = F.greatest("head_diagonal", F.lit(0))
    length = F.greatest(F.col("tail_diagonal") + F.size("words") - first_word, F.lit(0))
    span = F.struct("template", first_word.alias("first_word"), length.alias("length"))
    spans = (
        bands.join(templates, "template")
        .groupBy(key)
        .agg(F.collect_list(span).alias("spans"))
    )

    def extract_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda s: s.withField(
                "found", F.slice(words, s["first_word"] + 1, s["length"])
            ),
        )

    candidate_docs = texts.select(key, "text").join(
        broadcast_if_small(spans, bands.count()), "key"
    )
    candidates = candidate_docs.select(
        "key", F.inline(evaluate_once(_split_words(F.col("text")), extract_spans))
    ).join(templates, "template")
    encoded = F.array_join(
        F.transform("found", lambda word: F.try_element_at("symbols", word)), "", "?"
    )
    candidates = candidates.withColumn(
        "edits", F.levenshtein(encoded, "spelled")
    ).filter(F.col("edits") <= F.col("max_edits"))
    matches = candidates.select(
        "key",
        "template",
        "label",
        F.col("first_word").cast("long"),
        F.size("found").cast("long").alias("n_words"),
        (1 - F.col("edits") / F.size("words")).alias("score"),
    )
    return matches.distinct().select("key.doc_id", *matches.columns[1:])
