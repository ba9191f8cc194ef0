"""Generate labelled synthetic examples for training the secret tagger on unlabelled corpora.

Real secrets must not be stored as training data. Instead, random strings in common credential formats are injected
into corpus passages, along with similar-looking non-secrets (hard negatives). None of them is a real credential.
"""

import random
import uuid
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.corpus import select_id_and_valid_utf8
from habitlens.llm.secret_features import FILE_KINDS
from habitlens.operators.relational import sample_rows

_PASSAGE_CHARS = 1200
_EXAMPLES_PER_PASSAGE = 5
_DEFAULT_PASSAGE = "The service reads its settings at the start, and it is up to the operator to keep them in order."

_ALNUM = ascii_letters + digits
_HEX = digits + "abcdef"

# The public formats of common access keys: prefix, alphabet and length of the random part.
_KEY_FORMATS = (
    ("ghp_", _ALNUM, 36),
    ("glpat-", _ALNUM + "_-", 20),
    ("AKIA", ascii_uppercase + digits, 16),
    ("AIza", _ALNUM + "_-", 35),
    ("sk_live_", _ALNUM, 24),
    ("sk-", _ALNUM, 48),
    ("xoxb-", _ALNUM + "-", 40),
    ("npm_", _ALNUM, 36),
    ("eyJ", _ALNUM + "_-.", 90),
)
_SECRET_NAMES = "password passwd pwd secret token api_key apikey access_key private_key client_secret auth".split()
_NON_SECRET_NAMES = "commit sha256 checksum id request_id version host email url name phone order class digest".split()
_NAME_PREFIXES = ("", "", "", "db_", "app.", "service_")
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}';",
    "--{} {}",
    "the {} is {}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db.example.com/main",
)
_PLACEHOLDERS = (
    "${SECRET}",
    "<your-key>",
    "None",
    "required",
    "expired",
    "os.environ",
    "********",
    "get_token()",
)

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` short texts with a ``path`` and secret ``spans`` as code point offsets.

    Passages come from the start of randomly sampled documents. Long words that mix letters and digits are removed
    because they may be unlabelled secrets. A default sentence is used as a fallback if there are too few documents.
    """
    n_passages = max(n_examples // _EXAMPLES_PER_PASSAGE, 1)
    passages = select_id_and_valid_utf8(docs).select(
        "doc_id", F.substring("text", 1, _PASSAGE_CHARS).alias("passage")
    )
    sampled = sample_rows(passages, n_passages, ["doc_id"], seed).withColumn(
        "is_spare", F.lit(False)
    )
    fallback = docs.sparkSession.range(n_passages).select(
        "id", F.lit(_DEFAULT_PASSAGE), F.lit(True)
    )
    selected = sampled.union(fallback).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "passage")
    )
    selected = selected.orderBy("is_spare", "draw").limit(n_passages)
    selected = selected.withColumn(
        "passage", F.regexp_replace("passage", r"\b(?=\w*\d)(?=\w*[A-Za-z])\w{8,}", "")
    )
    return selected.mapInArrow(
        _generate_example_batches,
        "text string, path string, spans array<struct<start int, end int>>",
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"text": pa.string(), "path": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
    )
    for batch in batches:
        examples = []
        for index, row in enumerate(batch.to_pylist()):
            rng = random.Random(row["draw"] + index)
            examples += [
                _generate_example(rng, row["passage"].split(" "))
                for _ in range(_EXAMPLES_PER_PASSAGE)
            ]
        yield pa.RecordBatch.from_pylist(examples, schema)


def _generate_example(rng: random.Random, words: list[str]) -> dict:
    """Generate 1-3 statements, one per line for config or code files, otherwise embedded in the passage text."""
    file_kind = rng.choice([None, None, *FILE_KINDS])
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        if file_kind is None:
            start = rng.randrange(len(words))
            text += " ".join(words[start : start + rng.randint(0, 14)]) + " "
        has_secret = file_kind != "checksums" and rng.random() < 0.55
        template, value = (
            _random_secret_statement(rng)
            if has_secret
            else _random_non_secret_statement(rng, file_kind)
        )
        prefix, suffix = template.split("{}")
        if has_secret:
            spans.append(
                {"start": len(text + prefix), "end": len(text + prefix + value)}
            )
        text += (
            prefix
            + value
            + suffix
            + ("\n" if file_kind else rng.choice([" ", " ", ". ", ", ", "\n"]))
        )
    has_path = file_kind == "checksums" or file_kind and rng.random() < 0.5
    return {
        "text": text,
        "path": f"file.{rng.choice(FILE_KINDS[file_kind])}" if has_path else None,
        "spans": spans,
    }


def _random_text(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_assignment(rng: random.Random, names: list[str]) -> str:
    name = rng.choice(_NAME_PREFIXES) + rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()]), "{}"
    )


def _random_secret_statement(rng: random.Random) -> tuple[str, str]:
    """Return a (template, secret) pair. Known key formats can appear anywhere; other values need a secret context."""
    prefix, alphabet, length = rng.choice(_KEY_FORMATS)
    key = prefix + _random_text(rng, alphabet, length - 1) + rng.choice(alphabet[:26])
    if rng.random() < 0.3:
        return (
            rng.choice(
                ["{}", "{}", '"{}"', "({})", _random_assignment(rng, _NON_SECRET_NAMES)]
            ),
            key,
        )
    values = (
        key,
        _random_text(rng, _HEX, 24, 64),
        _random_text(rng, _ALNUM, 10, 44),
        _random_text(rng, _ALNUM, 1)
        + _random_text(rng, _ALNUM + "+/", 20, 60)
        + rng.choice(["", "=", "=="]),
        _random_text(rng, _ALNUM, 4, 9)
        + rng.choice("!#$%&*")
        + _random_text(rng, _ALNUM, 3, 9),
        _random_text(rng, ascii_lowercase, 5, 9) + _random_text(rng, digits, 1, 4),
    )
    template = (
        rng.choice(_SECRET_CONTEXT_TEMPLATES)
        if rng.random() < 0.2
        else _random_assignment(rng, _SECRET_NAMES)
    )
    return template, rng.choice(values)


def _random_non_secret_statement(
    rng: random.Random, file_kind: str | None
) -> tuple[str, str]:
    if file_kind == "checksums":
        return _random_assignment(rng, ["integrity", "hash"]), _random_text(
            rng, _ALNUM + "+/", 30, 80
        )
    if rng.random() < 0.2:
        return _random_assignment(rng, _SECRET_NAMES), rng.choice(_PLACEHOLDERS)
    words = [_random_text(rng, ascii_lowercase, 3, 9) for _ in range(4)]
    numbers = [str(rng.randrange(256)) for _ in range(4)]
    values = (
        _random_text(rng, _HEX, 7, 64),
        str(uuid.UUID(int=rng.getrandbits(128))),
        _random_text(rng, digits, 8, 19),
        ".".join(numbers),
        "+{} ({}) {}-{}".format(*numbers),
        f"{words[0]}.{numbers[0]}@{words[1]}{numbers[1][0]}.example.com",
        f"https://example.org/{words[0]}/{words[1]}-{numbers[0]}.html",
        words[0] + "".join(map(str.title, words[1:])),
        "_".join(words).upper(),
    )
    return rng.choice(["{}", _random_assignment(rng, _NON_SECRET_NAMES)]), rng.choice(
        values
    )
