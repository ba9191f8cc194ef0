"""Split texts into pre-tokens (the words within which BPE merges apply) and find the most frequent in a corpus."""

import json
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from habitlens.llm.bpe import BpeModel
from habitlens.llm.corpus import select_id_and_valid_utf8
from habitlens.llm.sharing import broadcast
from habitlens.llm.slabs import (
    CHUNK_BYTES,
    texts_to_buffers,
    byte_lengths,
    lengths_to_offsets,
    iter_chunks,
    buffers_to_texts,
)

# Use larger chunks than the default, since each distinct word is looked up only once per chunk.
WORD_CHUNK_BYTES = 2 * CHUNK_BYTES

# Longer pre-tokens are never listed as frequent, so that a list of n words has a bounded size.
MAX_LEXICON_WORD_BYTES = 32

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PRETOKEN_PATTERN = "|".join(
    [
        *(f"'{suffix}" for suffix in _CONTRACTIONS),
        r"[\p{L}]+",
        r"[\p{N}]",
        r"[^\s\p{L}\p{N}]+",
    ]
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_SPACE, _LETTER, _NUMBER, _OTHER, _EXPANDS, _UNSEEN = range(6)
_N_CODE_POINTS = 0x110000
_SUMMARIES_PER_TASK = 32
_SUMMARY_SCHEMA = "words array<string>, counts array<long>"


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``distinct`` values, indices in text order (``numbers``), per-text ``offsets``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


class PreTokenizer:
    """Vectorized implementation of a tokenizer's normalization and pre-tokenization rules.

    Text is NFC-normalized, lowercased and split into contractions, runs of letters, single numerals and runs of other
    symbols. Each character is looked up in the ``tokenizers`` library on first use and cached, so results follow that
    library's Unicode version rather than Python's. A special token is always a single pre-token.
    """

    def __init__(self, model: BpeModel, passage_bytes: int = CHUNK_BYTES):
        steps = model.text_rules["pre_tokenizer"].get("pretokenizers", [{}])
        normalizers = (model.text_rules["normalizer"] or {}).get("normalizers")
        if (
            steps[0].get("pattern") != {"Regex": _PRETOKEN_PATTERN}
            or normalizers != _NORMALIZERS
        ):
            raise ValueError(
                "The tokenizer normalises or splits text by rules that are not supported."
            )
        if re.search(r"\s", "".join(model.special_ids)):
            raise ValueError("Special tokens that hold white space are not supported.")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps({**model.text_rules, "model": empty_model})
        )
        longest_first = sorted(model.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._classes = np.full(_N_CODE_POINTS, _UNSEEN, np.uint8)
        self._lowered = np.zeros(_N_CODE_POINTS, np.uint32)
        self._passage_bytes = passage_bytes

    def split(self, texts: pa.Array) -> Pretokens:
        """Split ``texts`` into pre-tokens.

        Intermediate arrays use about 20x the text's size in memory, so texts longer than ``passage_bytes`` are
        processed in passages. Passages end at whitespace, which is safe because no rule spans it.
        """
        if byte_lengths(texts).max() <= self._passage_bytes:
            return self._split_at_once(texts)
        raw, text_starts = texts_to_buffers(texts)
        passages = re.finditer(rb"(?s).{%d}\S*" % self._passage_bytes, raw)
        bounds = np.union1d(text_starts, [passage.end() for passage in passages])
        batch = pa.record_batch({"text": buffers_to_texts(raw, bounds)})
        parts = [
            self._split_at_once(chunk["text"])
            for chunk in iter_chunks([batch], self._passage_bytes)
        ]
        merged = pa.concat_arrays(
            [
                pa.DictionaryArray.from_arrays(part.numbers, part.distinct)
                for part in parts
            ]
        )
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.offsets) for part in parts])
        )
        return Pretokens(
            merged.dictionary,
            merged.indices.to_numpy(),
            offsets[np.searchsorted(bounds, text_starts)],
        )

    def _split_at_once(self, texts: pa.Array) -> Pretokens:
        parts = [self._special.split(text) for text in texts.to_pylist()]
        segments = [segment for part in parts for segment in part]
        segments = [
            (
                segment
                if unicodedata.is_normalized("NFC", segment)
                else self._normal(segment)
            )
            for segment in segments
        ]
        code_points, classes, segment_starts = self._classified(segments)
        if (classes == _EXPANDS).any():
            for i in np.unique(
                np.searchsorted(
                    segment_starts, np.flatnonzero(classes == _EXPANDS), "right"
                )
                - 1
            ):
                segments[i] = self._normal(segments[i])
            code_points, classes, segment_starts = self._classified(segments)
        code_points = self._lowered.take(code_points)

        is_start = (classes != _SPACE) & (
            (classes != np.roll(classes, 1)) | (classes == _NUMBER)
        )
        _join_contractions(code_points, classes, is_start)
        first_segments = lengths_to_offsets(np.array([len(part) for part in parts]))
        for start, end in zip(first_segments, first_segments[1:]):
            for special_idx in range(start + 1, end, 2):
                span = slice(
                    segment_starts[special_idx], segment_starts[special_idx + 1] - 1
                )
                code_points[span], classes[span], is_start[span] = (
                    _to_code_points(segments[special_idx]),
                    _OTHER,
                    False,
                )
                is_start[span.start] = True

        # Whitespace is dropped, so each pre-token ends where the next one starts.
        in_word = classes != _SPACE
        raw = np.frombuffer(
            code_points[in_word].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        word_starts = np.flatnonzero(raw >> 6 != 0b10)[is_start[in_word]]
        encoded = buffers_to_texts(
            raw, np.append(word_starts, len(raw))
        ).dictionary_encode()
        offsets = np.searchsorted(
            np.flatnonzero(is_start), segment_starts[first_segments]
        )
        return Pretokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def _normal(self, text: str) -> str:
        return self._rules.normalizer.normalize_str(text)

    def _classified(
        self, segments: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, character classes and start offsets of the segments, each followed by a space."""
        code_points = _to_code_points(" ".join([*segments, " "]))
        classes = self._classes.take(code_points)
        if (classes == _UNSEEN).any():
            for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
                self._learn(code_point)
            classes = self._classes.take(code_points)
        return (
            code_points,
            classes,
            lengths_to_offsets(np.array([len(segment) + 1 for segment in segments])),
        )

    def _learn(self, code_point: int) -> None:
        normalized = self._normal(chr(code_point))
        n_alone, n_doubled, n_after_letter = (
            len(self._rules.pre_tokenizer.pre_tokenize_str(probe))
            for probe in (normalized, 2 * normalized, f"a{normalized}")
        )
        checks = (
            (len(normalized) > 1, _EXPANDS),
            (not n_alone, _SPACE),
            (n_after_letter == 1, _LETTER),
        )
        self._classes[code_point] = next(
            (kind for matched, kind in checks if matched),
            _NUMBER if n_doubled == 2 else _OTHER,
        )
        self._lowered[code_point] = ord(normalized[0])


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _join_contractions(
    code_points: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Update ``is_start`` so a leading apostrophe and contraction suffix form one pre-token, whatever follows."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        lookahead = code_points[apostrophes[:, None] + np.arange(1, len(suffix) + 1)]
        matches = apostrophes[(lookahead == _to_code_points(suffix)).all(axis=1)]
        is_start[matches + 1] = False
        is_start[matches + len(suffix) + 1] = (
            classes[matches + len(suffix) + 1] != _SPACE
        )


def frequent_pretokens(docs: DataFrame, model: BpeModel, n_words: int) -> pa.Array:
    """Return the approximate top ``n_words`` pre-tokens across all documents, by descending frequency.

    Individual pre-tokens are never shuffled as rows or keys. Each task keeps one summary of ``n_words`` counts, and
    summaries are merged by tree aggregation. Words near the cutoff may be missed, which can cost an extra lookup but
    never affects correctness.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    texts = select_id_and_valid_utf8(docs).select("text")
    summaries = texts.mapInArrow(
        lambda batches: _merge_top_counts(
            _count_pretokens_per_chunk(batches, broadcast_model.value), n_words
        ),
        _SUMMARY_SCHEMA,
    )
    n_tasks = texts.rdd.getNumPartitions()
    while n_tasks > _SUMMARIES_PER_TASK:
        n_tasks = math.ceil(n_tasks / _SUMMARIES_PER_TASK)
        summaries = summaries.repartition(n_tasks).mapInArrow(
            partial(_merge, n_words=n_words), _SUMMARY_SCHEMA
        )
    return next(_merge(summaries.toArrow().to_batches(), n_words))["words"].flatten()


def _count_pretokens_per_chunk(
    batches: Iterator[pa.RecordBatch], model: BpeModel
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    pretokenizer = PreTokenizer(model)
    for chunk in iter_chunks(batches, WORD_CHUNK_BYTES):
        pretokens = pretokenizer.split(chunk["text"])
        is_short = byte_lengths(pretokens.distinct) <= MAX_LEXICON_WORD_BYTES
        yield pretokens.distinct.filter(is_short).cast(pa.string()), np.bincount(
            pretokens.numbers
        )[is_short]


def _merge(
    summaries: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in summaries for row in zip(batch["words"], batch["counts"]))
    return _merge_top_counts(
        (
            (words.values.cast(pa.string()), counts.values.to_numpy())
            for words, counts in rows
        ),
        n_words,
    )


def _merge_top_counts(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial word counts into a single row, keeping the top ``n_words`` after each merge."""
    words = pa.array([], pa.string())
    counts = np.empty(0, np.int64)
    for batch_words, batch_counts in partial_counts:
        encoded = pa.concat_arrays([words, batch_words]).dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), np.append(counts, batch_counts)
        ).astype(np.int64)
        top_indices = np.argsort(-totals, kind="stable")[:n_words]
        words = encoded.dictionary.take(top_indices)
        counts = totals[top_indices]
    as_row = partial(pa.ListArray.from_arrays, [0, len(words)])
    yield pa.record_batch({"words": as_row(words), "counts": as_row(counts)})
