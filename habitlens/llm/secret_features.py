"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or a single punctuation character. A string is a run of characters commonly
used in secret keys, so ``sk-live-4eC39`` is one string of five tokens.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from habitlens.llm.crf import SequenceBatch
from habitlens.llm.slabs import (
    byte_table,
    classify_bytes,
    join_utf8_lines,
    leading_bytes,
    lengths_to_segment_ids,
    expand_ranges,
    find_true_runs,
    segment_sums,
)

# File extensions by kind. Unlisted extensions and null paths share a default kind.
FILE_KINDS = {
    "config": (
        "env",
        "ini",
        "cfg",
        "conf",
        "toml",
        "yaml",
        "yml",
        "json",
        "properties",
    ),
    "code": ("py", "js", "ts", "java", "go", "rb", "php", "sh", "scala"),
    "checksums": ("lock", "sum", "sha256", "md5"),
}

_FILE_KIND_BY_EXTENSION = {
    ext: kind
    for kind, extensions in enumerate(FILE_KINDS.values(), 1)
    for ext in extensions
}

# One bit per character class. Hex letters get separate bits so token shapes can distinguish hex from other text.
_CHAR_CLASS_TABLE = byte_table(
    {
        ascii_lowercase.encode(): 1,
        b"abcdef": 2,
        ascii_uppercase.encode(): 4,
        b"ABCDEF": 8,
        digits.encode(): 16,
        bytes(range(128, 256)): 32,
    }
)
_PUNCTUATION_TABLE = byte_table({punctuation.encode(): 1})
_CASE_TABLE = byte_table({ascii_uppercase.encode(): 1, digits.encode(): 2})
_STRING_CHAR_TABLE = byte_table({(ascii_letters + digits + "+/_.-").encode(): 1})

_LENGTH_CLASS = np.digitize(np.arange(49), [3, 6, 9, 12, 16, 24, 40]).astype(np.int16)
_N_LENGTH_CLASSES = 8
_N_WORD_SHAPES = 64 * _N_LENGTH_CLASSES
_N_SHAPES = 2 * (_N_WORD_SHAPES + 128)
_SWITCH_RATE_BINS = (0.02, 0.15, 0.3)
_N_STRING_CLASSES = _N_LENGTH_CLASSES * (len(_SWITCH_RATE_BINS) + 1)
_MIN_STRING_BYTES = 12
_ASSIGNMENT_RATE_BINS = (0.01, 0.06)

_SHAPE_WINDOW = (0, -1, -2, 1, 2)
_WORD_WINDOW = (0, -1, -2, -3, -4, 1)


class Tokens:
    """Tokens for a batch of texts, stored as byte ranges into ``raw``."""

    def __init__(self, texts: pa.Array):
        self.raw, self.text_starts = join_utf8_lines(texts)
        self._sorts = classify_bytes(self.raw, _CHAR_CLASS_TABLE)
        in_word = self._sorts > 0
        is_punct = classify_bytes(self.raw, _PUNCTUATION_TABLE).view(bool)
        self.starts = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, -1)) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.words = leading_bytes(
            self.raw.lower(), self.starts, self.ends - self.starts
        )

    def common_words(self, n_words: int) -> np.ndarray:
        """Return a sorted vocabulary of the top ``n_words`` words by document frequency, each to get its own weight."""
        word_text_pairs = np.unique(
            np.column_stack(
                [
                    self.words,
                    lengths_to_segment_ids(np.diff(self.offsets)).astype(np.uint64),
                ]
            ),
            axis=0,
        )
        words, counts = np.unique(word_text_pairs[:, 0], return_counts=True)
        return np.sort(words[np.argsort(-counts, kind="stable")[:n_words]])

    def chain(
        self, paths: pa.Array, vocabulary: np.ndarray
    ) -> tuple[SequenceBatch, list[int]]:
        """Return the token features and the cardinality of each feature. A secret never spans whitespace."""
        is_adjacent = self.starts == np.roll(self.ends, 1)
        first_bytes = np.frombuffer(self.raw, np.uint8)[self.starts].astype(np.int16)
        char_classes = np.bitwise_or.reduceat(self._sorts, self.starts).astype(np.int16)
        length_classes = _LENGTH_CLASS.take(self.ends - self.starts, mode="clip")
        shapes = (
            2
            * np.where(
                char_classes > 0,
                char_classes * _N_LENGTH_CLASSES + length_classes,
                _N_WORD_SHAPES + first_bytes,
            )
            + is_adjacent
        )

        vocab_idx = np.searchsorted(vocabulary, self.words)
        word_ids = np.where(
            np.append(vocabulary, np.uint64(0))[vocab_idx] == self.words,
            vocab_idx + 1,
            0,
        ).astype(np.int16)
        string_classes, string_starts = self._strings()

        n_tokens = np.diff(self.offsets)
        file_kinds = np.array(
            [
                _FILE_KIND_BY_EXTENSION.get((path or "").rpartition(".")[2].lower(), 0)
                for path in paths.tolist()
            ]
        )
        assignment_rates = segment_sums(
            (first_bytes == ord("=")) | (first_bytes == ord(":")), self.offsets
        ) / (n_tokens + 1)
        assignment_bins = np.digitize(assignment_rates, _ASSIGNMENT_RATE_BINS)

        features = [
            *((self._neighbours(shapes, shift), _N_SHAPES) for shift in _SHAPE_WINDOW),
            *(
                (self._neighbours(word_ids, shift), len(vocabulary) + 1)
                for shift in _WORD_WINDOW
            ),
            (
                np.where(string_classes > 0, word_ids[string_starts], 0),
                len(vocabulary) + 1,
            ),
            (
                2 * string_classes + (string_starts == np.arange(len(string_starts))),
                2 * _N_STRING_CLASSES,
            ),
            (
                np.repeat(file_kinds, n_tokens) * _N_STRING_CLASSES + string_classes,
                (len(FILE_KINDS) + 1) * _N_STRING_CLASSES,
            ),
            (
                np.repeat(assignment_bins, n_tokens) * _N_STRING_CLASSES
                + string_classes,
                (len(_ASSIGNMENT_RATE_BINS) + 1) * _N_STRING_CLASSES,
            ),
        ]
        return SequenceBatch(
            [values for values, _ in features], is_adjacent, self.offsets
        ), [n for _, n in features]

    def _strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and first token index of the long string containing each token.

        The class encodes the string's length and its rate of case or digit transitions. Tokens outside a long string
        get class 0 and their own index.
        """
        starts, ends = find_true_runs(
            classify_bytes(self.raw, _STRING_CHAR_TABLE).view(bool)
        )
        is_long = ends - starts >= _MIN_STRING_BYTES
        starts, ends = starts[is_long], ends[is_long]
        switches = np.flatnonzero(np.diff(classify_bytes(self.raw, _CASE_TABLE)))
        switch_rates = (
            np.searchsorted(switches, ends - 1) - np.searchsorted(switches, starts)
        ) / (ends - starts)
        class_ids = np.digitize(
            switch_rates, _SWITCH_RATE_BINS
        ) * _N_LENGTH_CLASSES + _LENGTH_CLASS.take(ends - starts, mode="clip")

        first_token_idx = np.searchsorted(self.starts, starts)
        n_tokens = np.searchsorted(self.starts, ends) - first_token_idx
        token_idx = expand_ranges(first_token_idx, n_tokens)
        string_classes = np.zeros(len(self.starts), np.int16)
        string_starts = np.arange(len(self.starts))
        string_classes[token_idx], string_starts[token_idx] = np.repeat(
            class_ids, n_tokens
        ), np.repeat(first_token_idx, n_tokens)
        return string_classes, string_starts

    def _neighbours(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value ``shift`` tokens ahead of each token, or 0 if that crosses a text boundary."""
        shifted = np.roll(values, -shift)
        boundary_idx = (
            self.offsets[:, None] + np.arange(min(-shift, 0), max(-shift, 0))
        ).ravel()
        shifted[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(values))]] = 0
        return shifted
