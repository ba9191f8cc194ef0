"""Dense toxicity features: lexicon densities, second-person pronouns, capitals, punctuation and obfuscated spelling."""

from collections.abc import Mapping
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from habitlens.llm.slabs import (
    byte_table,
    classify_bytes,
    join_utf8_lines,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_true_runs,
    buffers_to_texts,
)

# Seed lexicon of common English insults. The rest of the lexicon is learned from labels.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking garbage idiot idiotic
    imbecile jerk loser moron pathetic scum scumbag shit slut stupid trash ugly useless whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tu toi te ton vous votre tú ti usted ustedes vosotros
""".split()

# A stem is a prefix of a word with a trailing space appended, so short whole words are also stems.
STEM_LENGTHS = range(3, 11)

# Minimum log odds for a learned stem to count as a weak, fair or strong toxicity signal.
LOG_ODDS_TIERS = (1.5, 3.0, 4.5)

_LEXICON_NAMES = ("insult", "weak", "fair", "strong", "insult_or_fair")
FEATURE_NAMES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in _LEXICON_NAMES
        for metric in ("density", "variety")
    ),
    "evidence_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "elongation_rate",
    "log_words",
)

_NON_ASCII_BYTES = bytes(range(128, 256))
_LETTER_TABLE = byte_table({ascii_letters.encode() + _NON_ASCII_BYTES: 1})
_DIGIT_TABLE = byte_table({digits.encode(): 1})
_LEET_CHAR_TABLE = byte_table({b"013457@$!*": 1})
_LEET_TO_LETTERS = bytes.maketrans(b"013457@$!", b"oieastasi")
_CAPITAL, _MARK, _EXCLAMATION = 1, 2, 3
_STYLE_TABLE = byte_table(
    {
        ascii_uppercase.encode(): _CAPITAL,
        punctuation.encode(): _MARK,
        b"!?": _EXCLAMATION,
    }
)

# Lead bytes and lengths of UTF-8 sequences that mostly encode symbols: Latin-1 symbols, general punctuation, emoji.
_UTF8_SYMBOL_PREFIXES = ((0xC2, 2), (0xE2, 3), (0xF0, 4))


class NormalisedWords:
    """Lowercased words for a batch of texts, with leetspeak digits and symbols inside words mapped to letters."""

    def __init__(self, texts: pa.Array):
        raw, text_starts = join_utf8_lines(pc.utf8_lower(texts))
        data = np.frombuffer(raw, np.uint8)
        is_letter = classify_bytes(raw, _LETTER_TABLE).astype(bool)
        for lead_byte, length in _UTF8_SYMBOL_PREFIXES:
            is_letter[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False

        starts, ends = find_true_runs(classify_bytes(raw, _LEET_CHAR_TABLE).view(bool))
        is_leet = is_letter[starts - 1] & is_letter[ends] & (ends - starts <= 2)
        in_word = is_letter | classify_bytes(raw, _DIGIT_TABLE).view(bool)
        in_word[starts[is_leet]] = in_word[ends[is_leet] - 1] = True
        self.n_disguises = np.diff(np.searchsorted(starts[is_leet], text_starts))
        elongations = np.flatnonzero(
            is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        )
        self.n_elongations = np.diff(np.searchsorted(elongations, text_starts))

        starts, ends = find_true_runs(in_word)
        encoded = buffers_to_texts(
            classify_bytes(raw, _LEET_TO_LETTERS)[in_word],
            lengths_to_offsets(ends - starts),
        ).dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.numbers = encoded.indices.to_numpy()
        self.n_words = np.diff(np.searchsorted(starts, text_starts))
        self.text_of = lengths_to_segment_ids(self.n_words)

    def stems(self) -> list[pa.Array]:
        """Return the distinct words' stems, one array per length (shortest first), with null for words too short."""
        padded = pc.binary_join_element_wise(self.distinct, "", " ")
        lengths = pc.utf8_length(padded)
        return [
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_slice_codeunits(padded, 0, n),
                None,
            )
            for n in STEM_LENGTHS
        ]

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the distinct words that appear in ``words``."""
        return pc.is_in(self.distinct, pa.array(words)).to_numpy(zero_copy_only=False)

    def log_odds(self, lexicon: Mapping[str, float]) -> np.ndarray:
        """Return the maximum stem weight for each distinct word, or 0 if none of its stems is in ``lexicon``."""
        lexicon_stems = pa.array(lexicon.keys(), pa.string())
        weights = np.array([*lexicon.values(), 0.0])
        stem_weights = [
            weights[pc.index_in(stems, lexicon_stems).fill_null(-1).to_numpy()]
            for stems in self.stems()
        ]
        return np.max(stem_weights, axis=0)


def dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text, all 0 for empty texts. ``lexicon`` maps stems to log odds."""
    words = NormalisedWords(texts)
    n_texts = len(texts)
    n_words = np.maximum(words.n_words, 1)
    log_odds = words.log_odds(lexicon)
    is_insult = words.among([*INSULTS, *(f"{insult}s" for insult in INSULTS)])
    is_abusive = is_insult | (log_odds >= LOG_ODDS_TIERS[1])

    columns = []
    for in_lexicon in (
        is_insult,
        *(log_odds >= tier for tier in LOG_ODDS_TIERS),
        is_abusive,
    ):
        hits = np.flatnonzero(in_lexicon[words.numbers])
        distinct_hit_text_ids = (
            np.unique(
                words.numbers[hits].astype(np.int64) * n_texts + words.text_of[hits]
            )
            % n_texts
        )
        columns.append(np.bincount(words.text_of[hits], minlength=n_texts) / n_words)
        columns.append(
            np.bincount(distinct_hit_text_ids, minlength=n_texts) / np.sqrt(n_words)
        )
    columns.append(
        np.bincount(words.text_of, log_odds[words.numbers], n_texts) / n_words
    )

    pronoun_idx = np.flatnonzero(words.among(SECOND_PERSON)[words.numbers])
    columns.append(np.bincount(words.text_of[pronoun_idx], minlength=n_texts) / n_words)
    columns.append(
        _pronoun_proximity(
            np.flatnonzero(is_abusive[words.numbers]),
            pronoun_idx,
            words.text_of,
            n_texts,
        )
    )

    raw, text_starts = join_utf8_lines(texts)
    styles = classify_bytes(raw, _STYLE_TABLE)
    for style_mask in (styles == _CAPITAL, styles >= _MARK, styles == _EXCLAMATION):
        columns.append(
            np.diff(np.searchsorted(np.flatnonzero(style_mask), text_starts))
            / np.diff(text_starts)
        )
    columns += [
        words.n_disguises / n_words,
        words.n_elongations / n_words,
        np.log(n_words),
    ]
    return np.column_stack(columns)


def _pronoun_proximity(
    hits: np.ndarray, pronoun_idx: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's inverse minimum word distance between a lexicon hit and a pronoun; 0 if either is absent."""
    max_proximity = np.zeros(n_texts)
    if len(pronoun_idx):
        next_pronoun = np.searchsorted(pronoun_idx, hits)
        for neighbour in pronoun_idx.take(
            [next_pronoun - 1, next_pronoun], mode="clip"
        ):
            proximity = (text_ids[neighbour] == text_ids[hits]) / np.maximum(
                np.abs(neighbour - hits), 1
            )
            np.maximum.at(max_proximity, text_ids[hits], proximity)
    return max_proximity
