"""Count tokens without emitting token ids, using per-pre-token counts from a broadcast table or worker-local cache."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from habitlens.llm.bpe import BpeModel
from habitlens.llm.corpus import select_id_and_valid_utf8
from habitlens.llm.pretokens import WORD_CHUNK_BYTES, PreTokenizer, frequent_pretokens
from habitlens.llm.sharing import broadcast
from habitlens.llm.slabs import (
    texts_to_buffers,
    byte_lengths,
    leading_bytes,
    mix64,
    iter_chunks,
    segment_sums,
)

_MAX_KEY_BYTES = 15
_MAX_PROBES = 3


class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens to token counts, using 17 bytes per slot.

    Keys contain the full pre-token and its length, so there are no false positives. Pre-tokens longer than
    ``_MAX_KEY_BYTES`` are not stored. If every probed slot is occupied, a new key evicts the entry in the first one,
    so a full table acts as a cache.
    """

    def __init__(self, n_slots: int):
        self._heads = np.zeros(n_slots, np.uint64)
        self._tails = np.zeros(n_slots, np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)

    def get(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word, or 0 if it is not in the table."""
        pending, heads, tails, home_slots = self._keys(words)
        counts = np.zeros(len(words), np.int64)
        for probe in range(_MAX_PROBES):
            slots = (home_slots[pending] + probe) % len(self._lengths)
            is_hit = (self._heads[slots] == heads[pending]) & (
                self._tails[slots] == tails[pending]
            )
            counts[pending[is_hit]] = self._lengths[slots[is_hit]]
            pending = pending[~is_hit & (self._lengths[slots] > 0)]
        return counts

    def put(self, words: pa.Array, counts: np.ndarray) -> None:
        """Insert distinct words not already in the table. On a collision, the earlier word takes the slot."""
        pending, heads, tails, home_slots = self._keys(words)
        for probe in range(_MAX_PROBES + 1):
            candidate_slots = (home_slots[pending] + probe % _MAX_PROBES) % len(
                self._lengths
            )
            eligible = np.flatnonzero(
                (self._lengths[candidate_slots] == 0) | (probe == _MAX_PROBES)
            )
            slots, first_idx = np.unique(candidate_slots[eligible], return_index=True)
            inserted = pending[eligible[first_idx]]
            self._heads[slots], self._tails[slots], self._lengths[slots] = (
                heads[inserted],
                tails[inserted],
                counts[inserted],
            )
            pending = np.delete(pending, eligible[first_idx])

    def _keys(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of words that fit in a key, both halves of each key, and each key's home slot."""
        raw, offsets = texts_to_buffers(words)
        starts, n_bytes = offsets[:-1], np.diff(offsets)
        heads = leading_bytes(raw, starts, n_bytes)
        tails = leading_bytes(raw, starts + 8, n_bytes - 8) | n_bytes.astype(
            np.uint64
        ) << np.uint64(56)
        home_slots = mix64(heads ^ mix64(tails)) % np.uint64(len(self._lengths))
        return (
            np.flatnonzero(n_bytes <= _MAX_KEY_BYTES),
            heads,
            tails,
            home_slots.astype(np.int64),
        )


class _TwoTierCounter:
    """A token counter backed by a table of frequent pre-tokens and a worker-local cache.

    Instances are broadcast. Workers retain broadcast values, so the cache persists across tasks.
    """

    def __init__(self, model: BpeModel, frequent_words: pa.Array, n_cache_slots: int):
        self._model = model
        self._n_cache_slots = n_cache_slots
        self._frequent = TokenCountTable(2 * len(frequent_words) + 1)
        self._frequent.put(frequent_words, self._merged_lengths(frequent_words))
        self._cache = self._splitter = None

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._cache is None:
            self._cache, self._splitter = TokenCountTable(
                self._n_cache_slots
            ), PreTokenizer(self._model)
        words, word_ids, offsets = self._splitter.split(texts)
        counts = self._frequent.get(words)
        missing = np.flatnonzero(counts == 0)
        counts[missing] = self._cache.get(words.take(missing))
        missing = np.flatnonzero(counts == 0)
        uncached_words = words.take(missing)
        counts[missing] = self._merged_lengths(uncached_words)
        self._cache.put(uncached_words, counts[missing])
        return segment_sums(counts[word_ids], offsets)

    def _merged_lengths(self, words: pa.Array) -> np.ndarray:
        return np.diff(self._model.encode(words).offsets.to_numpy())


def count_tokens(
    docs: DataFrame,
    model: BpeModel,
    frequent_words: pa.Array | None = None,
    n_cache_slots: int = 1 << 21,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, regardless of id. Null and empty texts count as 0.

    Counts match the output lengths of :func:`encode_documents` and are computed in one pass with no shuffle.
    ``frequent_words`` is the result of :func:`frequent_pretokens` for any corpus, defaulting to 65,536 words from
    ``docs``. It affects performance only, never the counts. The columns named in ``carried`` are passed through.
    """
    frequent_words = (
        frequent_pretokens(docs, model, 65_536)
        if frequent_words is None
        else frequent_words
    )
    counter = broadcast(
        docs.sparkSession, _TwoTierCounter(model, frequent_words, n_cache_slots)
    )
    texts = select_id_and_valid_utf8(docs, *carried)
    schema = (
        texts.drop("text")
        .schema.toNullable()
        .add("n_bytes", "long")
        .add("n_tokens", "long")
    )
    return texts.mapInArrow(partial(_count_batch_tokens, counter=counter), schema)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], counter: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, WORD_CHUNK_BYTES):
        with_n_bytes = chunk.drop_columns("text").append_column(
            "n_bytes", pa.array(byte_lengths(chunk["text"]))
        )
        yield with_n_bytes.append_column(
            "n_tokens", pa.array(counter.value.count(chunk["text"]))
        )
