"""Byte-pair encoding (BPE) with an end-of-word suffix, loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from habitlens.llm.slabs import texts_to_buffers, lengths_to_offsets, expand_ranges

_NO_MERGE = np.iinfo(np.int32).max

# Words up to this many bytes use vectorized merging, with one iteration per merge; longer words use a heap.
_SHORT_WORD_BYTES = 160


def _byte_symbols() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


class BpeModel:
    """The vocabulary, merges and preprocessing rules of a tokenizer file. Small enough to broadcast.

    Only the driver reads the file, which defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | Path | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if (
            model["type"] != "BPE"
            or not model.get("end_of_word_suffix")
            or config["decoder"]
            or unsupported
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with word ends and without a decoder."
            )
        vocab = model["vocab"]
        self.text_rules = {
            name: config[name] for name in ("normalizer", "pre_tokenizer")
        }
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **self.special_ids}.items()
        }
        self.tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]

        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[s + model["end_of_word_suffix"]] for s in _byte_symbols()], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] * len(self.tokens) + vocab[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._ranks_by_pair = np.argsort(pair_keys).astype(np.int32)
        self._sorted_pairs = pair_keys[self._ranks_by_pair]
        self._rank_of_pair = {
            pair_key: rank for rank, pair_key in enumerate(pair_keys.tolist())
        }

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each pre-token as IDs by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        raw_bytes, offsets = texts_to_buffers(words)
        data = np.frombuffer(raw_bytes, np.uint8)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        for token, token_id in self.special_ids.items():
            special_idx = np.flatnonzero(pc.equal(words, token))
            symbols[offsets[special_idx]], lengths[special_idx] = token_id, 1

        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged = self._merge_long(symbols[offsets[i] : offsets[i + 1]])
            symbols[offsets[i] : offsets[i] + len(merged)], lengths[i] = merged, len(
                merged
            )
        self._merge_short(symbols, offsets[:-1], lengths)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), symbols[expand_ranges(offsets[:-1], lengths)]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        positions = np.searchsorted(self._sorted_pairs[:-1], pair_keys)
        return np.where(
            self._sorted_pairs[positions] == pair_keys,
            self._ranks_by_pair[positions],
            _NO_MERGE,
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, one matrix per length. Each merge moves a word to the next narrower matrix."""
        max_len = min(lengths.max(initial=1), _SHORT_WORD_BYTES)
        word_idx = np.empty(0, int)
        rows = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for width in range(max_len, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_idx, None] + np.arange(width)]
            word_idx = np.append(word_idx, new_idx)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])])

            min_ranks = ranks.min(axis=1, initial=_NO_MERGE)
            done = min_ranks == _NO_MERGE
            (
                symbols[starts[word_idx[done], None] + np.arange(width)],
                lengths[word_idx[done]],
            ) = (rows[done], width)
            if width > 1:
                word_idx, (rows, ranks) = word_idx[~done], self._merge_once(
                    rows[~done], ranks[~done]
                )

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and update the ranks of the two adjacent pairs."""
        row_idx = np.arange(len(rows))
        merge_pos = ranks.argmin(axis=1)
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
        rows[row_idx, merge_pos] = self._merged_ids[ranks[row_idx, merge_pos]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pos in (merge_pos - 1, merge_pos):
            idx = np.flatnonzero((pos >= 0) & (pos < ranks.shape[1]))
            ranks[idx, pos[idx]] = self._ranks(
                rows[idx, pos[idx]], rows[idx, pos[idx] + 1]
            )
        return rows, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge one word in O(n log n) time using a linked list of symbols and a heap, skipping stale entries."""
        symbols, end = word.tolist(), len(word)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), _NO_MERGE]
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, i = heapq.heappop(heap)
            if rank != ranks[i]:
                continue
            right = next_pos[i]
            symbols[i], symbols[right] = self._merged_ids.item(rank), None
            next_pos[i], prev_pos[next_pos[right]], ranks[i], ranks[right] = (
                next_pos[right],
                i,
                _NO_MERGE,
                _NO_MERGE,
            )
            for left in (prev_pos[i], i):
                if left >= 0 and next_pos[left] < end:
                    pair_key = (
                        symbols[left] * len(self.tokens) + symbols[next_pos[left]]
                    )
                    ranks[left] = self._rank_of_pair.get(pair_key, _NO_MERGE)
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]
