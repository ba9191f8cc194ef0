"""Word shingle sets, stored as sorted 64-bit hashes."""

from string import whitespace

import numpy as np
import pyarrow as pa

from habitlens.llm.slabs import (
    byte_table,
    classify_bytes,
    hash_ranges,
    join_utf8_lines,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    find_true_runs,
)

_WORD_CHAR_TABLE = byte_table({whitespace.encode(): 0}, default=1)

# Maximum columns per incidence matrix; small enough for float32 counts to stay exact.
_MATRIX_COLUMNS = 1 << 13


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of the ``width``-word shingles in each text.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    raw, offsets = join_utf8_lines(texts)
    starts, ends = find_true_runs(classify_bytes(raw, _WORD_CHAR_TABLE).view(bool))
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded_starts = lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_starts[-1] + width, np.uint64)
    word_hashes[expand_ranges(padded_starts[:-1], n_words)] = hash_ranges(
        raw.lower(), starts, ends
    )
    shingle_hashes = np.zeros(padded_starts[-1], np.uint64)
    for shift in range(width):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[shift : shift + len(shingle_hashes)]
        )

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _distinct(shingle_hashes[start : start + n])
        for start, n in zip(padded_starts, n_shingles)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def minhash_signatures(sets: list[np.ndarray], n_hashes: int, seed: int) -> np.ndarray:
    """Compute 16-bit MinHash values for each set under ``n_hashes`` random permutations. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=n_hashes, dtype=np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((len(sets), n_hashes), "<u2")
    signatures[sizes > 0] = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    ).T
    return signatures


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a small number of sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = lengths_to_segment_ids(sizes)[order]
    run_starts, run_ends = find_true_runs(np.diff(values[order]) == 0)

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, len(run_starts), _MATRIX_COLUMNS):
        starts = run_starts[offset : offset + _MATRIX_COLUMNS]
        ends = run_ends[offset : offset + _MATRIX_COLUMNS]
        incidence = np.zeros((len(sets), len(starts)), np.float32)
        incidence[
            set_ids[expand_ranges(starts, ends - starts + 1)],
            lengths_to_segment_ids(ends - starts + 1),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
