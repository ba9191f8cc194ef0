"""Vectorized array helpers for processing text in chunks of about 1 MB, without per-word Python loops."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        starts = lengths_to_offsets(byte_lengths(batch["text"]) + 1)[:-1]
        boundaries = [
            *np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)),
            batch.num_rows,
        ]
        for start_row, end_row in zip(boundaries, boundaries[1:]):
            yield batch.slice(start_row, end_row - start_row)
        # Workers are reused, and Arrow would otherwise retain its peak allocation across tasks.
        pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def join_utf8_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one buffer of newline-terminated UTF-8, with their start offsets and the final end offset."""
    raw = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    return raw, lengths_to_offsets(byte_lengths(texts) + 1)


def texts_to_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Suited to many short texts."""
    binary = texts.cast(pa.large_binary())
    offsets = lengths_to_offsets(byte_lengths(binary))
    if offsets[-1] == 0:
        return b"", offsets
    start = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset]
    return binary.buffers()[2].slice(start, offsets[-1]).to_pybytes(), offsets


def buffers_to_texts(raw: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. The inverse of :func:`texts_to_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw)
    )


def byte_table(values: dict[bytes, int], default: int = 0) -> bytes:
    """Build a lookup table for :func:`classify_bytes` that maps every byte in a key to that key's value.

    Later keys take precedence.
    """
    value_by_byte = {byte: value for chars, value in values.items() for byte in chars}
    return bytes(value_by_byte.get(byte, default) for byte in range(256))


def classify_bytes(raw: bytes, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(raw.translate(table), np.uint8)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a single flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def leading_bytes(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack the first eight bytes of each range into a uint64, zero-padding shorter ranges."""
    windows = np.ndarray(len(raw) + 9, "<u8", raw + bytes(16), strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range."""
    lengths = ends - starts
    hashes = mix64(leading_bytes(raw, starts, lengths)) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    range_idx = long_idx[lengths_to_segment_ids(n_extra_blocks)]
    block_offsets = 8 * expand_ranges(1, n_extra_blocks)
    blocks = leading_bytes(
        raw, starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
    )
    np.add.at(hashes, range_idx, mix64(blocks ^ mix64(block_offsets)))
    return hashes
