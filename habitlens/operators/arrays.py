"""Helpers for converting between Arrow batches and NumPy arrays within a Spark task."""

import gc
import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MICROSECONDS_PER_SECOND = 1_000_000

# Set on the workers of sessions created by this library, which run no other application code.
DEDICATED_WORKER_ENV_VAR = "HABITLENS_OWN_WORKER"


def freeze_worker_gc() -> None:
    """Exclude a reused Python worker's loaded objects from the full garbage collection after each task.

    That collection takes about 50 ms, which adds up over the many short stages of an iterative job.
    This is a no-op on the workers of a caller-provided session.
    """
    if DEDICATED_WORKER_ENV_VAR in os.environ and not gc.get_freeze_count():
        gc.freeze()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix with one row per vector."""
    offsets, values = from_lists(vectors)
    lengths = np.diff(offsets)
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError(
            f"Vectors must be equally long, but have {lengths.min()} to {lengths.max()} numbers."
        )
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into offsets and values, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.append(0, np.cumsum(lengths)), lists.flatten().to_numpy()


def to_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list column from offsets and values. Inverse of :func:`from_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def bounds_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the offsets from :func:`from_lists`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_microseconds(timestamps: pa.ChunkedArray) -> np.ndarray:
    """Convert a timestamp column to integer microseconds since the Unix epoch."""
    return timestamps.cast(pa.int64()).to_numpy()


def features_sorted_by_id(
    table: pa.Table, id_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and their ``features`` matrix, both sorted by ascending id."""
    ids = table[id_column].to_numpy()
    order = np.argsort(ids)
    return ids[order], to_matrix(table["features"])[order]


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length so that their dot products are cosine similarities. No row may be all zero."""
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by ``len(keys)``."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]])
    )


def iter_slices(stop: int, step: int, start: int = 0) -> Iterator[slice]:
    """Yield consecutive slices from ``start`` to ``stop``, each of at most ``max(step, 1)`` elements."""
    step = max(step, 1)
    return (
        slice(offset, min(offset + step, stop)) for offset in range(start, stop, step)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: float = float("inf")
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables, flushing whenever at least ``n_rows`` rows are buffered."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def key_changes(table: pa.Table, keys: Sequence[str | int]) -> np.ndarray:
    """Return whether each row after the first has a different key from the previous row, using null-safe equality."""
    changes = np.zeros(table.num_rows - 1, bool)
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        changes |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return changes


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str | int], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into tables of about ``n_rows`` rows without splitting a key across tables."""
    pending = []
    for table in coalesce_batches(batches, n_rows):
        boundaries = np.flatnonzero(key_changes(table, keys)) + 1
        if len(boundaries):
            yield pa.concat_tables([*pending, table[: boundaries[-1]]])
            pending, table = [], table[boundaries[-1] :]
        pending.append(table)
    if pending:
        yield pa.concat_tables(pending)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which Spark can cache and return without per-row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the :func:`serialize_table` payloads in the first column into record batches."""
    return (
        decoded
        for batch in batches
        for payload in batch.column(0)
        for decoded in pa.ipc.open_stream(payload.as_buffer())
    )
