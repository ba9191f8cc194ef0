"""Resolve which basket is open at the start of each time range of a hot key's events.

The open basket depends on all earlier ranges, but each range can independently compute a report of its
*transitions*: the end state for each possible incoming state. Reports of adjacent ranges compose into a report of
the same form, so they are merged in a tree reduction and the open baskets are then propagated back down the tree.
No task has to scan a key sequentially across more than one group of reports.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlens.limits import BROADCAST_ROWS, RANGE_ENTRIES, RANGES_PER_GROUP
from habitlens.operators.arrays import (
    MICROSECONDS_PER_SECOND,
    coalesce_batches,
    key_changes,
    to_microseconds,
)
from habitlens.runtime import checkpoint

_NO_TIMESTAMP = -(2**62)

# monotonically_increasing_id() stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33

# A transition applies when the inherited basket closes in the interval (``after``, ``until``]. The range then opens
# ``basket_no`` baskets for the key, the last of them at ``started``.
_STATE_DTYPE = [("started", "<i8"), ("basket_no", "<i8"), ("is_exact", "?")]
_TRANSITION_DTYPE = [("after", "<i8"), ("until", "<i8"), *_STATE_DTYPE]

# ``expected`` is the inherited basket's close time according to the previous pass. ``ways`` holds the serialized
# transitions from about that time onwards.
_REPORT_SCHEMA = (
    "window_seconds int, _range int, last_time bigint, expected bigint, ways binary"
)
_INHERITED_SCHEMA = (
    "window_seconds int, _range int, started bigint, basket_no bigint, is_exact boolean"
)
_OPEN_BASKET_SCHEMA = "window_seconds int, started bigint, basket_no bigint"


def with_open_baskets(
    events: DataFrame, n_ranges: int, keys: Sequence[str], limits: Sequence[int]
) -> DataFrame:
    """Annotate each range's first row with the baskets open at its start, to be read by :func:`get_open_basket`.

    Each partition of ``events`` must be one range, sorted by key and ``ts``. The output preserves this layout.

    When events are less than a second apart, nearly every timestamp has its own transition, so each range reports
    only a slice of them. If the incoming state falls outside that slice, propagation continues with an estimate,
    and the next pass reports the slices starting at the estimates. Every pass extends the exact part of the chain.
    Estimates are close for dense logs, so this usually converges on the second pass.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    indexed_events = checkpoint(events.withColumns(position_columns))
    build_reports = partial(
        _build_boundary_reports,
        keys=keys,
        limits=limits,
        n_ways=RANGE_ENTRIES.of(indexed_events.sparkSession),
    )
    event_times = indexed_events.select(*keys, "ts", "_range")
    while True:
        reports = event_times.mapInArrow(
            build_reports, _schema_with_keys(indexed_events, keys, _REPORT_SCHEMA)
        )
        inherited = checkpoint(
            _resolve_inherited_baskets(reports, n_ranges, keys).drop(*keys)
        )
        annotated = _annotate_first_rows(
            indexed_events, inherited, n_ranges, len(limits)
        )
        if inherited.filter(~F.col("is_exact")).isEmpty():
            return annotated.drop("_range")
        event_times = annotated.select(*keys, "ts", "_range", "_open")


def get_open_basket(table: pa.Table, window_seconds: int) -> tuple[int, int] | None:
    """Return the start time and number of the basket inherited by the first row, or None if there is none."""
    open_baskets = table["_open"][0].as_py() if "_open" in table.column_names else None
    return next(
        (
            (b["started"], b["basket_no"])
            for b in open_baskets or []
            if b["window_seconds"] == window_seconds
        ),
        None,
    )


def _annotate_first_rows(
    events: DataFrame, inherited: DataFrame, n_ranges: int, n_windows: int
) -> DataFrame:
    first_row_id = F.shiftleft(F.col("_range").cast("bigint"), _ROW_BITS).alias("_row")
    open_baskets = F.collect_list(
        F.struct(StructType.fromDDL(_OPEN_BASKET_SCHEMA).names)
    ).alias("_open")
    annotations = inherited.groupBy(first_row_id).agg(open_baskets)
    if n_ranges * n_windows <= BROADCAST_ROWS.of(events.sparkSession):
        annotated = events.join(F.broadcast(annotations), "_row", "left")
    else:
        annotated = (
            events.join(annotations, "_row", "left")
            .repartitionById(n_ranges, "_range")
            .sortWithinPartitions("_row")
        )
    # Fill the other rows with empty lists, because Spark's Arrow writer rescans a run of null lists for every row.
    return annotated.withColumn("_open", F.coalesce("_open", F.array())).drop("_row")


def _schema_with_keys(
    df: DataFrame, keys: Sequence[str], columns_ddl: str
) -> StructType:
    return StructType([*df.select(*keys).schema, *StructType.fromDDL(columns_ddl)])


def _resolve_inherited_baskets(
    reports: DataFrame, n_ranges: int, keys: Sequence[str]
) -> DataFrame:
    """Return each key's open basket at the start of every range after its first.

    Each group of ranges is treated as a single range at the next level of the recursion.
    """
    spark = reports.sparkSession
    group_size = max(RANGES_PER_GROUP.of(spark), 2)
    group_keys = [*keys, "window_seconds", "_group"]
    group_id = F.floor(F.col("_range") / group_size).cast("int")

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(*group_keys).sortWithinPartitions(
            *group_keys, F.asc_nulls_first("_range")
        )

    grouped = reports.withColumn("_group", group_id)
    if n_ranges > group_size:
        grouped = checkpoint(grouped)
        compose = partial(
            _compose_group_reports, chain=group_keys, n_ways=RANGE_ENTRIES.of(spark)
        )
        composed = repartition_and_sort(grouped).mapInArrow(compose, reports.schema)
        initial_states = _resolve_inherited_baskets(
            composed, math.ceil(n_ranges / group_size), keys
        ).withColumnRenamed("_range", "_group")
        grouped = grouped.unionByName(initial_states, allowMissingColumns=True)
    return repartition_and_sort(grouped).mapInArrow(
        partial(_propagate_open_baskets, chain=group_keys),
        _schema_with_keys(reports, keys, _INHERITED_SCHEMA),
    )


def _compute_transitions(times: np.ndarray, window_micros: int) -> np.ndarray:
    """Compute all transitions for one key's sorted, distinct timestamps in a range, using pointer doubling."""
    next_start = np.searchsorted(times, times + window_micros)
    hops = (next_start < len(times)).astype(np.int64)
    last_start = np.where(hops, next_start, np.arange(len(times)))
    while hops[last_start].any():
        hops = hops + hops[last_start]
        last_start = last_start[last_start]
    # An inherited basket starts no later than the first timestamp, which bounds where the next basket can start.
    last_start = last_start[: next_start[0] + 1]
    hops = hops[: next_start[0] + 1]
    run_ends = np.flatnonzero(
        np.append((np.diff(last_start) != 0) | (np.diff(hops) != 0), True)
    )
    transitions = np.empty(len(run_ends), _TRANSITION_DTYPE)
    transitions["after"], transitions["until"] = (
        np.append(_NO_TIMESTAMP, times[run_ends[:-1]]),
        times[run_ends],
    )
    transitions["started"], transitions["basket_no"], transitions["is_exact"] = (
        times[last_start[run_ends]],
        hops[run_ends] + 1,
        True,
    )
    return transitions


def _slice_transitions(
    transitions: np.ndarray, expected_close: int, n_ways: int
) -> np.ndarray:
    """Return at most ``n_ways`` consecutive transitions, including the one for ``expected_close``."""
    start = min(
        np.searchsorted(transitions["until"], expected_close),
        max(len(transitions) - n_ways, 0),
    )
    return transitions[start : start + n_ways]


def _build_boundary_reports(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    limits: Sequence[int],
    n_ways: int,
) -> Iterator[pa.RecordBatch]:
    """Yield reports for a range's first and last keys, the only ones that can span multiple ranges."""
    for table in coalesce_batches(batches):
        offsets = [0, *(np.flatnonzero(key_changes(table, keys)) + 1), table.num_rows]
        for start, stop in {(offsets[0], offsets[1]), (offsets[-2], offsets[-1])}:
            times, first_row = (
                np.unique(to_microseconds(table["ts"][start:stop])),
                table[start : start + 1],
            )
            for window_seconds in limits:
                start_time, _ = get_open_basket(first_row, window_seconds) or (
                    _NO_TIMESTAMP,
                    0,
                )
                expected_close = start_time + window_seconds * MICROSECONDS_PER_SECOND
                record = {
                    **{key: first_row[key] for key in keys},
                    "window_seconds": pa.array([window_seconds], pa.int32()),
                    "_range": first_row["_range"],
                    "last_time": [times[-1]],
                    "expected": [expected_close],
                    "ways": [
                        _slice_transitions(
                            _compute_transitions(
                                times, window_seconds * MICROSECONDS_PER_SECOND
                            ),
                            expected_close,
                            n_ways,
                        ).tobytes()
                    ],
                }
                yield from pa.table(record).to_batches()


def _group_reports(
    batches: Iterable[pa.RecordBatch], chain: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    reports = (
        batch[row : row + 1] for batch in batches for row in range(batch.num_rows)
    )
    return (
        group
        for _, group in groupby(
            reports, key=lambda report: report.select(chain).to_pylist()
        )
    )


def _get_report_values(report: pa.RecordBatch, *names: str) -> tuple:
    return tuple(report[name][0].as_py() for name in names)


def _decode_transitions(report: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(report["ways"][0].as_py(), _TRANSITION_DTYPE)


def _apply_transitions(states: np.ndarray, report: pa.RecordBatch) -> np.ndarray:
    """Advance each basket state across a report's range, estimating the result if its transition was not reported."""
    window_seconds, last_time = _get_report_values(
        report, "window_seconds", "last_time"
    )
    transitions = _decode_transitions(report)
    window_micros = window_seconds * MICROSECONDS_PER_SECOND
    close_times = states["started"] + window_micros
    selected = transitions.take(
        np.searchsorted(transitions["until"], close_times), mode="clip"
    )
    is_reported = (selected["after"] < close_times) & (close_times <= selected["until"])
    stays_open = close_times > last_time
    estimated_starts = last_time - (last_time - close_times) % window_micros

    next_states = states.copy()
    next_states["started"] = np.select(
        [is_reported, stays_open],
        [selected["started"], states["started"]],
        estimated_starts,
    )
    next_states["basket_no"] += np.where(is_reported, selected["basket_no"], 0)
    next_states["is_exact"] &= np.where(is_reported, selected["is_exact"], stays_open)
    return next_states


def _compose_group_reports(
    batches: Iterable[pa.RecordBatch], chain: Sequence[str], n_ways: int
) -> Iterator[pa.RecordBatch]:
    """Compose each group's reports into a single report that covers all of its ranges."""
    for reports in _group_reports(batches, chain):
        first_report = next(reports)
        window_seconds, last_time, expected_close = _get_report_values(
            first_report, "window_seconds", "last_time", "expected"
        )
        transitions = _decode_transitions(first_report)
        latest_close = last_time + window_seconds * MICROSECONDS_PER_SECOND
        for report in reports:
            # A basket still open after the preceding ranges uses this range's transitions directly.
            direct = _decode_transitions(report).copy()
            direct["after"] = np.maximum(direct["after"], last_time)
            direct = direct[direct["after"] < np.minimum(direct["until"], latest_close)]
            transitions = _slice_transitions(
                np.concatenate([_apply_transitions(transitions, report), direct]),
                expected_close,
                n_ways,
            )
            (last_time,) = _get_report_values(report, "last_time")
        key_columns = {name: first_report[name] for name in chain[:-1]} | {
            "_range": first_report["_group"]
        }
        yield pa.record_batch(
            {
                **key_columns,
                "last_time": [last_time],
                "expected": [expected_close],
                "ways": [transitions.tobytes()],
            }
        )


def _propagate_open_baskets(
    batches: Iterable[pa.RecordBatch], chain: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the open basket at the start of each range.

    A row with a null ``_range``, if present, supplies the group's initial state.
    """
    for reports in _group_reports(batches, chain):
        state = np.array([(_NO_TIMESTAMP, 0, True)], _STATE_DTYPE)
        for report in reports:
            if not report["_range"][0].is_valid:
                state[0] = _get_report_values(report, *state.dtype.names)
                continue
            if state["basket_no"][0]:
                key_columns = {name: report[name] for name in (*chain[:-1], "_range")}
                yield pa.record_batch(
                    key_columns
                    | {name: state[name].tolist() for name in state.dtype.names}
                )
            state = _apply_transitions(state, report)
