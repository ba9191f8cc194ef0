"""Sessionise event logs into baskets that span less than a time limit from their first event.

Each basket's start depends on the previous one, so neither a window function nor ``session_window`` applies; each
key's events must be scanned in order. Regular keys are hash-partitioned and scanned after a single shuffle. Hot
keys, which exceed the average rows per task, are range-partitioned evenly by time. Each range receives the open
basket carried over from earlier ranges, so all ranges can be scanned in parallel.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlens.operators.arrays import (
    MICROSECONDS_PER_SECOND,
    key_changes,
    to_microseconds,
    rebatch_by_key,
)
from habitlens.operators.basket_chain import get_open_basket, with_open_baskets
from habitlens.operators.skew import split_hot_keys
from habitlens.runtime import task_count

BASKET_SECONDS = 6000

_ROWS_PER_BATCH = 50_000

_BASKET_SCHEMA = "window_seconds int, basket_no bigint, started_at timestamp_ntz"


def assign_baskets(
    events: DataFrame, keys: Sequence[str] = (), seconds: int = BASKET_SECONDS
) -> DataFrame:
    """Add ``basket_no`` (1-based within each key) and ``started_at`` to events with a non-null ``ts``.

    An event belongs to the open basket if it is less than ``seconds`` after that basket's first event; otherwise
    it starts a new one. Identical rows are deduplicated. Empty ``keys`` treats all events as one sequence.
    """
    assigned = _sessionise_events(
        events,
        keys,
        [seconds],
        lambda table: table,
        _extend_schema(events, _BASKET_SCHEMA),
    )
    return assigned.drop("window_seconds")


def build_time_baskets(
    events: DataFrame, keys: Sequence[str] = (), seconds: int = BASKET_SECONDS
) -> DataFrame:
    """Aggregate each basket from :func:`assign_baskets` to ``ended_at``, ``n_events`` and sorted distinct ``items``."""
    return build_time_baskets_for_limits(events, keys, [seconds]).drop("window_seconds")


def build_time_baskets_for_limits(
    events: DataFrame, keys: Sequence[str], limits: Sequence[int]
) -> DataFrame:
    """Compute :func:`build_time_baskets` for each limit from a single sort, labelling rows with ``window_seconds``."""
    basket_keys = [*keys, "window_seconds", "basket_no", "started_at"]

    def aggregate_baskets(assigned: pa.Table) -> pa.Table:
        aggregations = [("ts", "max"), ("ts", "count"), ("item", "distinct")]
        grouped = assigned.group_by(basket_keys, use_threads=False).aggregate(
            aggregations
        )
        return grouped.rename_columns([*basket_keys, "ended_at", "n_events", "items"])

    def merge_partials(partials: DataFrame) -> DataFrame:
        return (
            partials.select("*", F.posexplode_outer("items").alias("place", "item"))
            .groupBy(basket_keys)
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum(F.when(F.col("place") > 0, 0).otherwise(F.col("n_events"))).alias(
                    "n_events"
                ),
                F.collect_set("item").alias("items"),
            )
        )

    aggregate_ddl = f"ended_at timestamp_ntz, n_events bigint, items array<{dict(events.dtypes)['item']}>"
    schema = _extend_schema(events.select(*keys), f"{_BASKET_SCHEMA}, {aggregate_ddl}")
    return _sessionise_events(
        events, keys, limits, aggregate_baskets, schema, merge_partials
    ).withColumn("items", F.sort_array("items"))


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def _sessionise_events(
    events: DataFrame,
    keys: Sequence[str],
    limits: Sequence[int],
    finish: Callable[[pa.Table], pa.Table],
    schema: StructType,
    merge_partials: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign baskets and apply ``finish`` in the same task. ``merge_partials`` combines baskets that span ranges."""
    if min(limits) < 1:
        raise ValueError("A basket's time limit must be at least one second.")
    if dict(events.dtypes)["ts"] != "timestamp_ntz":
        raise TypeError("ts must be a timestamp without time zone.")
    spark = events.sparkSession
    limits = sorted(set(limits))
    sessionise = partial(
        _sessionise_partition,
        columns=events.columns,
        keys=keys,
        limits=limits,
        finish=finish,
    )
    sort_columns = [
        *keys,
        "ts",
        *(name for name in events.columns if name not in (*keys, "ts")),
    ]
    regular, hot = split_hot_keys(events, keys)
    results = []
    if regular.n_rows or not hot.n_rows:
        # Without keys, this branch only runs when all events fit in a single task.
        by_hash = regular.rows.repartition(task_count(spark, regular.n_rows), *keys)
        results.append(
            by_hash.sortWithinPartitions(*sort_columns).mapInArrow(sessionise, schema)
        )
    if hot.n_rows:
        # Deduplicate, then range-partition on all columns so that a burst at one timestamp can span ranges.
        n_ranges = task_count(spark, hot.n_rows)
        by_range = (
            hot.rows.distinct()
            .repartitionByRange(n_ranges, *sort_columns)
            .sortWithinPartitions(*keys, "ts")
        )
        results.append(
            merge_partials(
                with_open_baskets(by_range, n_ranges, keys, limits).mapInArrow(
                    sessionise, schema
                )
            )
        )
    return reduce(DataFrame.unionByName, results)


def _sessionise_partition(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    keys: Sequence[str],
    limits: Sequence[int],
    finish: Callable[[pa.Table], pa.Table],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, keys, _ROWS_PER_BATCH):
        deduplicated = batch.select(columns).filter(
            np.append(True, key_changes(batch, columns))
        )
        times = to_microseconds(deduplicated["ts"])
        key_changed = key_changes(deduplicated, keys)
        for limit in limits:
            starts, basket_nos = _sessionise_timestamps(
                times,
                key_changed,
                limit * MICROSECONDS_PER_SECOND,
                get_open_basket(batch, limit),
            )
            assigned = (
                deduplicated.append_column(
                    "window_seconds", pa.array(np.full(len(times), limit, np.int32))
                )
                .append_column("basket_no", pa.array(basket_nos))
                .append_column("started_at", pa.array(starts, pa.timestamp("us")))
            )
            yield from finish(assigned).to_batches(_ROWS_PER_BATCH)


def _sessionise_timestamps(
    times: np.ndarray,
    key_changed: np.ndarray,
    limit_us: int,
    open_basket: tuple[int, int] | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's basket start time and number. The open basket's start is prepended as a synthetic event."""
    started_at, basket_no = open_basket or (times[0], 1)
    times = np.append(started_at, times)
    is_new_key = np.append([True, False], key_changed)
    # Treat each key change as a gap of one full time limit, so all keys can be processed in a single pass.
    elapsed = np.cumsum(
        np.where(
            is_new_key,
            limit_us,
            np.minimum(np.diff(times, prepend=started_at), limit_us),
        )
    )
    next_start = np.searchsorted(elapsed, elapsed + limit_us).tolist()
    is_start, row = np.zeros(len(times), bool), 0
    while row < len(next_start):
        is_start[row], row = True, next_start[row]
    basket_ids = np.cumsum(is_start)
    key_offsets = np.append(1 - basket_no, basket_ids[is_new_key][1:] - 1)
    return (
        times[is_start][basket_ids - 1][1:],
        (basket_ids - key_offsets[np.cumsum(is_new_key) - 1])[1:],
    )
