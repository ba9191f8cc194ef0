"""Spark runtime helpers for shared storage, checkpointing, caching, broadcasts and concurrent actions."""

import atexit
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from habitlens.limits import BROADCAST_ROWS, MATRIX_ROWS, MAX_TASK_ROWS, MIN_TASK_ROWS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cap the tasks per input split to avoid over-partitioning a small table on a large cluster.
_TASKS_PER_SPLIT = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, which is shared by all executors and survives their loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = _create_temp_dir()
    if current_dir is None or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_temp_dir() -> str:
    """Create a local temporary directory that is removed on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="habitlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, pinning the partitioning and truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of :func:`checkpoint` and the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed_df), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. An already cached DataFrame stays cached."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the broadcast limit; otherwise return ``rows`` unchanged."""
    return F.broadcast(rows) if n_rows <= BROADCAST_ROWS.of(rows.sparkSession) else rows


def will_be_broadcast(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the auto-broadcast threshold, without running a job."""
    n_bytes = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        n_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def collect_if_small(vectors: DataFrame) -> pa.Table | None:
    """Collect the vectors, or return None if they exceed ``MATRIX_ROWS``. Fetches at most one row over the limit."""
    max_rows = MATRIX_ROWS.of(vectors.sparkSession)
    table = vectors.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def repartition_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle, before expensive parsing or training."""
    return _repartition_if_needed(df, keys, min_gain=2)


def repartition_vectors(df: DataFrame) -> DataFrame:
    """Like :func:`repartition_scan`, but by the first column and for any scan with no more splits than cores.

    Such splits can be smaller than a Parquet row group, which leaves most of them empty. Ranking or clustering
    a vector costs far more than shuffling it, so a possibly redundant shuffle is worthwhile.
    """
    return _repartition_if_needed(df, df.columns[:1], min_gain=1)


def _repartition_if_needed(
    df: DataFrame, keys: Sequence[str], min_gain: int
) -> DataFrame:
    n_splits = max(df.rdd.getNumPartitions(), 1)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, _TASKS_PER_SPLIT * n_splits
    )
    return df.repartition(n_tasks, *keys) if n_tasks >= min_gain * n_splits else df


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough tasks to average at most ``MAX_TASK_ROWS`` each, using every core if there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / MIN_TASK_ROWS.of(spark)),
    )
    return max(math.ceil(n_rows / MAX_TASK_ROWS.of(spark)), parallelism, 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as parameters or metrics. Arrow avoids a Python job on read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
