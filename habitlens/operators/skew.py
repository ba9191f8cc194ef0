"""Detect hot keys and mitigate data skew by spreading their rows across tasks.

Hot keys are detected from a sample. Sampling only affects partitioning; every row contributes to the result.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED
from habitlens.limits import (
    AGGREGATE_ROWS,
    BROADCAST_ROWS,
    MAX_TASK_ROWS,
    MIN_TASK_ROWS,
)
from habitlens.runtime import cached, checkpoint, task_count, will_be_broadcast

# Expected sample size for a key at the hot-key threshold. Enough to estimate its row count to about 10%.
_SAMPLES_PER_PARTITION = 100

# Use several salts per task so that the load stays balanced when salted keys are hash-partitioned.
_SALTS_PER_TASK = 16
_MAX_SALTS = 100_000


class RowSubset(NamedTuple):
    """A subset of a table with its estimated row count, which is 0 only if the subset is empty."""

    rows: DataFrame
    n_rows: int


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[RowSubset, RowSubset]:
    """Split rows into regular and hot-key subsets. A key is hot if it exceeds the average rows per task.

    Empty ``keys`` treats all rows as one key. Table and key sizes are estimated in a single scan, with a
    sampling fraction chosen for the smallest possible task size.
    """
    spark = df.sparkSession
    fraction = min(
        _SAMPLES_PER_PARTITION / min(MIN_TASK_ROWS.of(spark), MAX_TASK_ROWS.of(spark)),
        1.0,
    )
    with cached(
        _estimate_key_sizes(df, keys, fraction)
        if keys
        else df.agg(F.count("*").alias("size"))
    ) as key_sizes:
        n_rows = key_sizes.agg(F.sum("size")).first()[0] or 1
        n_tasks = task_count(spark, n_rows)
        all_rows = RowSubset(df, n_rows)
        no_rows = RowSubset(df.limit(0), 0)
        if n_tasks == 1:
            return all_rows, no_rows
        if not keys:
            return no_rows, all_rows
        hot_sizes = dict(key_sizes.filter(F.col("size") > n_rows / n_tasks).collect())
    if not hot_sizes:
        return all_rows, no_rows
    is_hot = _key_hash_in(keys, hot_sizes)
    n_hot = sum(hot_sizes.values())
    return RowSubset(df.filter(~is_hot), max(n_rows - n_hot, 1)), RowSubset(
        df.filter(is_hot), n_hot
    )


def aggregate_within_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` in tasks of bounded size, for many small groups that each have a single ``keys`` value.

    Map-side aggregation saves little for such groups and builds a hash table as large as the task's input. Regular
    keys are therefore repartitioned first, scaling the task count with the row count. Only hot keys are
    aggregated before the shuffle.
    """
    spark = df.sparkSession
    regular, hot = split_hot_keys(df, keys)
    n_tasks = max(
        task_count(spark, regular.n_rows),
        math.ceil(regular.n_rows / AGGREGATE_ROWS.of(spark)),
    )
    aggregated = aggregate(regular.rows.repartition(n_tasks, *keys))
    return aggregated.unionByName(aggregate(hot.rows)) if hot.n_rows else aggregated


def join_dimension(
    facts: DataFrame, dimension: DataFrame, n_dimension_rows: int, *keys: str
) -> DataFrame:
    """Inner join a narrow dimension table, broadcasting it if small enough and salting hot keys otherwise."""
    if n_dimension_rows <= BROADCAST_ROWS.of(facts.sparkSession):
        return facts.join(F.broadcast(dimension), list(keys))
    return salted_join(facts, dimension, *keys)


def join_lookup_table(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a lookup table, falling back to a salted join if it is too large to broadcast.

    The fallback checkpoints the facts before sampling them, since they may be expensive to recompute.
    """
    if will_be_broadcast(lookup):
        return facts.join(lookup, key, how)
    return salted_join(checkpoint(facts), lookup, key, how=how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting each hot key in proportion to its share of the fact rows."""
    n_rows = facts.count()
    n_tasks = task_count(facts.sparkSession, n_rows)
    n_buckets = min(_SALTS_PER_TASK * n_tasks, _MAX_SALTS)
    hot_sizes = (
        _estimate_hot_key_sizes(facts, keys, n_rows, n_buckets) if n_tasks > 1 else {}
    )
    if not hot_sizes:
        return facts.join(dimension, list(keys), how)

    # Align join key types so both sides get the same hash: equal int and long values hash differently.
    key_casts = {
        name: dtype
        for name, dtype in facts.dtypes
        if name in keys and (name, dtype) not in dimension.dtypes
    }
    dimension = dimension.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in key_casts.items()}
    )
    map_args = ", ".join(
        f"{key_hash}L, {math.ceil(n_buckets * size / n_rows)}"
        for key_hash, size in hot_sizes.items()
    )
    n_salts = F.when(
        _key_hash_in(keys, hot_sizes), F.expr(f"map({map_args})[{_key_hash_sql(keys)}]")
    ).otherwise(1)
    # The partition id spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    salt = F.pmod(F.hash(*facts.columns, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = facts.withColumn("_salt", salt).join(
        dimension.withColumn("_salt", all_salts), [*keys, "_salt"], how
    )
    return salted.drop("_salt")


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes key columns of any type. A collision only causes a regular key to be treated as hot."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _key_hash_in(keys: Sequence[str], key_hashes: Iterable[int]) -> Column:
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def _estimate_hot_key_sizes(
    df: DataFrame, keys: Sequence[str], n_rows: int, n_buckets: int
) -> dict[int, int]:
    """Estimate row counts by key hash for keys above ``n_rows / n_buckets`` rows (about ``n_buckets`` keys at most)."""
    fraction = min(_SAMPLES_PER_PARTITION * n_buckets / n_rows, 1.0)
    return dict(
        _estimate_key_sizes(df, keys, fraction)
        .filter(F.col("size") > n_rows / n_buckets)
        .collect()
    )


def _estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    sample = df.selectExpr(f"{_key_hash_sql(keys)} AS key").sample(fraction, seed=SEED)
    return sample.groupBy("key").agg(F.ceil(F.count("*") / fraction).alias("size"))
