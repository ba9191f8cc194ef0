"""Ranking, running total and sampling operators that tolerate data skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED, TRAIN_FRACTION, is_training, uniform_draw
from habitlens.runtime import checkpoint

SortOrder = Sequence[Column | str]


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with matching schemas, prepending a ``label_column`` that holds each one's key in ``tables``."""
    labelled = (
        table.select(F.lit(label).alias(label_column), "*")
        for label, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot keys stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order, 1).drop("rank")


def top_k_rows(rows: DataFrame, order: SortOrder, k: int, offset: int = 0) -> DataFrame:
    """Return the first ``k`` rows after skipping ``offset``, with a 1-based global ``rank``."""
    top_rows = (
        rows.orderBy(*order).limit(offset + k).coalesce(1).sortWithinPartitions(*order)
    )
    ranked = top_rows.withColumn(
        "rank", (F.monotonically_increasing_id() + 1).cast("int")
    )
    return ranked.filter(F.col("rank") > offset)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add the cumulative sum of each amount, ordered by ``order`` and grouped by ``keys``, if any.

    A plain window would sort an entire group in one task. Instead, rows are evenly range-partitioned, each
    partition is summed independently, and the subtotals of preceding partitions are added as an offset.
    """
    segment_keys = ["_group", "_range"]
    segment_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumns(segment_columns)
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *segment_keys,
            *(
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
                for name in amounts
            )
        )
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, segment_keys).withColumns(totals).drop(*segment_keys)
    )


def train_test_split(
    rows: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and test sets. Equal keys land in the same set, regardless of other rows."""
    in_training_set = is_training(*keys, share=train_fraction, seed=seed)
    return rows.filter(in_training_set), rows.filter(~in_training_set)


def sample_by_key(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Deterministically sample a fraction of the keys, keeping all their rows. A larger fraction yields a superset."""
    return (
        rows
        if fraction >= 1
        else rows.filter(uniform_draw(*keys, seed=seed) < fraction)
    )


def sample_rows(
    rows: DataFrame, n: int, keys: Sequence[Column | str], seed: int = SEED
) -> DataFrame:
    """Deterministically sample up to ``n`` rows in random order; ``keys`` should uniquely identify a row.

    A plain ordered limit would gather ``n`` rows from every task. Filtering first leaves only about ``2 * n`` in total.
    """
    draw = uniform_draw(*keys, seed=seed)
    return (
        rows.filter(draw < (2 * n + 100) / max(rows.count(), 1)).orderBy(draw).limit(n)
    )
