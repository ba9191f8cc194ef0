"""Helpers for array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every element. A separate ``select``
    does not prevent this, since the optimizer may inline it.
    """
    return F.transform(F.array(value), lambda x: fn(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    max_power = F.log2(F.size(sorted_array) + 1).cast("int")

    def advance(count: Column, power: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(F.sequence(max_power, F.lit(0)), F.lit(0), advance)
