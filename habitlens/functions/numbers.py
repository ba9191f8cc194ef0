"""Predicates for numeric columns."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and both infinities, and null for null input. Spark orders NaN above infinity."""
    number = F.col(number) if isinstance(number, str) else number
    return (number > float("-inf")) & (number < float("inf"))


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return reduce(and_, map(is_finite, columns))


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to its intended fraction: 0.1 becomes 1/10, not the slightly larger double."""
    return Fraction(value).limit_denominator(1_000_000_000)


def meets_min_fraction(count: Column, total: Column, min_fraction: float) -> Column:
    """Check whether ``count`` is at least ``min_fraction`` of ``total``, using exact arithmetic."""
    fraction = to_exact_fraction(min_fraction)
    decimal_type = "decimal(19, 0)"
    return (
        count.cast(decimal_type) * fraction.denominator
        >= total.cast(decimal_type) * fraction.numerator
    )
