"""Parse delimited text and format values for reports."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric formats accepted in input files. Eighteen digits always fit in a 64-bit integer.
UNSIGNED_INT_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]{1,9}(?:[.][0-9]+)?"


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown by wrapping ``value`` in a single-element explode. Use as a top-level column.

    Spark inlines a column's expression into every filter that references it, which would repeat expensive parsing.
    """
    return F.explode(F.array(value))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. A ``$`` anchor would accept a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def starts_with_fields(line: Column, separator: str, *patterns: str) -> Column:
    """Check whether the leading fields of a line fully match ``patterns``, ignoring any remaining fields."""
    separator_pattern = re.escape(separator)
    return line.rlike(
        rf"\A{separator_pattern.join(patterns)}(?:{separator_pattern}|\z)"
    )


def split_fields(line: Column, separator: str, limit: int = -1) -> Column:
    """Split a line on a literal separator, preserving empty fields."""
    return F.split(line, re.escape(separator), limit)


def parse_unsigned_int(text: Column) -> Column:
    """Parse ASCII digits as a bigint, or return null. A plain cast would accept signs and padding."""
    return F.when(full_match(text, UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def decode_latin1(raw_bytes: Column) -> Column:
    """Decode bytes as ISO-8859-1. Every byte maps to one character, so decoding cannot fail."""
    return F.decode(raw_bytes, "ISO-8859-1")


def join_with_spaces(values: Column | str) -> Column:
    """Join array elements with single spaces."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), " ")


def format_array(values: Column | str) -> Column:
    """Format an array of strings as ``[a,b]``."""
    return F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of integer-valued decimals as ``71.40%``, or return null if the denominator is 0.

    Rounds half up using integer arithmetic, since floating-point error can round ties the wrong way.
    """
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, F.nullifzero(denominator * 2)
    )
    integer_part = F.call_function("div", basis_points, F.lit(100))
    return F.when(
        basis_points.isNotNull(),
        F.format_string("%d.%02d%%", integer_part, basis_points % 100),
    )
