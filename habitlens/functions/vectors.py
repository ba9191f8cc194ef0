"""Double-precision vector arithmetic on named array columns of equal length, summed from left to right.

Spark interprets array lambdas element by element. With ``unrolled``, the sum is also unrolled for vectors of the
default length. This adds a few tenths of a second of planning and compilation but runs several times faster,
so it is worthwhile for DataFrames with one row per rating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default factor vector length, unless a job overrides it.
DEFAULT_UNROLL_LENGTH = 50


def _sum_elementwise(term: str, left: str, right: str, unrolled: bool) -> Column:
    """Sum the SQL template ``term`` over the paired elements ``{x}`` and ``{y}`` of two array columns."""
    left, right = f"`{left}`", f"`{right}`"
    terms_sql = f"zip_with({left}, {right}, (x, y) -> {term.format(x='double(x)', y='double(y)')})"
    aggregate_sql = f"aggregate({terms_sql}, 0d, (total, term) -> total + term)"
    if not unrolled:
        return F.expr(aggregate_sql)
    unrolled_sql = " + ".join(
        term.format(x=f"double(get({left}, {i}))", y=f"double(get({right}, {i}))")
        for i in range(DEFAULT_UNROLL_LENGTH)
    )
    return F.expr(
        f"if(size({left}) = {DEFAULT_UNROLL_LENGTH}, {unrolled_sql}, {aggregate_sql})"
    )


def dot(left: str, right: str, unrolled: bool = False) -> Column:
    """Compute the dot product."""
    return _sum_elementwise("{x} * {y}", left, right, unrolled)


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def cosine(left: str, right: str) -> Column:
    """Compute cosine similarity, returning null if either vector is all zeros."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def squared_distance(left: str, right: str, unrolled: bool = False) -> Column:
    """Compute the squared Euclidean distance."""
    return _sum_elementwise("pow({x} - {y}, 2)", left, right, unrolled)


def cast_to_double(vector: str) -> Column:
    """Cast a vector to ``array<double>``, preserving the column name."""
    return F.col(vector).cast("array<double>").alias(vector)


def is_nonzero_vector(vector: str) -> Column:
    """Return false for a zero vector, for which cosine similarity is undefined."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
