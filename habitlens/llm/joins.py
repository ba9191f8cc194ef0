"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.limits import BROADCAST_ROWS
from habitlens.runtime import broadcast_if_small

_NARROW_ROW_BYTES = 32


def narrow_row_equivalents(*string_columns: Column | str) -> Column:
    """Estimate the size of a row with these strings in id-only rows, to compare with the broadcast threshold."""
    return 1 + F.ceil(
        F.octet_length(F.concat_ws("", *string_columns)) / _NARROW_ROW_BYTES
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the keys with a hash of the ``spread_by`` column.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no overhead. There is one
    salt per two shuffle partitions, so a key with half of all rows adds one average partition's worth to a task.
    """
    n_salts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2, 1)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table of at most ``n_lookup_rows`` narrow rows: broadcast if small, else :func:`salted_join`."""
    if n_lookup_rows <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df``, which should be cheap to count."""
    ids = excluded_df.select("doc_id").distinct().alias("unwanted")
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("unwanted.doc_id"))
    return docs.alias("docs").join(
        broadcast_if_small(ids, excluded_df.count()), join_condition, "left_anti"
    )
