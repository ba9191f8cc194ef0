"""Helpers for reading corpus tables and selecting the ``doc_id`` and ``text`` columns that most operators need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def coalesce_to_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias(column_name)


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), coalesce_to_empty("text"), *extra_columns
    )


def select_id_and_valid_utf8(
    docs: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Like :func:`select_id_and_text`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return select_id_and_text(docs, *extra_columns).withColumn(
        "text", F.make_valid_utf8("text")
    )
