"""Reader and writer for transaction files: one basket per line, with space-separated items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import join_with_spaces, split_fields


def parse_basket_items(line: Column) -> Column:
    """Return the distinct items in a line, sorted by code point. A blank line yields an empty basket."""
    return F.sort_array(F.array_distinct(F.array_remove(split_fields(line, " "), "")))


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the parsed ``items``. Every line is a valid basket, so none are rejected."""
    return lines.withColumn("items", parse_basket_items(F.col("raw_line"))).drop(
        "raw_line"
    )


def scan_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read transaction files into a single ``items`` column."""
    return spark.read.text(path).select(
        parse_basket_items(F.col("value")).alias("items")
    )


def write_baskets(
    baskets: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    """Write the ``items`` column as transaction files, optionally partitioned by a column."""
    part_cols = [partition_by] if partition_by else []
    baskets.select(*part_cols, join_with_spaces("items").alias("value")).write.mode(
        mode
    ).partitionBy(part_cols).text(path)
