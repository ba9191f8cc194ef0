"""Readers for the movie catalog and genre lookup files. Both are ``|``-delimited, with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import (
    UNSIGNED_INT_PATTERN,
    starts_with_fields,
    decode_latin1,
    split_fields,
)
from habitlens.sources.lines import ParsedLines, scan_one_file, scan_text

# The text fields after the id, in file order. One flag per genre follows them.
TEXT_COLUMNS = ("title", "release_date", "video_date", "url")

_FIELD_PATTERN = "[^|]*"
_INDEX_PATTERN = "(?:0|[1-9][0-9]{0,8})"


def parse_catalog_lines(lines: DataFrame) -> ParsedLines:
    """Parse ISO-8859-1 catalog lines. The id and title fields are required; only the exact value "1" sets a flag."""
    line = decode_latin1(F.col("raw_line"))
    fields = split_fields(line, "|")
    flags = F.slice(fields, len(TEXT_COLUMNS) + 2, F.size(fields))
    parsed_cols = {
        "is_valid": starts_with_fields(line, "|", UNSIGNED_INT_PATTERN, _FIELD_PATTERN),
        "movie_id": F.get(fields, 0).try_cast("bigint"),
        **{
            name: F.get(fields, index)
            for index, name in enumerate(TEXT_COLUMNS, start=1)
        },
        "genre_flags": F.transform(flags, lambda flag: (flag == "1").cast("int")),
    }
    return ParsedLines(lines.withColumns(parsed_cols))


def parse_genre_lines(lines: DataFrame) -> DataFrame:
    """Parse ``name|index`` lines into ``genre_id, genre``.

    Empty lines and lines without a valid integer index are skipped. For duplicate indexes, the last line is kept.
    """
    line = F.col("raw_line")
    fields = split_fields(line, "|")
    return (
        lines.filter(starts_with_fields(line, "|", _FIELD_PATTERN, _INDEX_PATTERN))
        .groupBy(F.get(fields, 1).try_cast("int").alias("genre_id"))
        .agg(F.max_by(F.get(fields, 0), "line_no").alias("genre"))
    )


def scan_catalog(
    spark: SparkSession, path: str, strict: bool = True, rejects_dir: str | None = None
) -> DataFrame:
    """Read a catalog file.

    Malformed lines are written to ``rejects_dir`` if set. Otherwise they fail the query if ``strict``, or are skipped.
    """
    return parse_catalog_lines(scan_text(spark, path, binary=True)).rows(
        strict, rejects_dir
    )


def scan_genres(spark: SparkSession, path: str) -> DataFrame:
    """Read a genre lookup file."""
    return parse_genre_lines(scan_one_file(spark, path))
