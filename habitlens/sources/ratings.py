"""Reader for rating files: headerless TSV with user, movie, rating and an optional timestamp in epoch seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import (
    DECIMAL_PATTERN,
    UNSIGNED_INT_PATTERN,
    starts_with_fields,
    split_fields,
    parse_unsigned_int,
)
from habitlens.sources.lines import ParsedLines, scan_text

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def parse_rating_lines(lines: DataFrame) -> ParsedLines:
    """Parse rating lines, validating the first three fields. An invalid or missing timestamp becomes null."""
    line = F.col("raw_line")
    fields = split_fields(line, "\t", limit=5)
    parsed_cols = {
        "is_valid": starts_with_fields(
            line, "\t", UNSIGNED_INT_PATTERN, UNSIGNED_INT_PATTERN, DECIMAL_PATTERN
        ),
        "user_id": F.get(fields, 0).try_cast("bigint"),
        "movie_id": F.get(fields, 1).try_cast("bigint"),
        "rating": F.get(fields, 2).try_cast("double"),
        "rated_at": parse_unsigned_int(F.get(fields, 3)),
    }
    return ParsedLines(lines.withColumns(parsed_cols))


def scan_ratings(
    spark: SparkSession, path: str, strict: bool = True, rejects_dir: str | None = None
) -> DataFrame:
    """Read rating files.

    Malformed lines are written to ``rejects_dir`` if set. Otherwise they fail the query if ``strict``, or are skipped.
    """
    return parse_rating_lines(scan_text(spark, path)).rows(strict, rejects_dir)
