"""Reader for subscriber files: CSV with a header. Fields may be double-quoted but cannot contain double quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import (
    DECIMAL_PATTERN,
    UNSIGNED_INT_PATTERN,
    pushdown_barrier,
    full_match,
)
from habitlens.sources.lines import ParsedLines, scan_text

PLAN_COLUMNS = ("intl_plan", "voice_plan")
USAGE_COLUMNS = (
    "vmail_messages",
    "day_minutes",
    "day_calls",
    "day_charge",
    "eve_minutes",
    "eve_calls",
    "eve_charge",
    "night_minutes",
    "night_calls",
    "night_charge",
    "intl_minutes",
    "intl_calls",
    "intl_charge",
    "service_calls",
)

_ID_PATTERN = f'(?:"{UNSIGNED_INT_PATTERN}"|{UNSIGNED_INT_PATTERN})'
_NUMBER_PATTERN = f'(?:{DECIMAL_PATTERN}|"{DECIMAL_PATTERN}")'
_TEXT_PATTERN = '(?:"[^"]*"|[^",]*)'

# Name, data type and validation pattern of each field, in file order.
_FIELDS = (
    ("subscriber_id", "bigint", _ID_PATTERN),
    ("district", "string", _TEXT_PATTERN),
    ("account_length", "int", _TEXT_PATTERN),
    ("area_code", "string", _TEXT_PATTERN),
    *((name, "string", _TEXT_PATTERN) for name in PLAN_COLUMNS),
    *((name, "double", _NUMBER_PATTERN) for name in USAGE_COLUMNS),
    ("churn", "string", _TEXT_PATTERN),
)

# Matches a field and its trailing comma, capturing the value without the enclosing quotes.
_FIELD_CONTENT_PATTERN = r'\G"?((?<=")[^"]*|[^",]*)"?,'


def parse_subscriber_lines(lines: DataFrame) -> ParsedLines:
    """Parse subscriber lines, skipping each file's header. Text is kept verbatim, so empty strings are not null."""
    line = F.col("raw_line")
    field_values = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    parsed_cols = {
        name: F.get("fields", index).try_cast(dtype)
        for index, (name, dtype, _) in enumerate(_FIELDS)
    }
    return ParsedLines(
        lines.filter(F.col("line_no") != 1)
        .withColumn(
            "is_valid",
            pushdown_barrier(
                full_match(line, ",".join(pattern for _, _, pattern in _FIELDS))
            ),
        )
        .withColumn("fields", pushdown_barrier(F.when(F.col("is_valid"), field_values)))
        .withColumns(parsed_cols)
        .drop("fields")
    )


def scan_subscribers(
    spark: SparkSession, path: str, strict: bool = True, rejects_dir: str | None = None
) -> DataFrame:
    """Read subscriber files.

    Malformed lines are written to ``rejects_dir`` if set. Otherwise they fail the query if ``strict``, or are skipped.
    """
    return parse_subscriber_lines(scan_text(spark, path)).rows(strict, rejects_dir)
