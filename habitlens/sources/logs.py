"""Reader for shop logs: Big5-encoded CSV with a header and no quoting, one selected item per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import starts_with_fields, pushdown_barrier, decode_latin1
from habitlens.functions.timestamps import parse_meridiem_timestamp
from habitlens.sources.lines import ParsedLines, scan_text

# Printable ASCII except space and comma, so item codes round-trip through transaction files.
_ITEM_CODE_PATTERN = "[!-+\\--~]+"


def _extract_field(line: Column, index: int) -> Column:
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def parse_log_lines(
    lines: DataFrame, time_field: int = 0, item_field: int = 4
) -> ParsedLines:
    """Parse ``ts`` and ``item`` from log lines, skipping each file's header.

    The comma byte never occurs inside a Big5 character, so lines are split at the byte level and encoding
    errors in other fields do not affect parsing.
    """
    line = decode_latin1(F.col("raw_line"))
    field_patterns = ["[^,]*+"] * (max(time_field, item_field) + 1)
    field_patterns[item_field] = _ITEM_CODE_PATTERN
    return ParsedLines(
        lines.filter(F.col("line_no") != 1)
        .withColumn("ts", _extract_field(line, time_field))
        .withColumn("ts", pushdown_barrier(parse_meridiem_timestamp(F.col("ts"))))
        .withColumn("item", _extract_field(line, item_field))
        .withColumn(
            "is_valid",
            starts_with_fields(line, ",", *field_patterns) & F.col("ts").isNotNull(),
        )
    )


def scan_event_log(
    spark: SparkSession,
    path: str,
    time_field: int = 0,
    item_field: int = 4,
    strict: bool = True,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Read shop logs.

    Malformed lines are written to ``rejects_dir`` if set. Otherwise they fail the query if ``strict``, or are skipped.
    """
    return parse_log_lines(
        scan_text(spark, path, binary=True), time_field, item_field
    ).rows(strict, rejects_dir)
