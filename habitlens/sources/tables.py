"""Schemas and readers for the tables in a data directory.

Each table is a file or directory at ``<data_dir>/<name>.parquet``. Tables with a text format may instead be stored
as text files under ``<data_dir>/<name>``. In that case, raw feeds (``*_lines``) are read as numbered lines for a job
to validate, while typed tables fail on any malformed line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitlens.sources.catalog import scan_catalog
from habitlens.sources.folders import exists
from habitlens.sources.lines import scan_one_file, scan_text, with_file_metadata
from habitlens.sources.ratings import scan_ratings
from habitlens.sources.subscribers import USAGE_COLUMNS, scan_subscribers

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, release_date string, video_date string, url string, "
    "genre_flags array<int>",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "subscribers": "subscriber_id bigint, district string, account_length int, area_code string, "
    f"intl_plan string, voice_plan string, {', '.join(f'{name} double' for name in USAGE_COLUMNS)}, "
    "churn string",
    "activity_log": "event_id bigint, account_id bigint, ts timestamp_ntz, item string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "rating_lines": "file_name string, line_no bigint, raw_line string",
    "subscriber_lines": "file_name string, line_no bigint, raw_line string",
    "basket_lines": "file_name string, line_no bigint, raw_line string",
    "log_lines": "file_name string, line_no bigint, raw_line binary",
    "movie_lines": "line_no bigint, raw_line binary",
    "genre_lines": "line_no bigint, raw_line string",
}

_TEXT_READERS = {
    "ratings": scan_ratings,
    "movies": scan_catalog,
    "subscribers": scan_subscribers,
    "rating_lines": scan_text,
    "subscriber_lines": scan_text,
    "basket_lines": scan_text,
    "genre_lines": scan_one_file,
    # These two feeds are not UTF-8, so they are read as bytes and decoded by their parsers.
    "log_lines": partial(scan_text, binary=True),
    "movie_lines": partial(scan_one_file, binary=True),
}

_STREAMING_TEXT_TABLES = ("rating_lines", "basket_lines")


def table_path(base_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def _is_text_source(spark: SparkSession, data_dir: str, name: str) -> bool:
    return not exists(spark, table_path(data_dir, name)) and exists(
        spark, f"{data_dir}/{name}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name in _TEXT_READERS and _is_text_source(spark, data_dir, name):
        return _TEXT_READERS[name](spark, f"{data_dir}/{name}").select(
            StructType.fromDDL(SCHEMAS[name]).names
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source.

    Line numbers cannot be computed on a stream. For text files, apply ``with_line_numbers`` to each micro-batch.
    """
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name in _STREAMING_TEXT_TABLES and _is_text_source(spark, data_dir, name):
        return with_file_metadata(reader.text(f"{data_dir}/{name}"))
    # The streaming file source rejects a single-file path, but accepts a glob matching a file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))
