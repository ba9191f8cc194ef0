"""Writer for a job's output tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitlens.runtime import run_concurrently, get_shared_dir
from habitlens.sources.lines import ParsedLines
from habitlens.sources.tables import table_path


class Outputs:
    """Writes named tables under one directory, using the data directory layout so other jobs can read them.

    If no directory is given, a new one in the cluster's shared storage is used. Each write overwrites only
    the named table.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            output_dir or f"{get_shared_dir(spark)}/habitlens-run-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path for an output that is not a plain table, such as a model or text files."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so downstream steps use the saved data."""
        path = table_path(self.folder, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return the saved tables in the same order."""
        return run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def load(self, name: str, parsed: ParsedLines) -> list[DataFrame]:
        """Write valid lines to the table ``name`` and malformed lines to ``rejected_lines``, and return both."""
        with parsed.parsed_once() as lines:
            return self.write_all(**{name: lines.valid}, rejected_lines=lines.rejected)
