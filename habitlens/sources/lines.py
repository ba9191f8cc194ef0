"""Readers that load text files as numbered lines, and a container for the parse results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.runtime import broadcast_if_small, cached, checkpoint

# For small inputs, Spark derives the split size from the core count, which changes as executors are added or removed.
# At or above this many splits per core, splits have a fixed maximum size.
_SPLITS_PER_CORE = 4


def with_file_metadata(text_df: DataFrame, binary: bool = False) -> DataFrame:
    """Return each line of a batch or streaming text scan with its source file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary" if binary else "string").alias("raw_line"),
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert :func:`with_file_metadata` rows to ``file_name, line_no, raw_line``, numbered from 1 in each file.

    A first pass counts the lines in each split to compute its line number offset, so large files are still read
    in parallel, without sorting their lines or moving them to one partition. Small inputs are checkpointed first
    to guarantee that both passes see the same splits.
    """
    split_key = ["file_path", "split_start"]
    indexed_df = text_df.withColumn("serial", F.monotonically_increasing_id())
    if (
        text_df.rdd.getNumPartitions()
        < _SPLITS_PER_CORE * text_df.sparkSession.sparkContext.defaultParallelism
    ):
        indexed_df = checkpoint(indexed_df)
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    cumulative_lines = F.sum(F.col("last") - F.col("first") + 1).over(file_window)
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    splits = checkpoint(
        indexed_df.groupBy(split_key)
        .agg(F.min("serial").alias("first"), F.max("serial").alias("last"))
        .withColumns(
            {
                "file_name": F.url_decode(encoded_name),
                "shift": cumulative_lines - F.col("last"),
            }
        )
    )
    line_no = F.when(
        F.col("serial").between(F.col("first"), F.col("last")),
        F.col("serial") + F.col("shift"),
    )
    split_error = F.raise_error(
        F.concat(
            "file_path", F.lit(" or its splits changed after its lines were counted.")
        )
    )
    return indexed_df.join(
        broadcast_if_small(splits, splits.count()), split_key, "left"
    ).select("file_name", line_no.otherwise(split_error).alias("line_no"), "raw_line")


def scan_text(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read a text file or flat directory as numbered lines. If ``binary`` is set, lines are left undecoded."""
    return with_line_numbers(with_file_metadata(spark.read.text(path), binary))


def scan_one_file(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Like :func:`scan_text`, but reject multiple files, for feeds keyed and ordered by line number alone."""
    if (n_files := len(spark.read.text(path).inputFiles())) > 1:
        raise ValueError(f"{path} must hold one file, not {n_files}.")
    return scan_text(spark, path, binary)


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines with their source position, ``raw_line``, an ``is_valid`` flag and the typed fields."""

    lines: DataFrame

    @property
    def _position(self) -> list[str]:
        return [name for name in ("file_name", "line_no") if name in self.lines.columns]

    @property
    def valid(self) -> DataFrame:
        """The source position and typed fields of valid lines."""
        return self.lines.filter("is_valid").drop("is_valid", "raw_line")

    @property
    def rejected(self) -> DataFrame:
        """The source position and raw content of malformed lines."""
        return self.lines.filter(~F.col("is_valid")).select(*self._position, "raw_line")

    @contextmanager
    def parsed_once(self) -> Iterator["ParsedLines"]:
        """Yield a cached copy so that reading both :attr:`valid` and :attr:`rejected` parses the input only once."""
        with cached(
            self.lines.withColumn(
                "raw_line", F.when(~F.col("is_valid"), F.col("raw_line"))
            )
        ) as lines:
            yield ParsedLines(lines)

    def rows(self, strict: bool, rejects_dir: str | None = None) -> DataFrame:
        """Return the :attr:`valid` rows.

        If ``rejects_dir`` is set, the :attr:`rejected` lines are written there as Parquet; it must not already exist.
        Otherwise a malformed line fails the query with its position if ``strict`` is set, and is skipped if not.
        """
        if rejects_dir:
            with self.parsed_once() as lines:
                lines.rejected.write.parquet(rejects_dir)
                return checkpoint(lines.valid)
        if not strict:
            return self.valid
        position = F.concat_ws(
            ":", *(F.col(name).cast("string") for name in self._position)
        )
        validity_check = F.assert_true(
            "is_valid", F.concat(F.lit("Malformed line at "), position)
        )
        return self.lines.filter(validity_check.isNull()).drop("is_valid", "raw_line")
