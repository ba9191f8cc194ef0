"""Parquet tables versioned by sequential commits, for upserts and streaming writes.

Commit ``n`` (1-based) writes the directory ``commit=n`` and becomes visible once its ``_SUCCESS`` marker exists.
The table writes the marker itself if Spark is configured not to. Committed data is immutable and replaying the last
commit is a no-op, so a job can be rerun after a failure at any point without losing or duplicating rows.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitlens.runtime import create_small_df
from habitlens.sources.folders import DirectoryTracker, list_dir, exists, write_bytes


class CommittedTable(ABC):
    """Base class for versioned tables. Subclasses define which commit directories make up each version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own = DirectoryTracker(spark)

    def last_commit(self) -> int:
        """Return the latest completed commit number, or 0 for a new table."""
        matches = (
            re.fullmatch(r"commit=(\d+)", name)
            for name in list_dir(self._spark, self._path)
        )
        versions_desc = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return next(
            (version for version in versions_desc if self._is_finished(version)), 0
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at commit ``as_of``, which must be the latest (the default) or the one before it."""
        return self._scan(self._parts(self.last_commit() if as_of is None else as_of))

    def commit(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as commit ``version``, which must equal the latest commit (a no-op) or directly follow it."""
        latest_version = self.last_commit()
        if version == latest_version:
            return
        if version != latest_version + 1:
            raise ValueError(
                f"Commit {version} does not follow {latest_version}, the last one of {self._path}."
            )
        self._own.claim(self._folder(version))
        commit_df = self._content(
            version, rows.select(StructType.fromDDL(self._schema).names)
        )
        commit_df.write.mode("overwrite").parquet(self._folder(version))
        if not self._is_finished(version):
            write_bytes(self._spark, self._marker(version), b"")
        if self.last_commit() != version:
            raise OSError(
                f"Commit {version} of {self._path} was written but cannot be seen."
            )
        # Retain the previous version for in-flight readers and replayed batches.
        self._own.keep_only(
            {
                self._folder(n)
                for n in (*self._parts(version), *self._parts(version - 1))
            }
        )

    @abstractmethod
    def _parts(self, version: int) -> list[int]:
        """Return the numbers of the commits whose directories make up the table at ``version``."""

    def _content(self, version: int, rows: DataFrame) -> DataFrame:
        return rows

    def _folder(self, version: int) -> str:
        return f"{self._path}/commit={version}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_SUCCESS"

    def _is_finished(self, version: int) -> bool:
        return exists(self._spark, self._marker(version))

    def _scan(self, numbers: list[int]) -> DataFrame:
        if not numbers:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, numbers)
        )


class AppendTable(CommittedTable):
    """A table in which each commit appends rows."""

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended by commit ``version``."""
        return self._scan([version])

    def _parts(self, version: int) -> list[int]:
        return list(range(1, version + 1))


class SnapshotTable(CommittedTable):
    """A table in which each commit replaces all rows. Intended for small results."""

    def _parts(self, version: int) -> list[int]:
        return [version] if version else []


class MergeTable(CommittedTable):
    """A table in which each commit is an upsert: ``merge`` reduces existing and new rows to one per key.

    ``merge`` must give the same result however rows are pre-aggregated, as sums and last-write-wins do.
    To avoid rewriting a large table for each small batch, commits are compacted incrementally: every second
    commit compacts the previous one, every fourth the previous three, and so on. After ``n`` commits, a row has
    been rewritten at most about ``log2(n)`` times, and a read merges at most that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at commit ``as_of``, merged to one row per key."""
        parts = self._parts(self.last_commit() if as_of is None else as_of)
        return self._merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_unmerged(self, as_of: int) -> DataFrame:
        """Read the stored rows without merging, for callers that tolerate duplicate keys."""
        return super().read(as_of)

    def _parts(self, version: int) -> list[int]:
        # Directory n covers all commits after n & (n - 1), i.e. n with its lowest set bit cleared.
        # For example, version 7 reads directories 7, 6 and 4.
        return [version, *self._parts(version & (version - 1))] if version else []

    def _content(self, version: int, rows: DataFrame) -> DataFrame:
        parts_to_compact = [
            part
            for part in self._parts(version - 1)
            if part not in self._parts(version)
        ]
        return self._merge(rows.unionByName(self._scan(parts_to_compact)))
