"""File system helpers that use the session's Hadoop configuration."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


class DirectoryTracker:
    """Tracks the directories created by this run so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, path: str) -> None:
        """Register ``path`` before writing to it. Paths that already exist are ignored."""
        if not exists(self._spark, path):
            self._created.add(path)

    def keep_only(self, retained_paths: set[str]) -> None:
        """Delete the tracked directories that are not in ``retained_paths``."""
        for path in self._created - retained_paths:
            file_system, hadoop_path = _resolve_path(self._spark, path)
            file_system.delete(hadoop_path, True)
        self._created &= retained_paths
