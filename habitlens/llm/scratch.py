"""Materialize intermediate tables in the cluster's shared directory to truncate lineage and survive executor loss."""

import itertools
import uuid
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from habitlens.runtime import get_shared_dir
from habitlens.sources.folders import DirectoryTracker


class MaterializedTable(NamedTuple):
    """A materialized DataFrame with its row count and any other metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    measured: dict[str, Any]


class Scratch:
    """A temporary directory scoped to a ``with`` block. Checkpoint any result needed after the block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{get_shared_dir(spark)}/habitlens-scratch-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._own = DirectoryTracker(spark)

    def __enter__(self) -> "Scratch":
        self._own.claim(self.folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._own.keep_only(set())

    def save(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write ``df`` to Parquet and read it back. Aggregates in ``metrics`` are computed in the same pass."""
        path = f"{self.folder}/table-{next(self._numbers)}"
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        df.observe(
            observation, F.count(F.lit(1)).alias("n_rows"), *metric_cols
        ).write.parquet(path)
        observed = observation.get
        return MaterializedTable(
            self.spark.read.schema(df.schema).parquet(path),
            observed.pop("n_rows"),
            observed,
        )
