"""Test skewed join key handling and scratch directory cleanup."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from habitlens.llm.joins import lookup_join
from habitlens.llm.scratch import Scratch
from tests.helpers import settings


@pytest.mark.usefixtures("nothing_fits")
def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = lookup_join(
            skewed_df,
            spark.range(20_000).toDF("key"),
            20_000,
            ["key"],
            spread_by="id",
            how="inner",
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 4000


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_failure(spark):
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        assert scratch.save(spark.range(5), total=F.sum("id"))[1:] == (5, {"total": 10})
        assert Path(scratch.folder).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise InterruptedError
    assert not Path(scratch.folder).exists()
