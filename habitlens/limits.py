"""Size thresholds at which operators switch execution strategy. They do not affect exact results.

Each is a session setting, so it can be tuned to the cluster's executor memory.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting and its default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum narrow rows (IDs and counts) to broadcast; tens of megabytes at the default.
BROADCAST_ROWS = Limit("spark.habitlens.broadcastRows", 1_000_000)

# Maximum vectors in one matrix, in a task or a broadcast; 40 MB at the default with vectors of length 50.
MATRIX_ROWS = Limit("spark.habitlens.matrixRows", 100_000)

# Maximum average rows per task that may load its whole partition, as in training; about 150 bytes per row in Python.
MAX_TASK_ROWS = Limit("spark.habitlens.maxTaskRows", 5_000_000)

# Minimum rows per such task; below this, the overhead of another task outweighs the benefit.
MIN_TASK_ROWS = Limit("spark.habitlens.minTaskRows", 20_000)

# Average rows per task for aggregations with nearly one group per row, held in several hash tables at once.
AGGREGATE_ROWS = Limit("spark.habitlens.aggregateRows", 500_000)

# Maximum entry states that one range of a hot key's events summarizes at a time. Logs with one-second resolution
# have at most one per second of the basket time limit.
RANGE_ENTRIES = Limit("spark.habitlens.rangeEntries", 8192)

# Maximum range summaries per key that a task composes or traverses; more are tree-reduced with this fan-in.
RANGES_PER_GROUP = Limit("spark.habitlens.rangesPerGroup", 256)

# Maximum total items across baskets for using FP-growth. FP-trees cannot spill, but are bounded by their input size.
FP_GROWTH_ITEMS = Limit("spark.habitlens.fpGrowthItems", 2_000_000)
