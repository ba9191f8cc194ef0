"""Find the stored baskets affected by a batch of events. An event can shift any later basket, but no earlier one."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions import timestamps
from habitlens.operators.skew import join_dimension
from habitlens.runtime import checkpoint

BASKET_KEY = ["account_id", "started_at"]

# The accounts with the oldest new events each get their own scan lower bound; all others share one.
_MAX_ACCOUNT_BOUNDS = 64


def find_affected_baskets(
    baskets: DataFrame, events: DataFrame, new_events: DataFrame, seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the baskets that new events may change, and all events needed to rebuild them."""
    earliest_new_ts = checkpoint(
        new_events.groupBy("account_id").agg(F.min("ts").alias("since"))
    )
    n_accounts = earliest_new_ts.count()
    lookback_start = F.col("since") - timestamps.seconds_interval(seconds)
    oldest_bounds = (
        earliest_new_ts.orderBy("since")
        .limit(_MAX_ACCOUNT_BOUNDS + 1)
        .select("account_id", lookback_start.cast("string"))
    )
    bounds = oldest_bounds.collect()

    def build_scan_filter(time_column: str) -> Column:
        """Build a filter from literals to allow predicate pushdown.

        A single very late event widens the scan only for its own account.
        """
        predicates = []
        for i, (account_id, lower_bound) in enumerate(bounds):
            is_recent = F.col(time_column) > F.lit(lower_bound).cast("timestamp_ntz")
            predicates.append(
                is_recent & (F.col("account_id") == account_id)
                if i < _MAX_ACCOUNT_BOUNDS
                else is_recent
            )
        return reduce(or_, predicates, F.lit(False))

    candidates = join_dimension(
        baskets.filter(build_scan_filter("started_at")),
        earliest_new_ts,
        n_accounts,
        "account_id",
    )
    stale_keys = checkpoint(
        candidates.filter(F.col("started_at") > lookback_start).select(BASKET_KEY)
    )
    replay_starts = (
        earliest_new_ts.union(stale_keys)
        .groupBy("account_id")
        .agg(F.min("since").alias("since"))
    )
    recent_events = join_dimension(
        events.filter(build_scan_filter("ts")), replay_starts, n_accounts, "account_id"
    )
    return stale_keys, recent_events.filter(F.col("ts") >= F.col("since")).drop("since")
