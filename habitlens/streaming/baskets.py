"""Time-bounded baskets over an event stream that may contain late or duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators.late_events import BASKET_KEY, find_affected_baskets
from habitlens.operators.time_baskets import BASKET_SECONDS, build_time_baskets
from habitlens.plans.merged_tables import streamed_baskets_table
from habitlens.plans.steps import filter_basket_events
from habitlens.runtime import cached
from habitlens.sources.commits import MergeTable
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import SCHEMAS
from habitlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_time_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seconds: int = BASKET_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build each account's baskets from an event stream, updating them when late events arrive.

    A late event can shift the start of any later basket, but never an earlier one. Each micro-batch therefore
    recomputes only the accounts it contains, starting from the basket that was open at each account's earliest
    new event. Maintains the ``events`` and ``baskets`` tables.
    """
    outputs = Outputs(spark, output_dir)
    events = MergeTable(
        spark, outputs.path("events"), SCHEMAS["activity_log"], _sort_by_day_and_account
    )
    baskets = streamed_baskets_table(outputs)

    def read_active_baskets(as_of: int | None = None) -> DataFrame:
        return baskets.read(as_of).dropna(subset=["n_events"]).drop("batch_no")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(filter_basket_events(batch_df)) as new_events:
            events.commit(batch_no, new_events)
            stale_baskets, affected_events = read_active_baskets(
                batch_no - 1
            ), events.read_unmerged(batch_no)
            if batch_no > 1:
                stale_baskets, affected_events = find_affected_baskets(
                    stale_baskets, affected_events, new_events, seconds
                )
        new_baskets = build_time_baskets(
            affected_events, ["account_id"], seconds
        ).withColumnRenamed("items", "item_list")
        changes = new_baskets.unionByName(
            stale_baskets.select(BASKET_KEY), allowMissingColumns=True
        )
        baskets.commit(batch_no, changes.withColumn("batch_no", F.lit(batch_no)))

    run_stream(data_dir, "activity_log", outputs, process_batch, pace)
    return read_active_baskets()


def _sort_by_day_and_account(events: DataFrame) -> DataFrame:
    """Range-partition and sort events so that filters on time and account can skip Parquet row groups."""
    sort_keys = F.to_date("ts"), "account_id", "ts"
    return events.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
