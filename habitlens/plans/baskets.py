"""Jobs that sessionise event logs into transactions. A basket spans less than a time limit from its first event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.text import join_with_spaces
from habitlens.functions.timestamps import elapsed_seconds
from habitlens.operators.time_baskets import (
    BASKET_SECONDS,
    assign_baskets,
    build_time_baskets,
    build_time_baskets_for_limits,
)
from habitlens.plans.ingest import ingest_log_files
from habitlens.plans.steps import filter_basket_events
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table
from habitlens.sources.transactions import write_baskets

TRANSACTIONS = "transactions"


def assign_events_to_baskets(
    spark: SparkSession, data_dir: str, *, seconds: int = BASKET_SECONDS
) -> DataFrame:
    """Assign each event to a basket within its account and add the seconds elapsed since the basket started."""
    assigned = assign_baskets(_read_events(spark, data_dir), ["account_id"], seconds)
    elapsed = elapsed_seconds(F.col("started_at"), F.col("ts")).alias("elapsed_seconds")
    return assigned.select("event_id", "account_id", "basket_no", "started_at", elapsed)


def collect_time_baskets(
    spark: SparkSession, data_dir: str, *, seconds: int = BASKET_SECONDS
) -> DataFrame:
    """Build one transaction per account and session, containing the session's distinct items."""
    baskets = build_time_baskets(_read_events(spark, data_dir), ["account_id"], seconds)
    return baskets.withColumnRenamed("items", "item_list")


def single_sequence_baskets(
    spark: SparkSession, data_dir: str, *, seconds: int = BASKET_SECONDS
) -> DataFrame:
    """Sessionise the entire log into baskets as a single sequence, ignoring accounts."""
    return build_time_baskets(
        _read_events(spark, data_dir).drop("account_id"), [], seconds
    ).withColumnRenamed("items", "item_list")


def basket_window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: tuple[int, ...] = (600, 1800, 6000, 21600, 86400),
) -> DataFrame:
    """Compute basket counts and size statistics for each time limit, given in seconds."""
    baskets = build_time_baskets_for_limits(
        _read_events(spark, data_dir).drop("event_id"), ["account_id"], limits
    )
    basket_size = F.size("items").cast("bigint")
    return baskets.groupBy("window_seconds").agg(
        F.count("*").alias("n_baskets"),
        F.count_if(basket_size > 1).alias("n_multi"),
        F.avg(basket_size).alias("mean_size"),
        F.max(basket_size).alias("max_size"),
    )


def log_files_to_basket_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seconds: int = BASKET_SECONDS,
    folder_per_log: bool = False,
) -> DataFrame:
    """Convert Big5-encoded shop logs into transaction files, sessionising each log independently.

    Writes ``delivered_events``, ``rejected_lines``, ``baskets`` and a ``transactions`` directory of text files.
    """
    outputs = Outputs(spark, output_dir)
    events = ingest_log_files(spark, data_dir, outputs.folder).drop("line_no")
    sessionised = build_time_baskets(events, ["file_name"], seconds)
    baskets = outputs.write(
        "baskets", sessionised.select("file_name", "basket_no", "started_at", "items")
    )
    write_baskets(
        baskets,
        outputs.path(TRANSACTIONS),
        "overwrite",
        "file_name" if folder_per_log else None,
    )
    return baskets.withColumn("basket", join_with_spaces("items")).drop("items")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_basket_events(read_table(spark, data_dir, "activity_log"))
