"""Frequent itemset and association rule mining jobs for transaction files, orders and liked movies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.functions.numbers import is_finite
from habitlens.functions.text import format_array, join_with_spaces
from habitlens.operators import itemsets
from habitlens.operators.itemsets import (
    baskets_from_lines,
    required_sample_size,
    frequent_itemsets,
    suggest_items,
)
from habitlens.operators.relational import sample_by_key
from habitlens.operators.time_baskets import BASKET_SECONDS, build_time_baskets
from habitlens.plans.baskets import TRANSACTIONS, log_files_to_basket_files
from habitlens.plans.steps import read_feed_lines, filter_basket_events
from habitlens.sources.folders import exists
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table
from habitlens.sources.transactions import parse_basket_lines, scan_baskets


def mine_basket_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = 0.1,
    min_size: int = 2,
) -> DataFrame:
    """Mine transaction files for itemsets that meet ``min_support`` and ``min_size``.

    Writes ``itemsets``.
    """
    freq_itemsets = frequent_itemsets(
        _read_baskets(spark, data_dir), min_support, min_size
    )
    report = F.concat(
        format_array("items"), F.lit(", "), F.col("freq").cast("string")
    ).alias("report")
    return Outputs(spark, output_dir).write(
        "itemsets", freq_itemsets.select(*_itemset_columns(), "freq", report)
    )


def log_files_to_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seconds: int = BASKET_SECONDS,
    min_support: float = 0.1,
    resume: bool = False,
) -> DataFrame:
    """Convert shop logs into transaction files and mine them for frequent itemsets.

    Writes the outputs of ``log_files_to_basket_files``, plus ``itemsets``. With ``resume``, conversion is
    skipped if a previous run finished writing the transaction files.
    """
    outputs = Outputs(spark, output_dir)
    transactions_path = outputs.path(TRANSACTIONS)
    if not (resume and exists(spark, f"{transactions_path}/_SUCCESS")):
        log_files_to_basket_files(spark, data_dir, outputs.folder, seconds=seconds)
    freq_itemsets = frequent_itemsets(
        scan_baskets(spark, transactions_path), min_support, min_size=2
    )
    return outputs.write(
        "itemsets", freq_itemsets.select(*_itemset_columns(), "freq", "n_baskets")
    )


def frequent_itemsets_long_tail(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.005
) -> DataFrame:
    """Mine long-tail itemsets, including single items, using a low support threshold."""
    freq_itemsets = frequent_itemsets(_read_baskets(spark, data_dir), min_support)
    return freq_itemsets.select(
        *_itemset_columns(),
        "freq",
        (F.col("freq") / F.col("n_baskets")).alias("support"),
    )


def frequent_itemsets_per_file(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.1, min_freq: int = 2
) -> DataFrame:
    """Mine frequent itemsets per shop file in one run, with support relative to each file's basket count."""
    baskets = _read_baskets(spark, data_dir)
    freq_itemsets = frequent_itemsets(
        baskets, min_support, min_size=2, keys=["file_name"], min_freq=min_freq
    )
    return freq_itemsets.select("file_name", *_itemset_columns(), "freq", "n_baskets")


def approx_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    absolute_error: float = 0.002,
    relative_error: float = 0.05,
) -> DataFrame:
    """Estimate frequent itemsets from a sample sized to meet the given error tolerances."""
    baskets = _read_baskets(spark, data_dir)
    fraction = required_sample_size(absolute_error, relative_error) / max(
        baskets.count(), 1
    )
    freq_itemsets = frequent_itemsets(
        sample_by_key(baskets, ["file_name", "line_no"], fraction),
        min_support,
        min_size=2,
    )
    return freq_itemsets.select(
        *_itemset_columns(),
        (F.col("freq") / F.col("n_baskets")).alias("approx_support"),
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Generate association rules with support, confidence and lift."""
    freq_itemsets = frequent_itemsets(_read_baskets(spark, data_dir), min_support)
    return itemsets.association_rules(freq_itemsets, min_confidence).withColumn(
        "antecedent", join_with_spaces("antecedent")
    )


def suggest_basket_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = 0.1,
    min_confidence: float = 0.5,
    seconds: int = BASKET_SECONDS,
) -> DataFrame:
    """Mine association rules from transaction files and suggest additional items for each basket in the event log.

    Each basket's suggestions are ranked by highest rule confidence, then by item. Writes ``rules`` and
    ``suggestions``; the suggestions are generated from the saved rules.
    """
    outputs = Outputs(spark, output_dir)
    basket_keys = ["account_id", "started_at"]
    freq_itemsets = frequent_itemsets(_read_baskets(spark, data_dir), min_support)
    rules = outputs.write(
        "rules", itemsets.association_rules(freq_itemsets, min_confidence)
    )
    baskets = build_time_baskets(
        filter_basket_events(read_table(spark, data_dir, "activity_log")),
        ["account_id"],
        seconds,
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(basket_keys).orderBy(F.desc("confidence"), "item"))
        .alias("rank")
    )
    suggestions = suggest_items(baskets.select(*basket_keys, "items"), rules)
    return outputs.write(
        "suggestions",
        suggestions.select(*basket_keys, "item", rank, "n_rules", "confidence"),
    )


def co_liked_movie_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.1,
    min_rating: float = 4.0,
) -> DataFrame:
    """Mine frequent sets of movies rated at least ``min_rating`` by the same users."""
    liked_movie_id = F.when(
        is_finite("rating") & (F.col("rating") >= min_rating), F.col("movie_id")
    )
    ratings = read_table(spark, data_dir, "ratings").withColumn("liked", liked_movie_id)
    freq_itemsets = frequent_itemsets(
        baskets_from_lines(ratings, "user_id", "liked"), min_support, min_size=2
    )
    return freq_itemsets.select(*_itemset_columns("movie_set", "n_movies"), "freq")


def order_brand_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.02
) -> DataFrame:
    """Mine order lines for sets of brands that are frequently bought together."""
    branded_parts = read_table(spark, data_dir, "part").dropna(subset=["p_brand"])
    order_lines = read_table(spark, data_dir, "lineitem").join(
        branded_parts, F.col("l_partkey") == F.col("p_partkey")
    )
    freq_itemsets = frequent_itemsets(
        baskets_from_lines(order_lines, "l_orderkey", "p_brand"),
        min_support,
        min_size=2,
    )
    return freq_itemsets.select(
        F.col("items").alias("brands"), F.size("items").alias("n_brands"), "freq"
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_basket_lines(read_feed_lines(spark, data_dir, "basket_lines"))


def _itemset_columns(text: str = "itemset", size: str = "n_items") -> list[Column]:
    return [join_with_spaces("items").alias(text), F.size("items").alias(size)]
