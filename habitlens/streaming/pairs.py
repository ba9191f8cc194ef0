"""Frequent item pairs over a stream of transaction files.

A pair's support cannot exceed that of its rarer item, so pairs are counted only among *tracked* items. Tracking
starts when an item reaches ``min_support`` and stops when it falls below half of that. The number of tracked items
is at most twice the mean basket size divided by ``min_support``, regardless of the number of baskets or items.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.numbers import meets_min_fraction
from habitlens.sources.commits import AppendTable, SnapshotTable
from habitlens.sources.outputs import Outputs
from habitlens.sources.transactions import parse_basket_lines
from habitlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_PAIR_COUNTS_SCHEMA = "item_a string, item_b string, freq bigint"


def stream_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = 0.1,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally compute the exact set of item pairs that meet ``min_support`` as transaction files arrive.

    Most batches only increment the counts. When an item becomes frequent, its pairs are backfilled from the stored
    baskets, so their counts cover the full history. Maintains ``baskets``, ``item_counts``, ``watched_items``,
    ``pair_counts`` and ``frequent_pairs``.
    """
    outputs = Outputs(spark, output_dir)
    baskets = AppendTable(spark, outputs.path("baskets"), "items array<string>")
    # A null sentinel item is appended to every basket, so its count is the number of baskets.
    item_counts = SnapshotTable(
        spark, outputs.path("item_counts"), "item string, freq bigint"
    )
    tracked_items = SnapshotTable(
        spark, outputs.path("watched_items"), "item string, is_new boolean"
    )
    pair_counts = SnapshotTable(spark, outputs.path("pair_counts"), _PAIR_COUNTS_SCHEMA)
    frequent_pairs = SnapshotTable(
        spark,
        outputs.path("frequent_pairs"),
        f"{_PAIR_COUNTS_SCHEMA}, n_baskets bigint",
    )

    def process_batch(lines: DataFrame, commit_no: int) -> None:
        baskets.commit(commit_no, parse_basket_lines(lines))
        new_baskets = baskets.added_by(commit_no)
        items = new_baskets.select(
            F.explode(F.array_append("items", None)).alias("item"),
            F.lit(1).alias("freq"),
        )
        item_counts.commit(
            commit_no, _sum_counts(items.unionByName(item_counts.read(commit_no - 1)))
        )
        counts = item_counts.read(commit_no)
        n_baskets = F.lit(
            counts.filter(F.isnull("item")).agg(F.max("freq")).first()[0] or 0
        ).cast("bigint")

        tracked_items.commit(
            commit_no,
            _select_tracked_items(
                counts, tracked_items.read(commit_no - 1), n_baskets, min_support
            ),
        )
        tracked = tracked_items.read(commit_no)
        pairs = _generate_tracked_pairs(new_baskets, tracked).unionByName(
            _filter_tracked_pairs(pair_counts.read(commit_no - 1), tracked)
        )
        if not tracked.filter("is_new").isEmpty():
            pairs = pairs.unionByName(
                _pairs_with_new_items(baskets.read(commit_no - 1), tracked)
            )
        pair_counts.commit(commit_no, _sum_counts(pairs))

        qualifying_pairs = pair_counts.read(commit_no).filter(
            meets_min_fraction(F.col("freq"), n_baskets, min_support)
        )
        frequent_pairs.commit(
            commit_no, qualifying_pairs.withColumn("n_baskets", n_baskets)
        )

    run_stream(data_dir, "basket_lines", outputs, process_batch, pace)
    return frequent_pairs.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("freq").columns).agg(F.sum("freq").alias("freq"))


def _select_tracked_items(
    counts: DataFrame, tracked: DataFrame, n_baskets: Column, min_support: float
) -> DataFrame:
    candidates = (
        counts.dropna(subset=["item"])
        .filter(meets_min_fraction(F.col("freq"), n_baskets, min_support / 2))
        .join(tracked, "item", "left")
        .withColumn("is_new", F.isnull("is_new"))
    )
    return candidates.filter(
        ~F.col("is_new") | meets_min_fraction(F.col("freq"), n_baskets, min_support)
    )


def _filter_tracked_pairs(pairs: DataFrame, tracked: DataFrame) -> DataFrame:
    for item_col in ("item_a", "item_b"):
        pairs = pairs.join(
            tracked.select(F.col("item").alias(item_col)), item_col, "left_semi"
        )
    return pairs


def _pairs_with_new_items(baskets: DataFrame, tracked: DataFrame) -> DataFrame:
    new_items = tracked.filter("is_new").agg(F.collect_list("item")).scalar()
    pairs = _generate_tracked_pairs(
        baskets.filter(F.arrays_overlap("items", new_items)), tracked
    )
    return pairs.filter(F.arrays_overlap(F.array("item_a", "item_b"), new_items))


def _generate_tracked_pairs(baskets: DataFrame, tracked: DataFrame) -> DataFrame:
    """Generate weighted item pairs after filtering baskets to tracked items and grouping identical baskets."""
    filtered_items = F.sort_array(
        F.array_intersect("items", tracked.agg(F.collect_list("item")).scalar())
    )
    basket_counts = baskets.groupBy(filtered_items.alias("items")).agg(
        F.count("*").alias("freq")
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return basket_counts.select(
        "*", F.posexplode("items").alias("place", "item_a")
    ).select("item_a", F.explode(later_items).alias("item_b"), "freq")
