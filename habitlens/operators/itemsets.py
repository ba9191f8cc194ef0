"""Mine frequent itemsets and association rules from baskets with an array of distinct ``items``."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.numbers import to_exact_fraction, meets_min_fraction
from habitlens.limits import FP_GROWTH_ITEMS
from habitlens.operators.skew import join_dimension
from habitlens.runtime import cached, checkpoint, checkpoint_with_metrics

_MAX_LITERAL_ITEMS = 10_000

# Once rows average at most this many subsets, enumerating them all is cheaper than mining further levels.
_SUBSETS_PER_ROW = 64


def baskets_from_lines(
    lines: DataFrame, basket_column: str, item_column: str
) -> DataFrame:
    """Collect the distinct ``items`` of each basket. Null items are ignored, but their baskets are kept."""
    return lines.groupBy(basket_column).agg(F.collect_set(item_column).alias("items"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    min_size: int = 1,
    keys: Sequence[str] = (),
    min_freq: int = 1,
) -> DataFrame:
    """Return ``keys``, sorted ``items``, ``freq`` and ``n_baskets`` for every itemset that meets ``min_support``.

    If ``keys`` are given, they must be non-null and support is relative to each group's size. FP-growth is used
    for ungrouped input whose trees are guaranteed to fit in memory; all other input is mined level by level.
    In both cases the itemsets are checkpointed, so reading the result again does not recompute them.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1.")
    with cached(baskets.select(*keys, "items")) as baskets:
        itemsets = n_baskets = None
        if not keys:
            n_rows, n_baskets, n_items = baskets.agg(
                F.count("*"), F.count("items"), F.sum(F.size("items"))
            ).first()
            itemsets = _mine_with_fp_growth(
                baskets, n_rows, n_items, min_support, min_freq
            )
        if itemsets is None:
            itemsets = _mine_by_level(baskets, keys, n_baskets, min_support, min_freq)
    return itemsets.filter(F.size("items") >= min_size)


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate rules with a single ``consequent`` from all frequent itemsets of one group, including singletons."""
    antecedent_counts = itemsets.select(
        F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent")
    )
    consequent_counts = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("consequent"), F.col("freq").alias("n_consequent")
    )
    confidence = F.col("freq") / F.col("n_antecedent")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .withColumn(
            "antecedent", F.filter("items", lambda item: item != F.col("consequent"))
        )
        .join(antecedent_counts, "antecedent")
        .filter(
            meets_min_fraction(F.col("freq"), F.col("n_antecedent"), min_confidence)
        )
        .join(consequent_counts, "consequent")
        .select(
            "antecedent",
            "consequent",
            "freq",
            (F.col("freq") / F.col("n_baskets")).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.col("n_baskets") / F.col("n_consequent")).alias("lift"),
        )
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply association rules to suggest items that are not already in each basket.

    Returns the basket columns except ``items``, the suggested ``item``, the number of matching rules (``n_rules``)
    and their maximum ``confidence``. Baskets are joined to rules on the first item of the antecedent.
    """
    keys = baskets.drop("items").columns
    keyed_rules = rules.select(
        F.get("antecedent", 0).alias("lead"), "antecedent", "consequent", "confidence"
    )
    exploded_rules = rules.select(
        F.posexplode(F.array_append("antecedent", F.col("consequent"))).alias(
            "place", "item"
        )
    )
    n_rules, rule_items = exploded_rules.agg(
        F.count_if(F.col("place") == 0), F.collect_set("item")
    ).first()
    # Dropping items that appear in no rule keeps baskets small regardless of visit length.
    relevant_items = F.array_distinct(
        F.filter("items", lambda item: item.isin(rule_items))
    )
    # Let the join drop null and empty baskets, since a filter would evaluate the pruning expression again.
    pruned = baskets.withColumn("items", F.coalesce(relevant_items, F.array()))
    candidates = join_dimension(
        pruned.withColumn("lead", F.explode_outer("items")),
        keyed_rules,
        n_rules,
        "lead",
    )
    rule_applies = ~F.array_contains("items", F.col("consequent")) & (
        F.size(F.array_except("antecedent", "items")) == 0
    )
    suggestions = candidates.filter(rule_applies).groupBy(
        *keys, F.col("consequent").alias("item")
    )
    return suggestions.agg(
        F.count("*").alias("n_rules"), F.max("confidence").alias("confidence")
    )


def required_sample_size(
    absolute_error: float, relative_error: float, failure_prob: float = 1e-7
) -> int:
    """Return the number of random baskets needed to estimate support to within the larger of the two errors.

    The bound holds with probability at least ``1 - failure_prob``. It applies Bernstein's inequality at the
    worst-case support, where the absolute and relative error bounds are equal.
    """
    variance = absolute_error / relative_error
    return math.ceil(
        2
        * (variance + absolute_error / 3)
        * math.log(2 / failure_prob)
        / absolute_error**2
    )


def _mine_with_fp_growth(
    baskets: DataFrame, n_baskets: int, n_items: int, min_support: float, min_freq: int
) -> DataFrame | None:
    """Run FP-growth, or return None if there are too many items, or too few baskets for any frequent itemset."""
    spark = baskets.sparkSession
    min_count = max(math.ceil(to_exact_fraction(min_support) * n_baskets), min_freq)
    if min_count > n_baskets or n_items > FP_GROWTH_ITEMS.of(spark):
        return None
    # FPGrowth computes ceil(minSupport * count) in floating point, so pass a support halfway between two counts.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return checkpoint(
        itemsets.select(
            F.sort_array("items").alias("items"),
            "freq",
            F.lit(n_baskets).cast("bigint").alias("n_baskets"),
        )
    )


def _mine_by_level(
    baskets: DataFrame,
    keys: Sequence[str],
    n_baskets: int | None,
    min_support: float,
    min_freq: int,
) -> DataFrame:
    """Run pattern growth with aggregations and joins, which can spill and never put a whole group in one task.

    Each projected row represents ``weight`` baskets that contain the frequent itemset ``prefix`` followed, in item
    order, by the items in ``rest``. Each level counts the items in ``rest``. Before a prefix is extended, items that
    are infrequent with it are pruned and identical rows are merged, so a long basket never expands into all of its
    pairs. Once the rows are short enough, all remaining levels are counted in one pass.

    Without ``keys``, ``n_baskets`` is the number of non-null baskets. Otherwise group sizes are computed here.
    """
    prefix_keys = [*keys, "prefix"]
    is_frequent = meets_min_fraction(F.col("freq"), F.col("n_baskets"), min_support) & (
        F.col("freq") >= min_freq
    )
    projected = baskets.select(
        *keys,
        F.slice("items", 1, 0).alias("prefix"),
        F.col("items").alias("rest"),
        F.lit(1).alias("weight"),
    )
    counts = _count_items(projected, prefix_keys)
    if keys:
        counts = counts.join(
            projected.groupBy(prefix_keys).agg(F.count("*").alias("n_baskets")),
            prefix_keys,
        )
    else:
        counts = counts.withColumn("n_baskets", F.lit(n_baskets).cast("bigint"))
    n_subsets = F.pow(2, F.size("rest"))
    can_enumerate = (F.avg(n_subsets) <= _SUBSETS_PER_ROW) & (
        F.max(n_subsets) <= _SUBSETS_PER_ROW**2
    )
    levels = [checkpoint(counts.filter(is_frequent))]
    remaining_levels = []
    while (
        pruned := _prune_infrequent_items(projected, levels[-1], prefix_keys)
    ) is not None:
        pruned, metrics = checkpoint_with_metrics(pruned, are_short=can_enumerate)
        if metrics["are_short"]:
            remaining_levels.append(
                checkpoint(_count_subsets(pruned, keys).filter(is_frequent))
            )
            break
        projected = (
            pruned.select("*", F.posexplode("rest").alias("place", "item"))
            .filter(F.col("place") + 1 < F.size("rest"))
            .withColumn("prefix", F.array_append("prefix", F.col("item")))
            .withColumn("rest", F.slice("rest", F.col("place") + 2, F.size("rest")))
            .drop("place", "item")
        )
        levels.append(
            checkpoint(
                _count_items(projected, [*prefix_keys, "n_baskets"]).filter(is_frequent)
            )
        )
    level_itemsets = (
        level.withColumn("items", F.array_append("prefix", F.col("item")))
        for level in levels
    )
    return reduce(
        DataFrame.union,
        (
            df.select(*keys, "items", "freq", "n_baskets")
            for df in (*level_itemsets, *remaining_levels)
        ),
    )


def _count_subsets(projected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the itemsets formed by extending each prefix with every subset of two or more items from ``rest``."""
    subset = F.filter("rest", lambda _, index: F.bit_get("choice", index) == 1)
    return (
        projected.withColumn(
            "choice",
            F.explode(F.sequence(F.lit(0), F.expr("shiftleft(1L, size(rest)) - 1"))),
        )
        .filter(F.bit_count("choice") > 1)
        .groupBy(*keys, "n_baskets", F.concat("prefix", subset).alias("items"))
        .agg(F.sum("weight").alias("freq"))
    )


def _count_items(projected: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return (
        projected.withColumn("item", F.explode("rest"))
        .groupBy(*group_keys, "item")
        .agg(F.sum("weight").alias("freq"))
    )


def _prune_infrequent_items(
    projected: DataFrame, frequent: DataFrame, prefix_keys: list[str]
) -> DataFrame | None:
    """Drop the items that are infrequent for each row's prefix and merge identical rows.

    Returns None if no prefix has at least two frequent items.
    """
    extensions = frequent.groupBy(*prefix_keys, "n_baskets").agg(
        F.collect_list("item").alias("frequent_items")
    )
    n_frequent = F.size("frequent_items")
    extensions, metrics = checkpoint_with_metrics(
        extensions.filter(n_frequent > 1),
        n_nodes=F.count("*"),
        n_items=F.sum(n_frequent),
    )
    n_prefixes = metrics["n_nodes"]
    n_items = metrics["n_items"]
    if not n_prefixes:
        return None
    if n_prefixes == 1 and n_items <= _MAX_LITERAL_ITEMS:
        # Scanning all baskets is several times faster with a literal hash set than with a joined array.
        frequent_items = extensions.first().frequent_items
        retained_items = F.filter("rest", lambda item: item.isin(frequent_items))
    else:
        retained_items = F.filter(
            "rest", lambda item: F.array_contains("frequent_items", item)
        )
    return (
        join_dimension(projected.drop("n_baskets"), extensions, n_items, *prefix_keys)
        .withColumn("rest", F.sort_array(retained_items))
        .groupBy(*prefix_keys, "n_baskets", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
