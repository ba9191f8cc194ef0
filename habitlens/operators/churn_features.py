"""Build labelled churn examples from subscribers and run univariate feature analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.labels import binary_flag
from habitlens.functions.numbers import all_finite, is_finite
from habitlens.operators.relational import first_per_group, with_running_totals
from habitlens.sources.subscribers import PLAN_COLUMNS, USAGE_COLUMNS

N_FEATURES = len(PLAN_COLUMNS) + len(USAGE_COLUMNS)

# Gains are rounded to this many decimals before comparison so that equally good thresholds tie.
_GAIN_DECIMALS = 12


def build_churn_examples(
    subscribers: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns``, ``label`` and ``features`` (both plan flags, then the usage metrics).

    Subscribers with a missing or non-finite usage metric are dropped.
    """
    features = F.array(
        *(binary_flag(F.col(name)) for name in PLAN_COLUMNS), *USAGE_COLUMNS
    )
    return subscribers.filter(all_finite(USAGE_COLUMNS)).select(
        *passthrough_columns,
        binary_flag(F.col("churn")).alias("label"),
        features.alias("features"),
    )


def _entropy(p: Column, q: Column) -> Column:
    return sum(F.when(prob > 0, -prob * F.log2(prob)).otherwise(0.0) for prob in (p, q))


def _gini(p: Column, q: Column) -> Column:
    return 2 * p * q


IMPURITIES = {"entropy": _entropy, "gini": _gini}


def find_best_splits(examples: DataFrame) -> DataFrame:
    """Find the exact best split threshold and its gain per impurity measure and feature, over all observed values."""
    positive_count = F.count_if(F.col("label") == 1)
    n_total, positive_total = map(
        F.lit, examples.agg(F.count("*"), positive_count).first()
    )
    value_counts = (
        examples.select(
            "label", F.posexplode("features").alias("feature_no", "threshold")
        )
        .groupBy("feature_no", "threshold")
        .agg(F.count("*").alias("n"), positive_count.alias("positive"))
    )
    n_left = F.col("n_left")
    positive_left = F.col("positive_left")
    candidates = with_running_totals(
        value_counts,
        ["feature_no"],
        ["threshold"],
        n_left=F.col("n"),
        positive_left=F.col("positive"),
    ).filter(n_left < n_total)

    def compute_gain(impurity: str) -> Column:
        def weighted_impurity(n: Column, positive: Column) -> Column:
            class_probs = F.try_divide(positive, n), F.try_divide(n - positive, n)
            return F.try_divide(n, n_total) * IMPURITIES[impurity](*class_probs)

        child_impurity = weighted_impurity(n_left, positive_left) + weighted_impurity(
            n_total - n_left, positive_total - positive_left
        )
        return F.struct(
            F.lit(impurity).alias("impurity"),
            (weighted_impurity(n_total, positive_total) - child_impurity).alias("gain"),
        )

    scored_splits = candidates.select(
        "feature_no",
        "threshold",
        "n_left",
        F.inline(F.array(*map(compute_gain, IMPURITIES))),
    )
    order = [F.round("gain", _GAIN_DECIMALS).desc(), "threshold"]
    return first_per_group(scored_splits, ["impurity", "feature_no"], order).select(
        "impurity",
        "feature_no",
        "threshold",
        "gain",
        "n_left",
        (n_total - n_left).alias("n_right"),
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int, rank_error: float
) -> DataFrame:
    """Compute approximate cut points that split each column's finite values into equal-frequency bins.

    Returns ``feature, cut_no, n_values, cut``. Each cut's rank is accurate to within ``rank_error * n_values``.
    All columns are sketched in a single pass.
    """
    quantiles = F.expr(
        f"array({', '.join(f'{cut_no / bins}d' for cut_no in range(1, bins))})"
    )
    # Double the requested accuracy to allow for the error introduced by merging per-task sketches.
    cuts = F.percentile_approx("value", quantiles, round(2 / rank_error))
    return (
        df.unpivot([], list(columns), "feature", "value")
        .filter(is_finite("value"))
        .groupBy("feature")
        .agg(F.count("*").alias("n_values"), cuts.alias("cuts"))
        .select("feature", "n_values", F.posexplode("cuts").alias("place", "cut"))
        .select("feature", (F.col("place") + 1).alias("cut_no"), "n_values", "cut")
    )
