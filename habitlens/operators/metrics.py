"""Regression, ranking and classification metrics computed from DataFrames.

Ranking metrics take a *hits* table: one row per ranked user with ``n_relevant``, the number of their relevant
movies, and ``hit_ranks``, the ranks at which those movies appear, in ascending order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.functions.numbers import is_finite
from habitlens.operators.ratings import (
    RATING_KEY,
    get_rated_pairs,
    filter_finite_ratings,
)
from habitlens.operators.recommend import (
    FactorModel,
    compute_catalog_hits,
    predict_cells,
    predict_ratings,
)
from habitlens.operators.relational import sample_by_key

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def squared_error(actual: str = "rating", predicted: str = "prediction") -> Column:
    """Return the squared residual of each row."""
    residual = F.col(actual) - F.col(predicted)
    return residual * residual


def score_ratings(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return ``user_id, movie_id, rating, prediction`` for finite ratings whose user and movie both have a vector."""
    return predict_ratings(
        filter_finite_ratings(ratings).select(*RATING_KEY, "rating"), model
    )


def compute_cell_errors(
    ratings: DataFrame, model: FactorModel, *keys: str
) -> DataFrame:
    """Compute ``n_rows, n_scored, mean_rating, prediction`` and total ``sq_error`` per user, movie and ``keys``.

    Ratings are scanned once and pre-aggregated before the shuffle, so duplicates add no join or dot product work.
    """
    finite_rating = F.when(is_finite("rating"), F.col("rating"))
    cells = ratings.groupBy(*RATING_KEY, *keys).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_rating).alias("n_ratings"),
        F.avg(finite_rating).alias("mean_rating"),
        F.var_pop(finite_rating).alias("variance"),
    )
    error_columns = {
        "n_scored": F.when(
            F.col("prediction").isNotNull(), F.col("n_ratings")
        ).otherwise(0),
        "sq_error": F.col("n_ratings")
        * (F.col("variance") + squared_error("mean_rating")),
    }
    return (
        predict_cells(cells, model)
        .withColumns(error_columns)
        .drop("n_ratings", "variance")
    )


def regression_metrics(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute a model's ``n_scored, n_skipped, mse, rmse``, skipping rows missing a finite rating or either vector."""
    n_rows, n_scored = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("n_rows", "n_scored")
    )
    mse = F.try_divide(F.sum("sq_error"), n_scored)
    return compute_cell_errors(ratings, model).agg(
        n_scored.alias("n_scored"),
        (n_rows - n_scored).alias("n_skipped"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def with_running_precision(
    recommendations: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Add ``hit``, cumulative ``hits`` and ``precision_at_rank``, keeping only the users in ``ground_truth``."""
    relevant = get_rated_pairs(ground_truth).withColumn("hit", F.lit(True))
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        recommendations.join(relevant, RATING_KEY, "left")
        .join(ground_truth.select("user_id").distinct(), "user_id", "left_semi")
        .withColumn("hits", F.count("hit").over(running_window).cast("int"))
        .withColumns(
            {
                "hit": F.col("hit").isNotNull(),
                "precision_at_rank": F.col("hits") / F.col("rank"),
            }
        )
    )


def compute_ranking_hits(
    users: DataFrame, recommendations: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Build the hits table for ``users`` from any recommender's ranked output (``user_id, rank, movie_id``)."""
    hits = (
        get_rated_pairs(ground_truth)
        .join(recommendations.select(*RATING_KEY, "rank"), RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.sort_array(F.collect_list("rank")).alias("hit_ranks"),
        )
    )
    return (
        users.select("user_id")
        .join(hits, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("n_relevant", F.lit(0)).alias("n_relevant"),
            F.coalesce("hit_ranks", F.array().cast("array<int>")).alias("hit_ranks"),
        )
    )


def average_precision(k: int | None = None) -> Column:
    """Return a user's average precision at ``k`` (no cutoff if None), or 1.0 if they have no relevant movies."""
    ranks = (
        F.col("hit_ranks")
        if k is None
        else F.filter("hit_ranks", lambda rank: rank <= k)
    )
    precisions = F.transform(ranks, lambda rank, hit_idx: (hit_idx + 1) / rank)
    total = F.aggregate(precisions, F.lit(0.0), lambda acc, precision: acc + precision)
    max_hits = F.col("n_relevant") if k is None else F.least("n_relevant", F.lit(k))
    return F.when(F.col("n_relevant") > 0, total / max_hits).otherwise(1.0)


def mean_average_precision_at(hits: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute MAP@k over all users as ``k, n_users, n_judged, mean_ap``. Users with no relevant movies count as 0."""
    is_judged = F.col("n_relevant") > 0
    means = (
        F.struct(
            F.lit(k).alias("k"),
            F.avg(F.when(is_judged, average_precision(k)).otherwise(0.0)).alias(
                "mean_ap"
            ),
        )
        for k in ks
    )
    totals = hits.agg(
        F.count("*").alias("n_users"),
        F.count_if(is_judged).alias("n_judged"),
        F.array(*means).alias("means"),
    )
    return totals.select("*", F.inline("means")).select(
        "k", "n_users", "n_judged", "mean_ap"
    )


def mean_average_precision(hits: DataFrame) -> DataFrame:
    """Compute ``n_users, mean_ap`` with no rank cutoff, over users with at least one relevant movie."""
    judged_users = hits.filter(F.col("n_relevant") > 0)
    return judged_users.agg(
        F.count("*").alias("n_users"), F.avg(average_precision()).alias("mean_ap")
    )


def estimate_mean_average_precision(
    model: FactorModel, ground_truth: DataFrame, tolerance: float
) -> tuple[int, float | None]:
    """Return the exact number of judged users and their full-ranking MAP, estimated to within ``tolerance``.

    Only a deterministic sample of users is ranked. It grows until four standard errors fit within ``tolerance``,
    so its size depends on the variance of average precision rather than the user count. The initial sample is
    large enough to include about twenty users from any group that could shift the mean by ``tolerance``.
    """
    n_users = model.users.join(
        ground_truth.select("user_id").distinct(), "user_id", "left_semi"
    ).count()
    sample_size = 20 / tolerance
    while True:
        fraction = sample_size / max(n_users, 1)
        sampled_model = replace(
            model, users=sample_by_key(model.users, ["user_id"], fraction)
        )
        hits = compute_catalog_hits(
            sampled_model, sample_by_key(ground_truth, ["user_id"], fraction)
        ).filter(F.col("n_relevant") > 0)
        ap_scores = hits.select(average_precision().alias("ap"))
        # Decimal sums are independent of row order, so the result is identical across runs.
        exact_mean = F.avg(F.col("ap").cast("decimal(18, 16)")).cast("double")
        n_sampled, mean, stddev = ap_scores.agg(
            F.count("*"), exact_mean, F.stddev_pop("ap")
        ).first()
        if fraction >= 1 or n_sampled >= (
            required_size := (4 * stddev / tolerance) ** 2
        ):
            return n_users, mean
        sample_size = 1.25 * max(sample_size, required_size)


def confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Build the ``tp, fp, fn, tn`` aggregates for rows that hold counts of positive and negative examples."""
    cells = (
        (predicted, positives),
        (predicted, negatives),
        (~predicted, positives),
        (~predicted, negatives),
    )
    return [
        F.coalesce(F.sum(F.when(condition, n_examples)), F.lit(0)).alias(name)
        for name, (condition, n_examples) in zip(CONFUSION_COLUMNS, cells)
    ]


def classification_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute confusion counts and metrics for 0/1 ``prediction`` against 0/1 ``label``, grouped by ``keys``.

    See :func:`with_classification_metrics` for the metric columns.
    """
    label = F.col("label").cast("bigint")
    counts = confusion_counts(F.col("prediction") == 1, label, 1 - label)
    return with_classification_metrics(predictions.groupBy(*keys).agg(*counts))


def with_classification_metrics(
    confusion: DataFrame, pr_starts_at_one: bool = True
) -> DataFrame:
    """Add ``n_examples, n_positive, n_correct, accuracy, roc_auc, pr_auc`` to confusion counts.

    Hard predictions give each curve one interior point, so each AUC is the sum of two trapezoids; it is null
    unless both labels occur. The precision-recall curve starts at precision 1 if ``pr_starts_at_one`` is set.
    Otherwise it starts at the first observed precision, matching Spark's evaluator.
    """
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COLUMNS)
    n_examples = tp + fp + fn + tn
    recall = F.try_divide(tp, tp + fn)
    precision = F.try_divide(tp, tp + fp)
    base_rate = F.try_divide(tp + fn, n_examples)
    start_precision = (
        F.lit(1.0) if pr_starts_at_one else F.coalesce(precision, base_rate)
    )
    pr_area = (
        recall * (start_precision + precision) / 2
        + (1 - recall) * (precision + base_rate) / 2
    )
    return confusion.withColumns(
        {
            "n_examples": n_examples,
            "n_positive": tp + fn,
            "n_correct": tp + tn,
            "accuracy": F.try_divide(tp + tn, n_examples),
            "roc_auc": (recall + F.try_divide(tn, tn + fp)) / 2,
            "pr_auc": F.when(
                (tp + fn > 0) & (tn + fp > 0),
                F.coalesce(pr_area, (start_precision + base_rate) / 2),
            ),
        }
    )


def roc_auc_fraction() -> tuple[Column, Column]:
    """Return the ROC AUC of confusion counts as an exact numerator and denominator."""
    tp, fp, fn, tn = (F.col(name).cast("decimal(15, 0)") for name in CONFUSION_COLUMNS)
    return tp * (tn + fp) + tn * (tp + fn), (tp + fn) * (tn + fp) * 2
