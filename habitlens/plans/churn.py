"""Subscriber churn prediction jobs using decision trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.hashing import (
    SEED,
    TRAIN_FRACTION,
    train_test_label,
    is_training,
)
from habitlens.functions.labels import binary_flag, binarize_score
from habitlens.functions.numbers import is_finite
from habitlens.functions.text import format_percent
from habitlens.operators.churn_features import (
    IMPURITIES,
    N_FEATURES,
    find_best_splits,
    build_churn_examples,
    quantile_cuts,
)
from habitlens.operators.metrics import (
    CONFUSION_COLUMNS,
    classification_metrics,
    roc_auc_fraction,
)
from habitlens.operators.trees import (
    Tree,
    depth_sweep,
    explain,
    fit_tree,
    predict,
    tree_nodes,
)
from habitlens.plans.steps import read_feed_lines, load_tree, save_tree
from habitlens.runtime import run_concurrently, repartition_scan
from habitlens.sources.outputs import Outputs
from habitlens.sources.subscribers import USAGE_COLUMNS, parse_subscriber_lines
from habitlens.sources.tables import read_table

DEPTHS = (1, 2, 3, 4, 5, 10, 20)


def churn_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples from subscribers: two plan flags, fourteen usage features and a binary label."""
    return build_churn_examples(
        read_table(spark, data_dir, "subscribers"), "subscriber_id"
    )


def split_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each subscriber to "train" or "test" by hashing their ID, so the split is deterministic."""
    fold = train_test_label("subscriber_id", share=train_share, seed=seed)
    return read_table(spark, data_dir, "subscribers").select(
        "subscriber_id", fold.alias("fold")
    )


def churn_tree_nodes(
    spark: SparkSession, data_dir: str, *, max_depth: int = 5, impurity: str = "entropy"
) -> DataFrame:
    """Fit the churn tree and return each node's rule and subscriber count."""
    examples = churn_feature_vectors(spark, data_dir)
    return tree_nodes(fit_tree(examples, N_FEATURES, max_depth, impurity), examples)


def churn_tree_predictions(
    spark: SparkSession, data_dir: str, *, max_depth: int = 5, impurity: str = "entropy"
) -> DataFrame:
    """Fit the churn tree and return each subscriber's leaf ID and binary prediction."""
    examples = churn_feature_vectors(spark, data_dir)
    return predict(fit_tree(examples, N_FEATURES, max_depth, impurity), examples).drop(
        "features"
    )


def churn_depth_sweep(
    spark: SparkSession, data_dir: str, *, depths: tuple[int, ...] = DEPTHS
) -> DataFrame:
    """Compare training ROC AUC across tree depths for entropy and Gini impurity."""
    all_rows = F.lit(True)
    sweep = depth_sweep(
        _read_examples(spark, data_dir),
        N_FEATURES,
        depths,
        list(IMPURITIES),
        all_rows,
        all_rows,
    )
    return sweep.select(
        "impurity",
        "max_depth",
        "n_examples",
        "n_positive",
        *CONFUSION_COLUMNS,
        "roc_auc",
    )


def churn_holdout_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: tuple[int, ...] = DEPTHS,
    impurity: str = "gini",
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare tree depths by fitting on a training split and evaluating on the holdout set."""
    is_train = is_training("subscriber_id", share=train_share, seed=seed)
    sweep = depth_sweep(
        _read_examples(spark, data_dir),
        N_FEATURES,
        depths,
        [impurity],
        is_train,
        ~is_train,
    )
    return sweep.select(
        "max_depth",
        "n_train",
        F.col("n_examples").alias("n_test"),
        "n_positive",
        *CONFUSION_COLUMNS,
        "roc_auc",
        "pr_auc",
    )


def churn_model_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = 5,
    impurity: str = "entropy",
) -> DataFrame:
    """Fit the churn tree on subscriber files and report training accuracy, ROC AUC and PR AUC.

    Writes ``delivered_subscribers``, ``rejected_lines``, the model ``churn_tree``, its rules as
    ``tree_nodes``, and ``metrics``.
    """
    outputs = Outputs(spark, output_dir)
    examples = build_churn_examples(
        _ingest_subscriber_files(data_dir, outputs), "file_name", "line_no"
    )
    tree = fit_tree(examples, N_FEATURES, max_depth, impurity)
    metrics = classification_metrics(predict(tree, examples)).select(
        "n_examples", "n_positive", *CONFUSION_COLUMNS, "accuracy", "roc_auc", "pr_auc"
    )
    saved_metrics, *_ = run_concurrently(
        spark,
        lambda: outputs.write("metrics", metrics),
        lambda: outputs.write("tree_nodes", tree_nodes(tree, examples)),
        lambda: save_tree(tree, outputs),
    )
    return saved_metrics


def score_new_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tree_dir: str | None = None,
    max_depth: int = 5,
    impurity: str = "entropy",
) -> DataFrame:
    """Score incoming subscriber files with the tree saved in ``tree_dir``, or train one if it is omitted.

    A new tree is fitted on the stored subscribers, saved as ``churn_tree`` and reloaded for scoring.
    Also writes ``delivered_subscribers``, ``rejected_lines`` and ``predictions``.
    """
    outputs = Outputs(spark, output_dir)

    def load_or_train_tree() -> Tree:
        if tree_dir is None:
            save_tree(
                fit_tree(
                    churn_feature_vectors(spark, data_dir),
                    N_FEATURES,
                    max_depth,
                    impurity,
                ),
                outputs,
            )
        return load_tree(tree_dir or outputs.folder)

    tree, subscribers = run_concurrently(
        spark, load_or_train_tree, lambda: _ingest_subscriber_files(data_dir, outputs)
    )
    predictions = predict(
        tree, build_churn_examples(subscribers, "file_name", "line_no", "subscriber_id")
    )
    return outputs.write("predictions", predictions.drop("features", "leaf_id"))


def apply_saved_churn_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tree_dir: str | None = None,
) -> DataFrame:
    """Score stored subscribers with a saved tree, returning each prediction, leaf ID and decision path.

    ``tree_dir`` is the output directory of the job that saved the tree; if omitted, ``churn_model_from_files`` runs
    first. Leaf IDs match those in ``tree_nodes``. Writes ``predictions``.
    """
    outputs = Outputs(spark, output_dir)
    if tree_dir is None:
        churn_model_from_files(spark, data_dir, outputs.folder)
    explanations = explain(
        load_tree(tree_dir or outputs.folder), _read_examples(spark, data_dir)
    )
    columns = (
        "subscriber_id",
        "label",
        F.col("node_id").alias("leaf_id"),
        "feature_nos",
        "thresholds",
        "prediction",
    )
    return outputs.write("predictions", explanations.select(*columns))


def churn_score_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute classification metrics for the thresholded service-call score, the baseline for tree models."""
    metrics = classification_metrics(_baseline_predictions(spark, data_dir, threshold))
    return metrics.select(*CONFUSION_COLUMNS, "accuracy", "roc_auc", "pr_auc")


def churn_district_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Evaluate the service-call baseline per district, returning metrics and a formatted report line."""
    predictions = _baseline_predictions(spark, data_dir, threshold).fillna(
        {"district": "unknown"}
    )
    report = F.concat("district", F.lit(",AUC = "), format_percent(*roc_auc_fraction()))
    return classification_metrics(predictions, "district").select(
        "district",
        "n_examples",
        "n_correct",
        "accuracy",
        "roc_auc",
        report.alias("report"),
    )


def churn_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold and its gain for entropy and Gini impurity."""
    return find_best_splits(_read_examples(spark, data_dir))


def approx_churn_feature_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 32, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantile bin boundaries for each usage feature as candidate split thresholds."""
    return quantile_cuts(
        _read_subscribers(spark, data_dir), USAGE_COLUMNS, bins, rank_error
    )


def _ingest_subscriber_files(data_dir: str, outputs: Outputs) -> DataFrame:
    parsed = parse_subscriber_lines(
        read_feed_lines(outputs.spark, data_dir, "subscriber_lines")
    )
    return outputs.load("delivered_subscribers", parsed)[0]


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, "subscribers"), "subscriber_id")


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_churn_examples(_read_subscribers(spark, data_dir), "subscriber_id")


def _baseline_predictions(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    """Predict churn by thresholding the heuristic score ``service_calls / 6``."""
    subscribers = read_table(spark, data_dir, "subscribers").filter(
        is_finite("service_calls")
    )
    return subscribers.select(
        "district",
        binary_flag(F.col("churn")).alias("label"),
        binarize_score(F.col("service_calls") / 6, threshold).alias("prediction"),
    )
