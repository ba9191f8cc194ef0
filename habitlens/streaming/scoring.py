"""Streaming inference with fixed models: user segment assignment and subscriber churn prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.hashing import train_test_label, is_training
from habitlens.operators.churn_features import N_FEATURES, build_churn_examples
from habitlens.operators.kmeans import assign_clusters
from habitlens.operators.trees import fit_tree, predict
from habitlens.plans.steps import existing_centres, load_tree, save_tree
from habitlens.runtime import create_small_df
from habitlens.sources.commits import AppendTable, SnapshotTable
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import read_table
from habitlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_segment_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    centres_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Assign incoming user vectors to existing cluster centres and update each segment's size and cost.

    The centres are copied to ``centres`` before the first batch, so a resumed stream uses the same ones.
    Maintains ``segments`` and ``segment_totals``.
    """
    outputs = Outputs(spark, output_dir)
    segments = AppendTable(
        spark,
        outputs.path("segments"),
        "user_id bigint, cluster_id int, sq_dist double",
    )
    totals = SnapshotTable(
        spark,
        outputs.path("segment_totals"),
        "cluster_id int, n_members bigint, cost double, max_sq_dist double",
    )
    vectors = read_table(spark, data_dir, "user_factors")
    if segments.last_commit():
        centres = existing_centres(vectors, outputs.folder)
    else:
        centres = existing_centres(vectors, centres_dir)
        centres_df = create_small_df(
            spark, enumerate(centres.tolist()), "cluster_id int, centre array<double>"
        )
        outputs.write("centres", centres_df)

    def process_batch(users: DataFrame, commit_no: int) -> None:
        segments.commit(commit_no, assign_clusters(users, centres))
        increments = segments.added_by(commit_no).select(
            "cluster_id",
            F.lit(1).alias("n_members"),
            F.col("sq_dist").alias("cost"),
            F.col("sq_dist").alias("max_sq_dist"),
        )
        updated_totals = (
            totals.read(as_of=commit_no - 1)
            .unionByName(increments)
            .groupBy("cluster_id")
            .agg(
                F.sum("n_members").alias("n_members"),
                F.sum("cost").alias("cost"),
                F.max("max_sq_dist").alias("max_sq_dist"),
            )
        )
        totals.commit(commit_no, updated_totals)

    run_stream(data_dir, "user_factors", outputs, process_batch, pace)
    return totals.read()


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = 5,
    impurity: str = "entropy",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming subscribers with a saved churn decision tree.

    Before the first batch, the tree is fitted on the training fold of the existing subscribers and
    saved as ``churn_tree``; a resumed stream reuses it. Maintains ``predictions``.
    """
    outputs = Outputs(spark, output_dir)
    predictions = AppendTable(
        spark,
        outputs.path("predictions"),
        "subscriber_id bigint, fold string, label double, prediction double",
    )
    if not predictions.last_commit():
        train_df = read_table(spark, data_dir, "subscribers").filter(
            is_training("subscriber_id")
        )
        save_tree(
            fit_tree(
                build_churn_examples(train_df, "subscriber_id"),
                N_FEATURES,
                max_depth,
                impurity,
            ),
            outputs,
        )
    tree = load_tree(outputs.folder)

    def process_batch(subscribers: DataFrame, commit_no: int) -> None:
        scored = predict(tree, build_churn_examples(subscribers, "subscriber_id"))
        predictions.commit(
            commit_no, scored.withColumn("fold", train_test_label("subscriber_id"))
        )

    run_stream(data_dir, "subscribers", outputs, process_batch, pace)
    return predictions.read()
