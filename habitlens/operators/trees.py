"""Binary classification trees for examples with a 0/1 ``label`` and an array of continuous ``features``.

Nodes use binary heap numbering: the root is 1, and node ``n`` routes examples at or below its threshold to
``2n`` and the rest to ``2n + 1``. Right-shifting a node id therefore gives its ancestors' ids.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions.hashing import SEED
from habitlens.operators.metrics import confusion_counts, with_classification_metrics
from habitlens.operators.relational import union_with_label
from habitlens.runtime import (
    broadcast_if_small,
    cached,
    run_concurrently,
    create_small_df,
)

Tree = DecisionTreeClassificationModel

# Declaring both classes saves a pass over the data and keeps the problem binary when only one label is present.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The training partition count depends only on the row count: a few small partitions, then more of a fixed size.
_BASE_PARTITIONS = 8
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 1_000_000

# Matches a split or a leaf in ``toDebugString``, which lists nodes depth first, left before right.
_DEBUG_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: \S+)$", re.MULTILINE
)


def fit_tree(
    examples: DataFrame, n_features: int, max_depth: int = 5, impurity: str = "entropy"
) -> Tree:
    """Fit a tree using "entropy" or "gini" impurity. Empty input gives a single leaf that predicts 0.

    The result is deterministic regardless of file layout, row order and core count.
    """
    with _prepare_training_set(examples, n_features) as training_set:
        return _fit_classifier(training_set, max_depth, impurity)


@contextmanager
def _prepare_training_set(examples: DataFrame, n_features: int) -> Iterator[DataFrame]:
    """Partition and sort examples deterministically, since Spark ML samples thresholds by partition and position.

    Extra columns, such as an id, help distribute duplicate examples. The result is cached as it is read three times.
    """
    n_rows = examples.count()
    if not n_rows:
        placeholder_rows = [(0.0, [0.0] * n_features)]
        examples = create_small_df(
            examples.sparkSession,
            placeholder_rows,
            "label double, features array<double>",
        )
    n_partitions = math.ceil(
        max(
            n_rows / _MAX_PARTITION_ROWS,
            min(n_rows / _MIN_PARTITION_ROWS, _BASE_PARTITIONS),
            1,
        )
    )
    keyed = examples.select(
        "label", "features", F.xxhash64(*sorted(examples.columns)).alias("key")
    )
    partitioned = keyed.repartition(n_partitions, "key").sortWithinPartitions("key")
    columns = F.col("label").alias(
        "label", metadata=_BINARY_LABEL_METADATA
    ), array_to_vector("features").alias("vector")
    with cached(partitioned.select(*columns)) as training_set:
        yield training_set


def _fit_classifier(training_set: DataFrame, max_depth: int, impurity: str) -> Tree:
    classifier = DecisionTreeClassifier(
        featuresCol="vector",
        leafCol="leaf_id",
        rawPredictionCol="",
        probabilityCol="",
        maxDepth=max_depth,
        impurity=impurity,
        seed=SEED,
    )
    return classifier.fit(training_set)


def predict(tree: Tree, examples: DataFrame) -> DataFrame:
    """Add the predicted class (``prediction``) and the 0-based, left-to-right leaf index (``leaf_id``)."""
    scored = tree.transform(examples.withColumn("vector", array_to_vector("features")))
    prediction = F.col("prediction").alias("prediction", metadata={})
    return scored.select(
        *examples.columns, F.col("leaf_id").cast("int").alias("leaf_id"), prediction
    )


def explain(tree: Tree, examples: DataFrame) -> DataFrame:
    """Add ``prediction``, the leaf's ``node_id``, and the decision path's ``feature_nos`` and ``thresholds``."""
    nodes = {node_id: fields for node_id, *fields in _parse_nodes(tree)}
    paths = []
    for node_id, (depth, _, _, leaf_id) in nodes.items():
        if leaf_id is not None:
            splits = [nodes[node_id >> levels_up] for levels_up in range(depth, 0, -1)]
            paths.append(
                (
                    leaf_id,
                    node_id,
                    [split[1] for split in splits],
                    [split[2] for split in splits],
                )
            )
    schema = (
        "leaf_id int, node_id int, feature_nos array<int>, thresholds array<double>"
    )
    leaves = broadcast_if_small(
        create_small_df(examples.sparkSession, paths, schema), len(paths) * tree.depth
    )
    return predict(tree, examples).join(leaves, "leaf_id").drop("leaf_id")


def tree_nodes(tree: Tree, examples: DataFrame) -> DataFrame:
    """Return the split rule, total and positive example counts, and majority class of each node reached."""
    node_table = _build_node_table(tree, examples)
    leaf_counts = _count_by_leaf(
        tree,
        examples,
        node_table,
        n_examples=F.lit(True),
        n_positive=F.col("label") == 1,
    )
    levels_up = F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("levels_up")
    node_counts = (
        leaf_counts.filter(F.col("n_examples") > 0)
        .select("*", levels_up)
        .groupBy(F.expr("shiftright(node_id, levels_up)").alias("node_id"))
        .agg(
            F.sum("n_examples").alias("n_examples"),
            F.sum("n_positive").alias("n_positive"),
        )
    )
    majority_class = (2 * F.col("n_positive") > F.col("n_examples")).cast("double")
    return node_table.join(node_counts, "node_id").select(
        "node_id",
        "feature_no",
        "threshold",
        "n_examples",
        "n_positive",
        majority_class.alias("prediction"),
    )


def depth_sweep(
    examples: DataFrame,
    n_features: int,
    depths: Sequence[int],
    impurities: Sequence[str],
    is_train: Column,
    is_test: Column,
) -> DataFrame:
    """Return ``n_train`` and metrics per ``impurity`` and ``max_depth``, fit on ``is_train`` and scored on ``is_test``.

    A greedy tree of a given depth is a truncation of any deeper one, so only the deepest tree is fitted.
    Examples are scored once, and the leaf counts are rolled up to each shallower depth.
    The input is read once for the whole sweep.
    """
    spark = examples.sparkSession

    def evaluate_impurity(train: DataFrame, impurity: str) -> DataFrame:
        metrics = _metrics_by_depth(
            _fit_classifier(train, max(depths), impurity),
            examples,
            depths,
            is_train,
            is_test,
        )
        return spark.createDataFrame(metrics.toArrow())

    with cached(examples), _prepare_training_set(
        examples.filter(is_train), n_features
    ) as training_set:
        results = run_concurrently(
            spark,
            *(
                partial(evaluate_impurity, training_set, impurity)
                for impurity in impurities
            ),
        )
    return union_with_label("impurity", dict(zip(impurities, results)))


def _metrics_by_depth(
    tree: Tree,
    examples: DataFrame,
    depths: Sequence[int],
    is_train: Column,
    is_test: Column,
) -> DataFrame:
    is_positive = F.col("label") == 1
    conditions = {
        "n_train": is_train,
        "train_positive": is_train & is_positive,
        "test_positive": is_test & is_positive,
        "test_negative": is_test & ~is_positive,
    }
    leaf_counts = _count_by_leaf(
        tree, examples, _build_node_table(tree, examples), **conditions
    )
    pruned_counts = (
        leaf_counts.withColumn("max_depth", F.explode(F.lit(list(depths))))
        .groupBy(
            "max_depth", F.expr("shiftright(node_id, greatest(depth - max_depth, 0))")
        )
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    predicted_positive = 2 * F.col("train_positive") > F.col("n_train")
    counts = confusion_counts(
        predicted_positive, F.col("test_positive"), F.col("test_negative")
    )
    return with_classification_metrics(
        pruned_counts.groupBy("max_depth").agg(
            F.sum("n_train").alias("n_train"), *counts
        )
    )


def _build_node_table(tree: Tree, examples: DataFrame) -> DataFrame:
    schema = "node_id int, depth int, feature_no int, threshold double, leaf_id int"
    return create_small_df(examples.sparkSession, _parse_nodes(tree), schema)


def _parse_nodes(tree: Tree) -> list[tuple]:
    """Parse the tree's debug string into rows for :func:`_build_node_table`.

    Fetching the string takes one JVM call, whereas traversing the tree takes thousands.
    """
    nodes, stack, n_leaves = [], [1], 0
    for feature_no, threshold in _DEBUG_NODE_PATTERN.findall(tree.toDebugString):
        node_id = stack.pop()
        depth = node_id.bit_length() - 1
        if feature_no:
            nodes.append((node_id, depth, int(feature_no), float(threshold), None))
            stack += [2 * node_id + 1, 2 * node_id]
        else:
            nodes.append((node_id, depth, None, None, n_leaves))
            n_leaves += 1
    if len(nodes) != tree.numNodes:
        raise RuntimeError("This Spark version prints trees in an unknown form.")
    return nodes


def _count_by_leaf(
    tree: Tree, examples: DataFrame, node_table: DataFrame, **conditions: Column
) -> DataFrame:
    """Return each leaf's ``node_id``, ``depth`` and the number of its examples matching each condition."""
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    leaf_counts = predict(tree, examples).groupBy("leaf_id").agg(*counts)
    leaves = node_table.filter(F.col("leaf_id").isNotNull()).select(
        "leaf_id", "node_id", "depth"
    )
    return leaves.join(leaf_counts, "leaf_id", "left").fillna(0, list(conditions))
