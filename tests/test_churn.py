"""Test fitted churn trees against their exported rules, independent fits and a holdout set."""

from collections import Counter

import numpy as np
import pytest

from habitlens.functions.hashing import is_training
from habitlens.operators.churn_features import N_FEATURES
from habitlens.operators.metrics import CONFUSION_COLUMNS, classification_metrics
from habitlens.operators.trees import Tree, fit_tree, predict, tree_nodes
from habitlens.plans import churn, ingest
from habitlens.streaming import scoring
from tests import brute_force
from tests.helpers import add_parquet_file, assert_dataframes_equal, read, write_tables


def load_input_examples(spark, data_dir):
    def to_example(line):
        return line.churn != "no", [
            line.intl_plan != "no",
            line.voice_plan != "no",
            *line.numbers,
        ]

    lines = (
        ingest.ingest_subscriber_files(spark, data_dir)
        .filter("status = 'valid'")
        .collect()
    )
    return {(line.file_name, line.line_no): to_example(line) for line in lines}


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_exported_rules_reproduce_counts_and_predictions(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    nodes = {
        node.node_id: node for node in churn.churn_tree_nodes(spark, data_dir).collect()
    }
    examples = churn.churn_feature_vectors(spark, data_dir).collect()
    paths = {
        example.subscriber_id: brute_force.decision_path(nodes, example.features)
        for example in examples
    }

    node_counts = Counter(node_id for path in paths.values() for node_id in path)
    positive_counts = Counter(
        node_id
        for example in examples
        if example.label
        for node_id in paths[example.subscriber_id]
    )
    assert max(nodes) < 64
    assert {
        key: (node.n_examples, node.n_positive, node.prediction)
        for key, node in nodes.items()
    } == {
        key: (n, positive_counts[key], 2 * positive_counts[key] > n)
        for key, n in node_counts.items()
    }

    predictions = churn.churn_tree_predictions(spark, data_dir).collect()
    assert {row.subscriber_id: row.prediction for row in predictions} == {
        key: nodes[path[-1]].prediction for key, path in paths.items()
    }
    leaves = {(row.leaf_id, paths[row.subscriber_id][-1]) for row in predictions}
    assert (
        len(leaves)
        == len({leaf_id for leaf_id, _ in leaves})
        == len({node_id for _, node_id in leaves})
    )
    assert brute_force.balanced_accuracy(predictions) >= 0.75


def test_truncated_tree_matches_separate_fit_at_each_depth(spark, small_dir):
    examples = churn.churn_feature_vectors(spark, small_dir)
    rows = churn.churn_depth_sweep(spark, small_dir).collect()

    assert sorted(row[:2] for row in rows) == [
        (name, depth) for name in ("entropy", "gini") for depth in churn.DEPTHS
    ]
    for row in rows:
        tree = fit_tree(examples, N_FEATURES, row.max_depth, row.impurity)
        expected = classification_metrics(predict(tree, examples))
        assert (
            row[2:]
            == expected.select(
                "n_examples", "n_positive", *CONFUSION_COLUMNS, "roc_auc"
            ).first()
        )
    n_correct = {row[:2]: row.tp + row.tn for row in rows}
    assert all(
        n_correct[name, 1] < n_correct[name, 5] < n_correct[name, 20]
        for name in ("entropy", "gini")
    )


def test_holdout_sweep_evaluates_only_test_split(spark, medium_dir):
    examples = churn.churn_feature_vectors(spark, medium_dir)
    train = examples.filter(is_training("subscriber_id"))
    test = examples.filter(~is_training("subscriber_id"))
    by_depth = {
        row.max_depth: row
        for row in churn.churn_holdout_sweep(spark, medium_dir).collect()
    }

    assert sorted(by_depth) == list(churn.DEPTHS)
    assert {row[1:3] for row in by_depth.values()} == {(train.count(), test.count())}
    for depth in (2, 5, 20):
        expected = classification_metrics(
            predict(fit_tree(train, N_FEATURES, depth, "gini"), test)
        )
        assert (
            by_depth[depth][3:]
            == expected.select(
                "n_positive", *CONFUSION_COLUMNS, "roc_auc", "pr_auc"
            ).first()
        )
    assert by_depth[5].roc_auc >= 0.75


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_metrics_from_files_match_saved_tree(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    (metrics,) = churn.churn_model_from_files(spark, data_dir, str(tmp_path)).collect()

    nodes = {node["node_id"]: node for node in read(tmp_path, "tree_nodes").to_pylist()}
    examples = load_input_examples(spark, data_dir).values()
    confusion = Counter(
        (nodes[brute_force.decision_path(nodes, x)[-1]]["prediction"], label)
        for label, x in examples
    )
    assert metrics[:6] == (
        len(examples),
        confusion[1, 1] + confusion[0, 1],
        confusion[1, 1],
        confusion[1, 0],
        confusion[0, 1],
        confusion[0, 0],
    )
    assert metrics.roc_auc >= 0.75
    assert Tree.load(f"{tmp_path}/churn_tree").numNodes == len(nodes)


def test_new_subscribers_are_scored_by_saved_tree(spark, medium_dir, tmp_path):
    rows = churn.score_new_subscribers(spark, medium_dir, str(tmp_path)).collect()

    nodes_df = tree_nodes(
        Tree.load(f"{tmp_path}/churn_tree"),
        churn.churn_feature_vectors(spark, medium_dir),
    )
    nodes = {node.node_id: node for node in nodes_df.collect()}
    assert {
        (row.file_name, row.line_no): (row.label, row.prediction) for row in rows
    } == {
        line_key: (
            label,
            nodes[brute_force.decision_path(nodes, features)[-1]].prediction,
        )
        for line_key, (label, features) in load_input_examples(
            spark, medium_dir
        ).items()
    }
    assert brute_force.balanced_accuracy(rows) >= 0.75


def test_pretrained_tree_is_applied_without_training_data(spark, small_dir, tmp_path):
    model_dir, subscribers_dir, raw_lines_dir = (
        str(tmp_path / name) for name in ("model", "stored", "delivered")
    )
    churn.churn_model_from_files(spark, small_dir, model_dir)
    nodes = {
        node["node_id"]: node for node in read(model_dir, "tree_nodes").to_pylist()
    }
    add_parquet_file(subscribers_dir, "subscribers", read(small_dir, "subscribers"))
    add_parquet_file(
        raw_lines_dir, "subscriber_lines", read(small_dir, "subscriber_lines")
    )

    expected = []
    for example in churn.churn_feature_vectors(spark, small_dir).collect():
        *splits, leaf = (
            nodes[node_id]
            for node_id in brute_force.decision_path(nodes, example.features)
        )
        split_conditions = [
            [node[field] for node in splits] for field in ("feature_no", "threshold")
        ]
        expected.append(
            (
                example.subscriber_id,
                example.label,
                leaf["node_id"],
                *split_conditions,
                leaf["prediction"],
            )
        )
    assert sorted(
        churn.apply_saved_churn_tree(
            spark, subscribers_dir, tree_dir=model_dir
        ).collect()
    ) == sorted(expected)

    scored = churn.score_new_subscribers(
        spark, raw_lines_dir, tree_dir=model_dir
    ).collect()
    assert {(row.file_name, row.line_no): row.prediction for row in scored} == {
        line_key: nodes[brute_force.decision_path(nodes, features)[-1]]["prediction"]
        for line_key, (_, features) in load_input_examples(spark, small_dir).items()
    }


def test_tree_is_independent_of_file_layout_and_row_order(spark, large_dir, tmp_path):
    subscribers = read(large_dir, "subscribers")
    for row_indices in np.array_split(
        np.random.default_rng(0).permutation(subscribers.num_rows), 5
    ):
        add_parquet_file(tmp_path, "subscribers", subscribers.take(row_indices))

    for job in (churn.churn_tree_nodes, scoring.stream_churn_scoring):
        expected = job(spark, large_dir).toArrow()
        assert_dataframes_equal(job(spark, str(tmp_path)).toArrow(), expected)
    assert expected["fold"].to_pylist().count("train") > 10_000


def test_single_class_gives_one_leaf_and_null_auc(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscribers=[(n, "A", "no", "no", *[float(n)] * 14, "no") for n in range(9)],
    )
    assert churn.churn_tree_nodes(spark, data_dir).collect() == [
        (1, None, None, 9, 0, 0.0)
    ]
    assert {row[2:] for row in churn.churn_depth_sweep(spark, data_dir).collect()} == {
        (9, 0, 0, 0, 0, 9, None)
    }


def test_empty_input_gives_zero_counts(spark, empty_dir):
    assert churn.churn_tree_nodes(spark, empty_dir).collect() == []
    assert churn.score_new_subscribers(spark, empty_dir).collect() == []
    assert churn.apply_saved_churn_tree(spark, empty_dir).collect() == []
    assert churn.churn_model_from_files(spark, empty_dir).collect() == [
        (0,) * 6 + (None,) * 3
    ]
    sweep_rows = churn.churn_holdout_sweep(spark, empty_dir).collect()
    assert sorted(sweep_rows) == [
        (depth, *[0] * 7, None, None) for depth in churn.DEPTHS
    ]
