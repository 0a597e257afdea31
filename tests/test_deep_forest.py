"""Test deep random forests against a Python reference that uses exhaustive split search."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from panelspark.ml import deep_forest
from panelspark.ml.binning import Block
from panelspark.ml.branches import grow_subtree
from panelspark.ml.learners import RandomForest
from panelspark.ml.training_set import TrainingSet
from panelspark.schema import PREDICTION


def greedy_tree_predictions(
    bin_codes, labels, weights, depth, min_leaf_rows
) -> np.ndarray:
    """Return the in-sample predictions of a regression tree that takes the best split at every node."""
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    left_masks = [
        column <= threshold
        for column in bin_codes
        for threshold in np.unique(column[weights > 0])
    ]
    left_masks = [
        left
        for left in left_masks
        if min(weights[left].sum(), weights[~left].sum()) >= min_leaf_rows
    ]
    if depth and left_masks:
        left = max(
            left_masks,
            key=lambda mask: sum(
                (weights @ (labels * side)) ** 2 / (weights @ side)
                for side in (mask, ~mask)
            ),
        )
        for side in (left, ~left):
            predictions[side] = greedy_tree_predictions(
                bin_codes[:, side],
                labels[side],
                weights[side],
                depth - 1,
                min_leaf_rows,
            )
    return predictions


def make_wave_training_set(spark, n_rows: int) -> TrainingSet:
    columns = (
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "id % 2 AS c",
        "a * b + c + sin(id * id) / 3 AS y",
    )
    return TrainingSet(
        spark.range(n_rows).selectExpr("id", *columns), ["a", "b", "c"], "y", "id"
    )


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(30, 1), (7, 1), (30, 3), (0, 1)])
def test_subtree_selects_best_split_at_every_node_size(depth, min_leaf_rows):
    rng = np.random.default_rng(0)
    bin_codes = rng.integers(0, 32, (5, 600), np.uint8)
    weights = rng.poisson(1, 600).astype(float)
    labels = bin_codes[0] / 4 + rng.normal(size=600)

    tree, gains = grow_subtree(bin_codes, labels, weights, 32, depth, min_leaf_rows)

    expected = greedy_tree_predictions(bin_codes, labels, weights, depth, min_leaf_rows)
    assert tree.predict(bin_codes)[weights > 0] == pytest.approx(expected[weights > 0])
    assert gains.sum() == pytest.approx(
        weights @ (expected - np.average(labels, weights=weights)) ** 2
    )


def test_bootstrap_samples_are_independent_and_full_size():
    weights = np.array(
        [
            deep_forest.compute_bootstrap_weights(np.arange(200_000), tree_id, 42)
            for tree_id in range(3)
        ]
    )

    assert weights.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert np.cov(weights) == pytest.approx(np.eye(3), abs=0.02)


def test_forest_of_size_limited_subtrees_matches_greedy_reference(spark, monkeypatch):
    monkeypatch.setattr(deep_forest, "BRANCH_CELLS", 3 * 60)
    training_set = make_wave_training_set(spark, 500)

    model = PipelineModel(
        RandomForest(trees=1, depth=9, min_leaf_rows=2).fit(training_set)
    )

    bin_codes, ids, labels = Block.unpack(
        training_set.binned(deep_forest.N_BINS, 42)[1].collect()
    )
    weights = deep_forest.compute_bootstrap_weights(ids, 0, 42)
    predictions = np.array(
        [
            row[PREDICTION]
            for row in model.transform(training_set.rows).orderBy("_key").collect()
        ]
    )
    assert predictions[weights > 0] == pytest.approx(
        greedy_tree_predictions(bin_codes, labels, weights, 9, 2)[weights > 0]
    )
    assert (
        model.stages[-1].stages[0].branches.selectExpr("max(length(cuts))").first()[0]
        < 60
    )
    assert model.transform(training_set.rows.limit(0)).collect() == []


def test_wide_subtree_groups_rows_by_radix_sortable_keys(monkeypatch):
    labels = np.random.default_rng(0).permutation(1024).astype(float)
    bin_codes = np.uint8(np.divmod(labels, 32))
    monkeypatch.setattr(np, "argsort", argsort_spy := Mock(wraps=np.argsort))

    tree, _ = grow_subtree(bin_codes, labels, np.ones(1024), 32, 30, 1)

    assert tree.depth == 10 and np.array_equal(tree.predict(bin_codes), labels)
    assert {call.args[0].itemsize for call in argsort_spy.call_args_list} == {1, 2}


@pytest.mark.parametrize("n_rows", [3, 50])
def test_constant_features_produce_single_leaf(n_rows):
    labels = np.random.default_rng(0).normal(size=n_rows)

    tree, gains = grow_subtree(
        np.full((4, n_rows), 7, np.uint8), labels, np.ones(n_rows), 32, 30, 1
    )

    assert tree.values == pytest.approx([labels.mean()]) and not gains.any()
