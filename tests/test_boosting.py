"""Test gradient boosting against a Python reference that uses exhaustive split search."""

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml import PipelineModel

from panelspark.ml import boosting
from panelspark.ml.binning import Block
from panelspark.ml.learners import BoostedTrees
from panelspark.schema import PREDICTION
from tests.test_deep_forest import greedy_tree_predictions, make_wave_training_set


def test_histogram_boosting_matches_greedy_reference(spark, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    training_set = make_wave_training_set(spark, 400)
    learner = BoostedTrees(trees=4, rate=0.3, depth=4, min_leaf_rows=5)

    stages = learner.fit(training_set)

    bin_codes, _, labels = Block.unpack(training_set.binned(32, 42)[1].collect())
    expected_predictions = np.zeros(400)
    expected_mse = []
    for learning_rate in (1, 0.3, 0.3, 0.3):
        expected_predictions += learning_rate * greedy_tree_predictions(
            bin_codes, labels - expected_predictions, np.ones(400), 4, 5
        )
        expected_mse.append(np.mean((labels - expected_predictions) ** 2))
    scored_rows = (
        PipelineModel(stages).transform(training_set.rows).orderBy("_key").collect()
    )
    assert [row[PREDICTION] for row in scored_rows] == pytest.approx(
        expected_predictions
    )
    assert learner.mean_squared_errors(training_set, stages[-1]) == pytest.approx(
        expected_mse
    )


def test_boosted_trees_are_independent_of_task_count(spark, monkeypatch):
    training_set = make_wave_training_set(spark, 400)
    learner = BoostedTrees(trees=2, rate=0.3, depth=3)

    few_tasks_model = learner.fit(training_set)[-1]
    monkeypatch.setattr(boosting, "MIN_CELLS_PER_TASK", 200)
    monkeypatch.setattr(boosting, "MOST_PARTS", 1)
    many_tasks_model = learner.fit(training_set)[-1]

    assert few_tasks_model.getOrDefault(
        few_tasks_model.trees
    ) == many_tasks_model.getOrDefault(many_tasks_model.trees)


def test_each_round_reads_cached_rows_without_deserialization(spark, monkeypatch):
    original_grow, storage_levels = boosting._grow, []

    def record_and_grow(rdd, *args):
        storage_levels.append(rdd.getStorageLevel())
        return original_grow(rdd, *args)

    monkeypatch.setattr(boosting, "_grow", record_and_grow)

    BoostedTrees(trees=2, rate=0.3, depth=1).fit(make_wave_training_set(spark, 50))

    assert [
        (level.useMemory, level.useDisk, level.deserialized) for level in storage_levels
    ] == [(True, True, True)] * 2


def test_speculative_root_split_saves_a_scan_without_changing_trees(spark, monkeypatch):
    training_set = make_wave_training_set(spark, 400)
    original_map_partitions = RDD.mapPartitions
    scans = []
    monkeypatch.setattr(
        RDD,
        "mapPartitions",
        lambda *args: scans.append(args) or original_map_partitions(*args),
    )

    def fit_and_count_scans() -> tuple[list, int]:
        scans.clear()
        model = BoostedTrees(trees=5, rate=0.05, depth=3).fit(training_set)[-1]
        return model.getOrDefault(model.trees), len(scans)

    trees_on_hit, scans_on_hit = fit_and_count_scans()
    monkeypatch.setattr(boosting, "leading_splits", lambda *_: [(0, 31), (2, 5)])
    trees_on_miss, scans_on_miss = fit_and_count_scans()

    assert trees_on_hit == trees_on_miss and scans_on_hit <= scans_on_miss - 3


@pytest.mark.parametrize(("n_nodes", "is_padded"), [(4, False), (8, True), (16, False)])
def test_padding_applies_only_to_slow_result_sizes_and_preserves_sums(
    n_nodes, is_padded
):
    totals = np.ones((2, n_nodes, 18, 32))

    task_result = boosting._pad_task_result(totals, 0.5)

    assert (
        bool(task_result[2]) == is_padded
        and totals.nbytes + len(task_result[2]) not in boosting.SLOW_RESULT_SIZE_RANGE
    )
    merged, error = boosting._merge_histograms(
        boosting._merge_histograms(task_result, task_result), task_result
    )
    assert np.array_equal(merged, 3 * totals) and error == 1.5


def test_histogram_function_is_serialized_once_per_fit(spark, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    pickled = []
    monkeypatch.setattr(
        cloudpickle.Pickler,
        "reducer_override",
        lambda self, obj: pickled.append(obj) or original_reducer(self, obj),
    )

    BoostedTrees(trees=2, rate=0.3, depth=3).fit(make_wave_training_set(spark, 50))

    assert sum(obj is boosting.histograms for obj in pickled) == 1
