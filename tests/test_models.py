"""Tests that compare linear models with NumPy and check the test-set accuracy of tree models."""

import hashlib
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from panelspark.ml import linear
from panelspark.ml.encoding import CategoryEncoder, RangeScaler
from panelspark.ml.evaluation import metrics_with_total, regression_metrics
from panelspark.ml.learners import (
    LEARNERS,
    BoostedTrees,
    RandomForest,
    FractionalLogit,
    LeastSquares,
    TreeLearner,
)
from panelspark.ml.models import Experiment, load_model
from panelspark.ml.training_set import TrainingSet
from panelspark.operators.columns import MissingFieldsError
from panelspark.operators.joins import create_local_df
from panelspark.plans import training
from panelspark.schema import FEATURE_SETS, FEATURES, PREDICTION, TARGET
from panelspark.session import run_concurrently
from panelspark.sources.tables import read_feature_rows
from tests.support import assert_rows_equal, collect_rows

TREE_SCHEMA = "tree_id bigint, split_features array<string>, split_borders array<double>, leaf_values array<double>"


class Design:
    """Design matrix of the complete feature rows, with an intercept column and train/test masks."""

    def __init__(self, data_dir: str, features=FEATURES):
        pdf = (
            pd.read_parquet(f"{data_dir}/feature_rows.parquet")
            .replace([np.inf, -np.inf], np.nan)
            .dropna()
        )
        indicators = pd.get_dummies(
            pdf["continent"], prefix="continent", drop_first=True, dtype=float
        )
        self.terms = ["intercept", *features, *indicators]
        self.x = np.column_stack([np.ones(len(pdf)), pdf[list(features)], indicators])
        self.y = pdf[TARGET].to_numpy()
        self.ids = pdf["row_id"].to_numpy()
        self.draws = np.array(
            [
                int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
                for key in self.ids
            ]
        )
        self.test = self.draws < 0.2 * 2**32
        self.train = ~self.test

    def ridge(self, alpha: float, mask: np.ndarray) -> np.ndarray:
        penalty = alpha**0.5 * np.eye(len(self.terms))[1:]
        return np.linalg.lstsq(
            np.vstack([self.x[mask], penalty]),
            np.append(self.y[mask], np.zeros(len(penalty))),
        )[0]

    def errors(self, predicted: np.ndarray) -> tuple[float, float]:
        mse = float(np.mean((self.y[self.test] - predicted) ** 2))
        return mse**0.5, 1 - mse / float(self.y[self.test].var())

    def least_squares(self) -> np.ndarray:
        return self.x[self.test] @ self.ridge(0, self.train)

    def held_out_rows(self, predicted: np.ndarray) -> list[tuple]:
        return list(
            zip(
                self.ids[self.test].tolist(),
                self.y[self.test].tolist(),
                predicted.tolist(),
            )
        )


@pytest.fixture(scope="module")
def design(medium_dir) -> Design:
    return Design(medium_dir)


def read_table(output_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(output_dir / name)


def test_least_squares(spark, medium_dir, design, tmp_path):
    result = training.fit_least_squares(spark, medium_dir, str(tmp_path))

    assert_rows_equal(
        result, list(zip(design.terms, design.ridge(0, design.train).tolist()))
    )
    metrics = read_table(tmp_path, "test_metrics").iloc[0]
    assert (metrics.rmse, metrics.r2) == pytest.approx(
        design.errors(design.least_squares())
    )


def test_ridge_with_edge_case_categories(spark, awkward_dir):
    design = Design(awkward_dir)

    assert_rows_equal(
        training.fit_ridge(spark, awkward_dir),
        list(zip(design.terms, design.ridge(1, design.train).tolist())),
    )


def test_gaussian_glm(spark, medium_dir, design):
    assert_rows_equal(
        training.fit_gaussian_glm(spark, medium_dir),
        design.held_out_rows(design.least_squares()),
    )


def test_lasso_satisfies_optimality_conditions(spark, medium_dir, design, tmp_path):
    result = training.fit_lasso(spark, medium_dir, str(tmp_path))

    weights = (
        read_table(tmp_path, "coefficients")
        .set_index("term")
        .loc[design.terms, "coefficient"]
        .to_numpy()
    )
    x = design.x[design.train]
    y = design.y[design.train]
    intercept_gradient, *gradients = x.T @ (y - x @ weights) / len(y)
    assert intercept_gradient == pytest.approx(0, abs=1e-10)
    for weight, gradient in zip(weights[1:], gradients):
        assert (
            gradient == pytest.approx(0.1 * np.sign(weight), abs=1e-8)
            if weight
            else abs(gradient) <= 0.1
        )
    assert_rows_equal(result, design.held_out_rows(design.x[design.test] @ weights))


def test_fractional_logit_matches_newtons_method(spark, medium_dir, design):
    x = design.x[design.train]
    y = design.y[design.train]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ ((y - y.min()) / np.ptp(y) - p)
        )

    expected = y.min() + np.ptp(y) / (1 + np.exp(-design.x[design.test] @ weights))
    assert_rows_equal(
        training.fit_fractional_logit(spark, medium_dir), design.held_out_rows(expected)
    )


def test_compare_feature_sets(spark, medium_dir):
    designs = {
        name: Design(medium_dir, [f for f in FEATURES if f in fields])
        for name, fields in FEATURE_SETS.items()
    }

    expected = [
        (name, int(d.train.sum()), int(d.test.sum()), *d.errors(d.least_squares()))
        for name, d in designs.items()
    ]
    assert_rows_equal(training.compare_feature_sets(spark, medium_dir), expected)


def test_tune_ridge_penalty_matches_refitting_each_fold(spark, awkward_dir):
    design, rmse_by_alpha = Design(awkward_dir), {}
    for alpha in (1, 10, 100, 1000, 10000):
        folds = (design.draws % 5 == fold for fold in range(5))
        residuals = np.concatenate(
            [
                design.y[mask] - design.x[mask] @ design.ridge(alpha, ~mask)
                for mask in folds
            ]
        )
        rmse_by_alpha[alpha] = float(np.sqrt(np.mean(residuals**2)))

    expected = [
        (alpha, len(design.y), rmse, rmse == min(rmse_by_alpha.values()))
        for alpha, rmse in rmse_by_alpha.items()
    ]
    assert_rows_equal(training.tune_ridge_penalty(spark, awkward_dir), expected, 1e-7)


@pytest.mark.parametrize("name", ["least_squares", "fractional_logit"])
def test_collinear_and_constant_predictors_do_not_change_predictions(spark, name):
    df = spark.range(300).selectExpr(
        "id", "sin(id) AS a", "cos(id) * 1e5 AS b", "a + b / 1e5 AS sum", "0.1D AS flat"
    )
    df = df.withColumn("y", F.expr("2 * a - b / 1e5 + sin(id * id) / 3"))

    def fit_predict(*predictors):
        scored = df
        for stage in LEARNERS[name].fit(TrainingSet(df, predictors, "y", "id")):
            scored = stage.transform(scored)
        return scored.select("id", PREDICTION)

    assert_rows_equal(
        fit_predict("a", "b", "sum", "flat"), collect_rows(fit_predict("a", "b")), 1e-7
    )


@pytest.mark.parametrize(
    "name", ["least_squares", "ridge", "lasso", "fractional_logit", "forest"]
)
def test_constant_label_is_predicted_exactly(spark, small_dir, name):
    experiment = Experiment(
        read_feature_rows(spark, small_dir).withColumn(TARGET, F.lit(5.1))
    )

    predicted = (
        experiment.fit(LEARNERS[name])
        .score(experiment.rows)
        .agg(F.min(PREDICTION), F.max(PREDICTION))
    )

    assert_rows_equal(predicted, [(5.1, 5.1)])


def test_tree_models_are_accurate_on_held_out_rows(spark, medium_dir, design, tmp_path):
    jobs = (
        training.fit_random_forest,
        training.fit_boosted_fast,
        training.fit_boosted_min_leaf,
    )

    results = run_concurrently(
        spark,
        *(
            partial(job, spark, medium_dir, f"{tmp_path}/{job.__name__}")
            for job in jobs
        ),
    )

    for job, result in zip(jobs, results):
        pdf = result.toArrow().to_pandas().set_index("row_id").loc[design.ids]
        rmse, _ = design.errors(pdf[PREDICTION].to_numpy()[design.test])
        assert pdf["is_test"].tolist() == design.test.tolist()
        assert np.isfinite(pdf[PREDICTION]).all()
        assert rmse < 1.3 * design.errors(design.least_squares())[0], job.__name__
        assert read_table(tmp_path / job.__name__, "test_metrics").loc[
            0, "rmse"
        ] == pytest.approx(rmse)
        if job is training.fit_random_forest:
            assert (
                pdf[PREDICTION]
                .between(design.y[design.train].min(), design.y[design.train].max())
                .all()
            )


def test_tree_models_outperform_least_squares_with_at_least_10k_training_rows(
    spark, large_dir
):
    design = Design(large_dir)
    experiment = Experiment(read_feature_rows(spark, large_dir))
    # A forest's error only decreases as trees are added, so it is enough for a smaller forest to pass.
    learners = {"forest": replace(LEARNERS["forest"], trees=16)}
    learners |= {name: LEARNERS[name] for name in ("boosted_fast", "boosted_min_leaf")}

    models = experiment.fit_all(learners)

    assert design.train.sum() >= 10_000
    depths = [
        tree.depth
        for subforest in models["forest"].last_stage.stages[:-1]
        for tree in subforest.trees
    ]
    assert len(depths) == 16 and min(depths) > 12
    for name, model in models.items():
        rmse = regression_metrics(model.score(experiment.test_rows)).first().rmse
        assert rmse < design.errors(design.least_squares())[0], name


def test_saved_forest_predicts_unweighted_mean_of_distinct_trees(
    spark, small_dir, tmp_path
):
    experiment = Experiment(read_feature_rows(spark, small_dir))
    model = experiment.save(
        experiment.fit(RandomForest(trees=3, groves=2)), f"{tmp_path}/model"
    )

    trees = [
        tree for subforest in model.last_stage.stages[:-1] for tree in subforest.trees
    ]
    rows = model.pipeline.transform(experiment.test_rows).collect()
    tree_predictions = np.array(
        [[tree.predict(row.features) for row in rows] for tree in trees]
    )
    assert len(np.unique(tree_predictions, axis=0)) == 3
    assert [row[PREDICTION] for row in rows] == pytest.approx(
        tree_predictions.mean(axis=0)
    )


def test_each_subforest_trains_on_multiple_partitions(spark, monkeypatch):
    partition_counts = []
    original_fit = RandomForestRegressor.fit

    def recording_fit(estimator, vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", recording_fit)
    df = spark.range(30_000).selectExpr(
        "id", "id % 7 AS a", "id % 11 AS b", "double(id % 7) AS y"
    )

    RandomForest(trees=2, depth=2).fit(TrainingSet(df, ["a", "b"], "y", "id"))

    assert len(partition_counts) == 2 and min(partition_counts) > 1


def test_seeded_forest_is_independent_of_input_partitioning(spark, medium_dir):
    def fit_predict(num_partitions):
        experiment = Experiment(
            read_feature_rows(spark, medium_dir).repartition(num_partitions)
        )
        return (
            experiment.fit(RandomForest(trees=2, depth=4))
            .score(experiment.test_rows)
            .select("row_id", PREDICTION)
        )

    assert_rows_equal(fit_predict(5), collect_rows(fit_predict(2)))


def test_fit_raises_when_not_converged(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(linear, "LASSO_SWEEPS", 1)
    experiment = Experiment(read_feature_rows(spark, medium_dir))

    for learner in (LEARNERS["lasso"], FractionalLogit(steps=1)):
        with pytest.raises(linear.UnfinishedFitError):
            experiment.fit(learner)


def test_served_model_is_saved_with_learning_curve(spark, medium_dir, design, tmp_path):
    result = training.fit_boosted_served(
        spark, medium_dir, str(tmp_path), BoostedTrees(trees=8, rate=0.05)
    )

    predicted = (
        result.toArrow()
        .to_pandas()
        .set_index("row_id")
        .loc[design.ids, PREDICTION]
        .to_numpy()
    )
    curve = read_table(tmp_path, "learning_curve").sort_values("n_trees")["train_rmse"]
    assert len(curve) == 8 and curve.is_monotonic_decreasing
    assert curve.iloc[-1] == pytest.approx(
        np.sqrt(np.mean((design.y - predicted)[design.train] ** 2))
    )


def test_boosting_applies_learning_rate_and_reports_gain_importances(spark):
    df = spark.range(400).selectExpr(
        "id", "double(id % 2) AS a", "double(id DIV 2 % 2) AS b", "4 * a + 2 * b AS y"
    )
    training_set = TrainingSet(df, ["a", "b"], "y", "id")
    learner = BoostedTrees(trees=3, rate=0.25, depth=1)

    trees = learner.fit(training_set)[-1]

    gains = {"a": 4.0, "b": 1 - 0.75**4}
    assert learner.mean_squared_errors(training_set, trees) == pytest.approx(
        [1, 0.75**2, 0.75**4]
    )
    assert learner.importances(training_set, trees) == pytest.approx(
        {k: v / sum(gains.values()) for k, v in gains.items()}
    )


def test_compare_models_saves_and_analyses_best_model(
    spark, medium_dir, design, tmp_path
):
    learners = {
        name: replace(learner, trees=3) if isinstance(learner, TreeLearner) else learner
        for name, learner in LEARNERS.items()
    }
    features = read_feature_rows(spark, medium_dir)

    leaderboard = (
        training.train_and_compare_models(spark, medium_dir, str(tmp_path), learners)
        .orderBy("place")
        .collect()
    )

    assert [row.place for row in leaderboard] == list(range(1, 11))
    assert leaderboard == sorted(
        leaderboard, key=lambda row: (row.rmse, row.model_name)
    )
    assert {(row.n_train, row.n_test) for row in leaderboard} == {
        (design.train.sum(), design.test.sum())
    }
    best = read_table(tmp_path, "test_predictions").query(
        f"model_name == '{leaderboard[0].model_name}'"
    )
    test_df = features.where(F.col("row_id").isin(best["row_id"].tolist()))
    rescored_df = load_model(spark, f"{tmp_path}/model").score(test_df)
    assert_rows_equal(
        rescored_df.select("row_id", PREDICTION),
        list(zip(best["row_id"], best[PREDICTION])),
        tolerance=0,
    )
    assert np.sqrt(
        (read_table(tmp_path, "residuals")["residual"] ** 2).mean()
    ) == pytest.approx(leaderboard[0].rmse)
    assert (
        read_table(tmp_path, "curve")
        .sort_values("curve_index")[TARGET]
        .is_monotonic_increasing
    )
    assert read_table(tmp_path, "importances")["importance"].sum() == pytest.approx(1)


def test_baseline_models_from_reports(spark, small_dir):
    leaderboard = {
        row.model_name: row
        for row in training.baseline_models_from_reports(spark, small_dir).collect()
    }

    assert len(leaderboard) == 5
    assert leaderboard["gaussian_glm"].rmse == leaderboard["least_squares"].rmse
    assert leaderboard["ridge"].r2 > 0.5


@pytest.mark.parametrize("name", ["least_squares", "fractional_logit"])
def test_saved_model_imputes_nulls_without_changing_input_columns(
    spark, awkward_dir, tmp_path, name
):
    features = read_feature_rows(spark, awkward_dir)
    experiment = Experiment(features)

    scored = experiment.save(experiment.fit(LEARNERS[name]), f"{tmp_path}/model").score(
        features
    )

    assert_rows_equal(
        scored.where(f"abs({PREDICTION}) < double('inf')").drop(PREDICTION),
        collect_rows(features),
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    baseline = Experiment(read_feature_rows(spark, small_dir))
    corrupted = Experiment(
        baseline.rows.withColumn(TARGET, F.expr(f"if(is_test, 99, {TARGET})"))
    )

    expected, actual = (
        experiment.coefficients(experiment.fit(LeastSquares()))
        for experiment in (baseline, corrupted)
    )

    assert_rows_equal(actual, collect_rows(expected))


def test_training_lists_all_missing_fields(spark, small_dir):
    with pytest.raises(MissingFieldsError, match="freedom, trust"):
        Experiment(read_feature_rows(spark, small_dir).drop("trust", "freedom"))


def test_fitted_categories_are_saved(spark, awkward_dir, tmp_path):
    names = {
        row[1]
        for row in collect_rows(
            training.one_hot_fitted(spark, awkward_dir, str(tmp_path))
        )
    }

    saved = spark.read.parquet(f"{tmp_path}/categories")
    assert set(CategoryEncoder.learn(saved, "continent").labels().values()) == names


def test_one_hot_encoding_handles_high_cardinality(spark, small_dir, tmp_path):
    df = (
        read_feature_rows(spark, small_dir)
        .limit(1)
        .withColumn("row_id", F.expr("explode(sequence(0L, 1000L))"))
    )
    df.withColumn("continent", F.expr("string(row_id)")).write.parquet(
        f"{tmp_path}/feature_rows.parquet"
    )

    encoded = training.one_hot_fitted(spark, str(tmp_path))

    assert encoded.count() == 1001 * 1000
    assert_rows_equal(
        encoded.where("indicator_value != 0"),
        [(key, f"continent_{key}", 1) for key in range(1, 1001)],
    )


def test_range_scaler_fitted_on_constant_or_empty_input(spark):
    df = create_local_df(spark, [(2.0,), (5.0,)], "x double")

    assert_rows_equal(
        RangeScaler.learn(df.where("x = 2"), "x", "y").transform(df),
        [(2.0, 0.0), (5.0, 3.0)],
    )
    assert_rows_equal(
        RangeScaler.learn(df.where("x = 0"), "x", "y").transform(df),
        [(2.0, None), (5.0, None)],
    )


def test_metrics_include_total_when_no_rows_are_scored(spark):
    df = create_local_df(
        spark,
        [("Asia", 1.0, None)],
        f"continent string, {TARGET} double, {PREDICTION} double",
    )

    assert_rows_equal(
        metrics_with_total(df, "continent"), [(None, True, 0, None, None, None, None)]
    )


def test_identical_learners_are_scored_once_and_ranked_by_name(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training,
        "_test_predictions",
        scoring_spy := Mock(wraps=training._test_predictions),
    )
    learners = {name: LEARNERS[name] for name in ("least_squares", "gaussian_glm")}

    leaderboard = training.train_and_compare_models(
        spark, small_dir, str(tmp_path), learners
    )

    first, second = leaderboard.orderBy("place").collect()
    assert scoring_spy.call_count == 1
    assert (first.model_name, second.model_name, first.rmse) == (
        "gaussian_glm",
        "least_squares",
        second.rmse,
    )
    prediction_counts = (
        spark.read.parquet(f"{tmp_path}/test_predictions").groupBy("model_name").count()
    )
    assert_rows_equal(prediction_counts, [(name, first.n_test) for name in learners])
