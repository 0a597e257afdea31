"""Encoding, train/test splitting and model training jobs for the stored feature set."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.ml import splitting
from panelspark.ml.backtesting import walk_forward_ridge
from panelspark.ml.encoding import (
    CategoryEncoder,
    RangeScaler,
    fit_categories,
    one_hot_encode_long,
    one_hot_encode,
)
from panelspark.ml.evaluation import add_residuals, regression_metrics, rank_by_actual
from panelspark.ml.learners import LEARNERS, Learner, TreeLearner
from panelspark.ml.models import Experiment, FittedModel
from panelspark.ml.tuning import cross_validate_ridge
from panelspark.operators.columns import drop_incomplete, stack
from panelspark.operators.joins import create_local_df
from panelspark.operators.ordering import ordered_head
from panelspark.plans import recipes
from panelspark.plans.features import (
    build_training_feature_sets,
    read_panel_with_continent,
)
from panelspark.schema import (
    FEATURE_SETS,
    FEATURES,
    PREDICTION,
    SERVED_CONTINENTS,
    TARGET,
    YEAR,
)
from panelspark.session import run_concurrently
from panelspark.sources.csv_files import read_feature_set
from panelspark.sources.tables import (
    read_feature_rows,
    read_predictions,
    read_raw_feature_rows,
)
from panelspark.workspace import (
    scratch_scope,
    materialize,
    write_and_read_back,
    require_empty_folder,
    write_table,
)


def one_hot_fitted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the continent in long format, dropping the first category. Writes the fitted ``categories``."""
    df = read_feature_rows(spark, data_dir).select("row_id", "continent")
    categories = write_and_read_back(
        fit_categories(df, "continent"),
        f"{require_empty_folder(spark, output_dir)}/categories",
    )
    return one_hot_encode_long(df, "continent", categories).drop("continent")


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the continent of each stored prediction using the served model's seven fixed categories."""
    categories = {
        f"continent_{label.lower().replace(' ', '_')}": label
        for label in SERVED_CONTINENTS
    }
    return one_hot_encode(
        read_predictions(spark, data_dir), "continent", categories
    ).select("record_key", *categories)


def split_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a roughly 80/20 train/test split of the feature rows and return each row's ``is_test`` flag."""
    split_label = F.when(splitting.is_test("row_id"), "test").otherwise("train")
    df = read_feature_rows(spark, data_dir).withColumn("side", split_label)
    split_df = write_and_read_back(
        df, f"{require_empty_folder(spark, output_dir)}/split", ["side"]
    )
    return split_df.select("row_id", (F.col("side") == "test").alias("is_test"))


def min_max_scale_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the target by its training range, then invert the scaling. Test rows may fall outside [0, 1]."""
    df = read_feature_rows(spark, data_dir).withColumn(
        "is_test", splitting.is_test("row_id")
    )
    scaler = RangeScaler.learn(df.where("NOT is_test"), TARGET, "scaled_score")
    restored_df = scaler.inverse("scaled_score", "restored_score").transform(
        scaler.transform(df)
    )
    return restored_df.select("row_id", "is_test", "scaled_score", "restored_score")


def write_test_metrics(
    experiment: Experiment, model: FittedModel, output_dir: str
) -> None:
    """Write a model's test-set RMSE and R2 to ``<output_dir>/test_metrics``."""
    write_table(
        regression_metrics(model.score(experiment.test_rows)),
        f"{output_dir}/test_metrics",
    )


def _fit(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Learner
) -> tuple[Experiment, FittedModel]:
    output_dir = require_empty_folder(spark, output_dir)
    experiment = Experiment(read_raw_feature_rows(spark, data_dir))
    model = experiment.fit(learner)
    write_test_metrics(experiment, model, output_dir)
    return experiment, model


def _test_predictions(experiment: Experiment, model: FittedModel) -> DataFrame:
    return model.score(experiment.test_rows).select("row_id", TARGET, PREDICTION)


def _predict_all_rows(experiment: Experiment, model: FittedModel) -> DataFrame:
    return model.score(experiment.rows).select("row_id", "is_test", TARGET, PREDICTION)


def fit_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares and return the coefficients."""
    experiment, model = _fit(spark, data_dir, output_dir, LEARNERS["least_squares"])
    return experiment.coefficients(model)


def fit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression and return the coefficients. The penalty stabilizes those of collinear features."""
    experiment, model = _fit(spark, data_dir, output_dir, LEARNERS["ridge"])
    return experiment.coefficients(model)


def fit_gaussian_glm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian generalized linear model and return its test-set predictions."""
    return _test_predictions(
        *_fit(spark, data_dir, output_dir, LEARNERS["gaussian_glm"])
    )


def fit_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso regression, write its coefficients and return its test-set predictions."""
    folder = require_empty_folder(spark, output_dir)
    experiment, model = _fit(spark, data_dir, folder, LEARNERS["lasso"])
    write_table(experiment.coefficients(model), f"{folder}/coefficients")
    return _test_predictions(experiment, model)


def fit_fractional_logit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a fractional logit model and return its test-set predictions, bounded by the target's training range."""
    return _test_predictions(
        *_fit(spark, data_dir, output_dir, LEARNERS["fractional_logit"])
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest and return its predictions for the training and test rows."""
    return _predict_all_rows(*_fit(spark, data_dir, output_dir, LEARNERS["forest"]))


def fit_boosted_fast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees with a high learning rate and return the predictions."""
    return _predict_all_rows(
        *_fit(spark, data_dir, output_dir, LEARNERS["boosted_fast"])
    )


def fit_boosted_min_leaf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees with a low learning rate and at least 20 rows per leaf, and return the predictions."""
    return _predict_all_rows(
        *_fit(spark, data_dir, output_dir, LEARNERS["boosted_min_leaf"])
    )


def fit_boosted_served(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = LEARNERS["boosted_served"],
) -> DataFrame:
    """Fit and save the 500-tree serving model, write its learning curve, and predict with the reloaded model."""
    folder = require_empty_folder(spark, output_dir)
    experiment, model = _fit(spark, data_dir, folder, learner)
    write_table(experiment.learning_curve(model), f"{folder}/learning_curve")
    return _predict_all_rows(experiment, experiment.save(model, f"{folder}/model"))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare least squares test metrics for the primary and alternative feature sets, using the same rows."""
    complete_df = drop_incomplete(read_raw_feature_rows(spark, data_dir))

    def evaluate(name: str) -> DataFrame:
        experiment = Experiment(complete_df, FEATURE_SETS[name])
        predictions = _test_predictions(
            experiment, experiment.fit(LEARNERS["least_squares"])
        )
        return _format_metrics(
            experiment,
            regression_metrics(predictions),
            F.lit(name).alias("feature_set"),
        )

    return stack(
        run_concurrently(spark, *(partial(evaluate, name) for name in FEATURE_SETS))
    )


def _format_metrics(
    experiment: Experiment, metrics: DataFrame, *labels: Column | str
) -> DataFrame:
    n_train = F.lit(experiment.training.extent.n).cast("bigint").alias("n_train")
    return metrics.select(
        *labels, n_train, F.col("n_rows").alias("n_test"), "rmse", "r2"
    )


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation error of each ridge penalty, with the best one flagged."""
    complete_df = drop_incomplete(read_raw_feature_rows(spark, data_dir))
    encoder = CategoryEncoder.learn(complete_df, "continent")
    cv_errors = cross_validate_ridge(
        encoder.transform(complete_df),
        [*FEATURES, *encoder.columns()],
        TARGET,
        "row_id",
    )
    return cv_errors.withColumn("alpha", F.col("alpha").cast("int"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each complete row of the stored panel, using only data available at the end of its year."""
    return recipes.point_in_time_features(
        read_panel_with_continent(spark, data_dir), "row_id"
    )


def backtest_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest of ridge regression and return metrics for each year after the first.

    Each year's model is trained on earlier years only. A random split overestimates performance because
    future data leaks into the features and training rows. Each test row is written to ``predictions`` with
    its country, year and residual.
    """
    folder = require_empty_folder(spark, output_dir)
    with scratch_scope():
        features_df = materialize(point_in_time_features(spark, data_dir))
        scored_df = add_residuals(
            walk_forward_ridge(features_df, FEATURES, "continent", TARGET, YEAR)
        )
        columns = ("row_id", "country", YEAR, "n_train", TARGET, PREDICTION, "residual")
        predictions = write_and_read_back(
            scored_df.select(*columns), f"{folder}/predictions"
        )
    metrics = regression_metrics(predictions, [YEAR, "n_train"])
    return metrics.select(
        YEAR, "n_train", F.col("n_rows").alias("n_test"), "rmse", "r2"
    )


def compare_models(
    features: DataFrame,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Fit the learners on the same split, rank them by test RMSE, and save the best model with its diagnostics.

    Writes ``test_predictions`` and ``leaderboard`` for all models, ``model``, ``residuals`` and ``curve`` for
    the best, and ``importances`` for the best tree model. Returns the leaderboard.
    """
    folder = require_empty_folder(features.sparkSession, output_dir)
    experiment = Experiment(
        features, [name for name in features.columns if name != "row_id"]
    )
    models = experiment.fit_all(learners)
    # Identical learners share a fitted model. Score and evaluate it once for all its aliases so they tie exactly.
    aliases = {
        model: [name for name in models if models[name] is model]
        for model in models.values()
    }
    prediction_dfs = [
        _test_predictions(experiment, model).withColumn(
            "model_name", F.explode(F.lit(names))
        )
        for model, names in aliases.items()
    ]
    predictions = write_and_read_back(
        stack(prediction_dfs), f"{folder}/test_predictions", ["model_name"]
    )
    alias_pairs = [(name, aliases[model][0]) for name, model in models.items()]
    aliases_df = create_local_df(
        experiment.spark, alias_pairs, "model_name string, measured_as string"
    )
    model_metrics = regression_metrics(predictions, ["model_name"]).withColumnRenamed(
        "model_name", "measured_as"
    )
    metrics = aliases_df.join(model_metrics, "measured_as", "left").fillna(
        {"n_rows": 0}
    )
    ranked_df = ordered_head(metrics, ["rmse", "model_name"], len(models), "place")
    leaderboard = write_and_read_back(
        _format_metrics(experiment, ranked_df, "model_name", "place"),
        f"{folder}/leaderboard",
    )

    ranking = [row.model_name for row in leaderboard.orderBy("place").collect()]
    best_predictions = predictions.where(F.col("model_name") == ranking[0])
    experiment.save(models[ranking[0]], f"{folder}/model")
    write_table(add_residuals(best_predictions), f"{folder}/residuals")
    write_table(rank_by_actual(best_predictions, "row_id"), f"{folder}/curve")
    if best_tree_name := next(
        (name for name in ranking if isinstance(learners[name], TreeLearner)), None
    ):
        importances = experiment.importances(
            learners[best_tree_name], models[best_tree_name]
        )
        write_table(
            importances.withColumn("model_name", F.lit(best_tree_name)),
            f"{folder}/importances",
        )
    return leaderboard


def compare_models_on_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Run ``compare_models`` on a CSV training set. The rows have no key, so the split uses a hash of their values."""
    features = read_feature_set(spark, path)
    output_dir = require_empty_folder(spark, output_dir)
    with scratch_scope():
        # Materialize once: fitting and scoring scan the rows many times, and CSV parsing costs more than any scan.
        parsed_df = materialize(
            features.withColumn("row_id", F.xxhash64(*features.columns))
        )
        return compare_models(parsed_df, output_dir, learners)


def baseline_models_from_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature sets from the yearly reports and rank the five linear models on the alternative set's CSV."""
    folder = require_empty_folder(spark, output_dir)
    build_training_feature_sets(spark, data_dir, folder)
    linear_learners = {
        name: learner
        for name, learner in LEARNERS.items()
        if not isinstance(learner, TreeLearner)
    }
    return compare_models_on_csv(
        spark, f"{folder}/alternative", f"{folder}/trained", linear_learners
    )


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Run the training job: ``compare_models`` on the stored feature set, with all ten regressors by default."""
    return compare_models(read_raw_feature_rows(spark, data_dir), output_dir, learners)
