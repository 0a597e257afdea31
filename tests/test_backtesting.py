import numpy as np
import pandas as pd
import pytest

from panelspark.ml.backtesting import walk_forward_ridge
from panelspark.operators import joins
from panelspark.plans.training import backtest_by_year
from panelspark.plans.training_sql import POINT_IN_TIME_FEATURES
from panelspark.schema import FEATURES, PREDICTION, TARGET, YEAR
from tests.support import assert_rows_equal, run_sql


def ridge_predictions(train: pd.DataFrame, test: pd.DataFrame, features) -> np.ndarray:
    """Predict with ridge regression, solved as least squares on centred data plus one penalty row per weight."""
    categories = sorted(set(train.continent))[1:]
    x_train, x_test = (
        np.column_stack([df[list(features)], *(df.continent == c for c in categories)])
        for df in (train, test)
    )
    x_mean = x_train.mean(axis=0)
    n_features = x_train.shape[1]
    y = train[TARGET]
    weights = np.linalg.lstsq(
        np.vstack([x_train - x_mean, np.eye(n_features)]),
        np.append(y - y.mean(), np.zeros(n_features)),
    )[0]
    return y.mean() + (x_test - x_mean) @ weights


@pytest.mark.parametrize("hot_key_rows", [joins.HOT_KEY_ROWS, 10])
def test_each_year_is_predicted_from_prior_years(
    spark, awkward_dir, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    pdf = run_sql(POINT_IN_TIME_FEATURES, awkward_dir).to_pandas()
    metrics, residuals = [], []
    for year, test in list(pdf.groupby(YEAR))[1:]:
        train = pdf[pdf[YEAR] < year]
        errors = test[TARGET] - ridge_predictions(train, test, FEATURES)
        r2 = (
            float(1 - (errors**2).mean() / test[TARGET].var(ddof=0))
            if test[TARGET].nunique() > 1
            else None
        )
        metrics.append(
            (year, len(train), len(test), float((errors**2).mean() ** 0.5), r2)
        )
        residuals += zip(test.row_id, test.country, test[YEAR], errors)

    assert_rows_equal(
        backtest_by_year(spark, awkward_dir, str(tmp_path)), metrics, 1e-6
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    assert_rows_equal(
        predictions_df.select("row_id", "country", YEAR, "residual"), residuals, 1e-6
    )


def test_future_category_is_not_used_as_baseline_in_earlier_folds(spark):
    df = spark.range(90).selectExpr(
        "id",
        f"int(id DIV 30) AS {YEAR}",
        "if(id >= 30 AND id % 3 = 0, 'A', if(id % 2 = 0, 'B', 'C')) AS continent",
        "sin(id) AS x",
        f"x + ascii(continent) + cos(7 * id) AS {TARGET}",
    )
    pdf, expected = df.toPandas(), []
    for year in (1, 2):
        test = pdf[pdf[YEAR] == year]
        expected += zip(
            test.id, ridge_predictions(pdf[pdf[YEAR] < year], test, ["x"]).tolist()
        )

    assert_rows_equal(
        walk_forward_ridge(df, ["x"], "continent", TARGET, YEAR).select(
            "id", PREDICTION
        ),
        expected,
    )
    for no_history_df in (df.where("id < 30"), df.limit(0)):
        assert walk_forward_ridge(
            no_history_df, ["x"], "continent", TARGET, YEAR
        ).isEmpty()
