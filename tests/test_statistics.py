"""Tests for statistics that cannot be expressed in SQL, using NumPy and pandas as the reference."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.functions.normal import add_normal_quantile
from panelspark.operators import moments
from panelspark.operators.correlation import correlation_matrix, variance_inflation
from panelspark.operators.joins import create_local_df
from panelspark.operators.profiling import distribution_shape
from panelspark.operators.quantiles import QUARTILES, approximate_quantiles
from panelspark.plans import cleaning, profiling
from panelspark.schema import MEASURES, NUMERIC_COLUMNS, TARGET, YEAR
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def panel(awkward_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{awkward_dir}/country_years.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def assert_rank_within_error(estimate: float, values, probability: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_normal_quantile(spark):
    probabilities = [
        1e-300,
        1e-20,
        1e-11,
        0.001,
        0.075,
        0.3,
        0.5,
        0.925,
        0.99,
        1 - 1e-15,
    ]

    result = add_normal_quantile(
        create_local_df(spark, [(p,) for p in probabilities], "p double"), F.col("p")
    )

    assert_rows_equal(
        result, [(p, NormalDist().inv_cdf(p)) for p in probabilities], 1e-14
    )


def test_normal_qq_by_year(spark, awkward_dir, panel):
    expected = []
    for year, group in (
        panel.dropna(subset=TARGET).sort_values([TARGET, "row_id"]).groupby(YEAR)
    ):
        n = len(group)
        positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [NormalDist().inv_cdf(p) for p in positions]
        fitted = (
            np.polyval(np.polyfit(quantiles, group[TARGET], 1), quantiles).tolist()
            if n > 1
            else [None]
        )
        expected += zip(
            group["row_id"],
            [year] * n,
            range(1, n + 1),
            group[TARGET],
            quantiles,
            fitted,
        )

    assert_rows_equal(profiling.normal_qq_by_year(spark, awkward_dir), expected)


def test_variance_inflation_by_year_matches_separate_regressions(
    spark, awkward_dir, panel
):
    predictors = [name for name in NUMERIC_COLUMNS if name != TARGET]
    expected = []
    for year, group in panel.dropna(subset=list(NUMERIC_COLUMNS)).groupby(YEAR):
        x = group[predictors].to_numpy()
        for i, name in enumerate(predictors):
            vif_and_tolerance = (None, None)
            if np.linalg.matrix_rank(x) == len(predictors):
                vif = float(
                    x[:, i]
                    @ x[:, i]
                    / np.linalg.lstsq(np.delete(x, i, 1), x[:, i])[1][0]
                )
                vif_and_tolerance = (round(vif, 3), round(1 / vif, 3))
            expected.append((year, name, len(group), *vif_and_tolerance))

    assert_rows_equal(
        profiling.variance_inflation_by_year(spark, awkward_dir), expected
    )


def test_variance_inflation_is_scale_invariant_and_detects_collinearity(spark):
    df = spark.range(200).selectExpr(
        "sin(id) + 2 AS a",
        "cos(id) + 1 AS b",
        "a * 1e12 AS huge",
        "a / 3 - b / 7 AS mix",
    )

    def compute_vifs(*columns):
        return [row[2] for row in collect_rows(variance_inflation(df, columns))]

    assert compute_vifs("a", "b") == compute_vifs("huge", "b")
    assert compute_vifs("a", "b", "mix") == [None] * 3


@pytest.mark.parametrize("pairs_per_task", [moments.PAIRS_PER_TASK, 1])
def test_correlations_are_numerically_stable_with_large_offsets_and_many_batches(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(moments, "PAIRS_PER_TASK", pairs_per_task)
    rng, n = np.random.default_rng(4), 45_000
    trend = np.round(np.linspace(0, 3, n) + rng.normal(size=n), 2)
    data = pd.DataFrame(
        {
            "g": np.arange(n) % 2,
            "a": trend,
            "b": trend + rng.normal(size=n),
            "flat_where_b": 0.1,
        }
    )
    data.loc[(rng.random(n) < 0.2) | (data.index < 12_000), ["b", "flat_where_b"]] = [
        np.nan,
        5.0,
    ]
    df = spark.createDataFrame(
        pa.Table.from_pandas(data.assign(a=data["a"] + 1e7))
    ).coalesce(2)

    result = correlation_matrix(df, ["a", "b", "flat_where_b"], ["g"]).drop("n_pairs")

    matrices = data.groupby("g").corr()
    expected = [
        (
            g,
            a,
            b,
            None if {a, b} == {"b", "flat_where_b"} else float(matrices.loc[(g, a), b]),
        )
        for g, a in matrices.index
        for b in matrices.columns
    ]
    assert_rows_equal(result, expected)


def test_distribution_shape(spark):
    groups = {
        "right": [1.0, 2.0, 4.0, 10.0],
        "even": [0.1, 0.2, 0.3],
        "flat": [0.1] * 7,
        "peaked": [0.0] * 20 + [-9.0],
    }
    rows = [(g, x) for g, values in groups.items() for x in values]
    df = create_local_df(spark, rows, "g string, x double").repartition(3)

    low = "Low kurtosis (uniform distribution)"
    high = "High kurtosis (extreme values)"
    expected = [
        ("right", 4, 0.8483, -0.9292, "Slight right skew", low),
        ("even", 3, 0.0, -1.5, "Approximately symmetric", low),
        ("flat", 7, None, None, None, None),
        ("peaked", 21, -4.2485, 16.05, "Slight left skew", high),
    ]
    assert_rows_equal(distribution_shape(df, "x", ["g"]), expected)


def test_approx_quantiles_stay_within_rank_error_across_many_partitions(spark):
    df = spark.range(400_000, numPartitions=100).selectExpr(
        "pow(pmod(id * 7919, 400000), 3) AS x"
    )

    estimates = approximate_quantiles(df, ["x"]).first()

    for name, probability in QUARTILES.items():
        assert_rank_within_error(
            estimates[name], np.arange(400_000.0) ** 3, probability
        )


def test_approx_quartiles_by_year(spark, awkward_dir, panel):
    rows = profiling.approx_quartiles_by_year(spark, awkward_dir).collect()

    assert len(rows) == panel[YEAR].nunique() * len(NUMERIC_COLUMNS)
    for row in rows:
        values = panel.loc[panel[YEAR] == row[YEAR], row.column_name].dropna()
        assert row.n_values == len(values)
        for name, probability in QUARTILES.items():
            if values.empty:
                assert row[name] is None
            else:
                assert_rank_within_error(row[name], values, probability)


def test_approx_normal_qq(spark, awkward_dir, panel):
    scores = dict(list(panel.dropna(subset=TARGET).groupby(YEAR)[TARGET]))

    rows = collect_rows(profiling.approx_normal_qq(spark, awkward_dir))

    assert sorted(row[:2] for row in rows) == [
        (year, percent) for year in scores for percent in range(1, 100)
    ]
    for year, percent, normal_quantile, estimate in rows:
        assert normal_quantile == pytest.approx(
            NormalDist().inv_cdf(percent / 100), rel=1e-14, abs=0
        )
        assert_rank_within_error(estimate, scores[year], percent / 100)


def test_approx_clean_panel_applies_reported_estimates(
    spark, awkward_dir, panel, tmp_path
):
    report = cleaning.approx_clean_panel(spark, awkward_dir, str(tmp_path)).collect()

    stored = pd.read_parquet(tmp_path / "clean_panel").set_index("row_id")
    assert len(stored) == len(panel)
    assert len(report) == panel[YEAR].nunique() * len(MEASURES)
    for row in report:
        raw = panel[panel[YEAR] == row[YEAR]].set_index("row_id")[row.column_name]
        if not row.n_values:
            assert tuple(row)[3:] == (None, None, None, 0, 0, None)
            continue
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        is_outlier = (raw < row.q1 - iqr_margin) | (raw > row.q3 + iqr_margin)
        is_imputed = raw.isna() & (row.column_name == "trust")
        cleaned = raw.mask(is_outlier | is_imputed, row["median"])
        assert_rank_within_error(row["median"], raw.dropna(), 0.5)
        assert (row.n_imputed, row.n_replaced) == (is_imputed.sum(), is_outlier.sum())
        assert row.mean_after == pytest.approx(cleaned.mean())
        pd.testing.assert_series_equal(stored.loc[raw.index, row.column_name], cleaned)
