"""Test each output table of the exploration job against pandas, using raw or cleaned values as appropriate."""

from statistics import NormalDist

import numpy as np
import pytest

from panelspark.plans.ingestion_sql import INGEST_YEARLY_FILES
from panelspark.plans.profiling import explore_yearly_reports
from panelspark.schema import NUMERIC_COLUMNS, TARGET, YEAR
from tests.support import assert_rows_equal, run_sql

COLUMNS = list(NUMERIC_COLUMNS)


def is_outlier(values):
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))


@pytest.fixture(scope="module")
def written(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("findings")
    explore_yearly_reports(spark, small_dir, str(output_dir))
    return lambda name, *columns: spark.read.parquet(f"{output_dir}/{name}").select(
        YEAR, *columns
    )


@pytest.fixture(scope="module")
def raw(small_dir):
    panel = (
        run_sql(INGEST_YEARLY_FILES, small_dir)
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )
    return {int(year): pdf[COLUMNS].astype(float) for year, pdf in panel.groupby(YEAR)}


@pytest.fixture(scope="module")
def cleaned(raw):
    imputed = {
        year: pdf.fillna({"trust": pdf["trust"].median()}) for year, pdf in raw.items()
    }
    return {
        year: pdf.mask(is_outlier(pdf), pdf.median(), axis=1)
        for year, pdf in imputed.items()
    }


def test_summary_statistics_and_outliers_use_raw_values(written, raw):
    columns = [(year, name, pdf[name]) for year, pdf in raw.items() for name in COLUMNS]

    expected_stats = [
        (year, name, values.mean(), values.std(), values.median())
        for year, name, values in columns
    ]
    assert_rows_equal(
        written("description", "column_name", "mean", "std", "median"), expected_stats
    )
    expected_outliers = [
        (year, name, line_id)
        for year, name, values in columns
        for line_id in values.index[is_outlier(values)]
    ]
    assert_rows_equal(written("outliers", "column_name", "line_id"), expected_outliers)


def test_histograms_use_raw_values(written, raw):
    expected = []
    for year, pdf in raw.items():
        for name in COLUMNS:
            values = pdf[name].dropna()
            edges = np.histogram_bin_edges(values, 20)
            counts = np.histogram(values, [*(edges[:-1] - 1e-11), np.inf])[0].tolist()
            expected += [
                (year, name, bin_no, edges[bin_no], count)
                for bin_no, count in enumerate(counts)
            ]

    assert_rows_equal(
        written("histograms", "column_name", "bin_no", "lower_edge", "n_values"),
        expected,
    )


def test_correlations_skewness_and_kurtosis_use_cleaned_values(written, cleaned):
    expected_correlations = [
        (year, *pair, r)
        for year, pdf in cleaned.items()
        for pair, r in pdf.corr().stack().items()
    ]
    assert_rows_equal(
        written("correlations", "column_a", "column_b", "pearson_r"),
        expected_correlations,
    )

    z_scores = {
        year: (pdf[TARGET] - pdf[TARGET].mean()) / pdf[TARGET].std(ddof=0)
        for year, pdf in cleaned.items()
    }
    expected_moments = [
        (year, round((z**3).mean(), 4), round((z**4).mean() - 3, 4))
        for year, z in z_scores.items()
    ]
    assert_rows_equal(written("score_shape", "skewness", "kurtosis"), expected_moments)


def test_qq_plots_use_cleaned_values(written, cleaned):
    expected = []
    for year, pdf in cleaned.items():
        scores = pdf[TARGET].dropna().sort_values(kind="stable")
        positions = (np.arange(len(scores)) + 1 - 0.3175) / (len(scores) + 0.365)
        positions[[0, -1]] = 1 - 0.5 ** (1 / len(scores)), 0.5 ** (1 / len(scores))
        expected += [
            (year, *point, NormalDist().inv_cdf(p))
            for point, p in zip(scores.items(), positions)
        ]

    assert_rows_equal(
        written("normal_qq", "line_id", TARGET, "normal_quantile"), expected
    )


def test_variance_inflation_factors_use_cleaned_values(written, cleaned):
    expected = []
    for year, pdf in cleaned.items():
        x = pdf.dropna().drop(columns=TARGET)
        for name in x:
            residual_ss = np.linalg.lstsq(x.drop(columns=name), x[name])[1][0]
            expected.append((year, name, round(x[name] @ x[name] / residual_ss, 3)))

    assert_rows_equal(written("variance_inflation", "column_name", "vif"), expected)
