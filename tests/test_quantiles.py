import numpy as np
import pyarrow as pa
import pytest

from panelspark.operators import joins, quantiles
from panelspark.operators.cleaning import impute_and_replace_outliers, find_outliers
from tests.support import assert_rows_equal, collect_rows

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.613, "highest": 1.0}


def make_edge_case_groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "spread": rng.normal(size=1500) * 10.0 ** rng.integers(-300, 300, 1500),
        "one_bin": 1e9 + rng.normal(size=1501) * 1e-5,
        "neighbours": 1 + np.spacing(1.0) * rng.integers(0, 4, 502),
        "ties": np.concatenate([np.zeros(500), -np.zeros(100), np.full(600, 0.1)]),
        "tiny": 5e-324 * rng.integers(-300, 300, 403),
        "single": np.array([-7.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


@pytest.mark.parametrize(
    ("sortable", "summary_rows"), [(250_000, 20_000), (3, 20_000), (20, 4)]
)
def test_exact_quantiles_match_numpy(spark, monkeypatch, sortable, summary_rows):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", sortable)
    monkeypatch.setattr(quantiles, "BINS_PER_BRACKET", 16)
    monkeypatch.setattr(joins, "SUMMARY_ROWS", summary_rows)
    groups = make_edge_case_groups()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [("empty", None)]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["g", "x"]))

    actual = {
        row[0]: row[2:]
        for row in collect_rows(
            quantiles.exact_quantiles(df, ["x"], ["g"], PROBABILITIES)
        )
    }

    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(PROBABILITIES.values())), rel=1e-15, abs=5e-324
        )


def test_median_filled_quantiles_match_imputing_first(spark):
    rng = np.random.default_rng(2)
    groups = {
        f"{n}+{n_nulls}": (rng.normal(size=n), n_nulls)
        for n in range(1, 10)
        for n_nulls in (0, 1, 2, 3, 5, 30)
    }
    rows = [
        (name, value)
        for name, (values, n_nulls) in groups.items()
        for value in values.tolist() + [None] * n_nulls
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["g", "x"]))

    expected = [
        (
            name,
            "x",
            *np.quantile(
                [*values, *[np.median(values)] * n_nulls], list(PROBABILITIES.values())
            ).tolist(),
        )
        for name, (values, n_nulls) in groups.items()
    ]
    assert_rows_equal(
        quantiles.exact_quantiles(df, ["x"], ["g"], PROBABILITIES, median_filled=["x"]),
        expected,
        1e-14,
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    values = [-1.000001, -1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.000001, None]
    df = joins.create_local_df(spark, list(enumerate(values)), "id int, x double")

    outliers = find_outliers(
        df, quantiles.exact_quantiles(df, ["x"]), ["x"], keep=["id"]
    )

    assert_rows_equal(outliers.select("id", "side"), [(0, "low"), (8, "high")])
    assert_rows_equal(
        impute_and_replace_outliers(df, ["x"]),
        list(enumerate([3.0, *values[1:8], 3.0, None])),
    )
