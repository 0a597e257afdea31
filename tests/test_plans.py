"""Tests for physical plans: column pruning, shuffle counts, and no Python UDFs or other expensive operators."""

import re

import pytest

from panelspark.plans import cleaning, countries, features, profiling

FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Exchange SinglePartition",
    "EvalPython",
    " percentile(",
)


@pytest.mark.parametrize(
    ("job", "shuffles", "columns_read"),
    [
        (cleaning.impute_year_median, 0, 3),
        (cleaning.replace_outliers, 0, 10),
        (countries.lookup_continents, 0, 2),
        (features.product_and_ratio_features, 0, 7),
        (features.attach_group_stats, 1, 6),
        (features.panel_serving_features, 1, 11),
        (profiling.score_shape_by_year, 1, 2),
    ],
)
def test_physical_plan(spark, small_dir, capsys, job, shuffles, columns_read):
    result = job(spark, small_dir)

    result.explain()
    plan = capsys.readouterr().out

    assert [operator for operator in FORBIDDEN_PLAN_PATTERNS if operator in plan] == []
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert (
        len(re.search(r"FileScan parquet \[(.*?)\]", plan)[1].split(","))
        == columns_read
    )
