"""Tests for rerunning a job with the same output directory."""

import shutil
from pathlib import Path

import pytest

from panelspark.plans import features, profiling
from panelspark.plans.features_sql import REFRESH_FEATURES_FOR_NEW_YEAR
from panelspark.sources.tables import read_table
from panelspark.workspace import scratch_scope, materialize, write_and_read_back
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "job",
    [
        features.export_feature_sets,
        features.refresh_features_for_new_year,
    ],
)
def test_rerun_is_idempotent(spark, small_dir, tmp_path, job):
    first_run = collect_rows(
        job(spark, small_dir, str(tmp_path)).drop("previous_prediction")
    )

    assert first_run
    assert_rows_equal(
        job(spark, small_dir, str(tmp_path)).drop("previous_prediction"), first_run
    )


def deliver(data_dir, target_dir, scores: dict[str, list[float]]) -> str:
    """Create a data directory of synthetic reports, with one row per score and the same country in every row."""
    header = "Overall rank,Country or region,Score,GDP per capita,Social support,Healthy life expectancy"
    header += ",Freedom to make life choices,Generosity,Perceptions of corruption\n"
    (target_dir / "reports").mkdir(parents=True)
    for name, values in scores.items():
        (target_dir / "reports" / name).write_text(
            header + "".join(f"1,Aland,{score},{score},1,1,1,1,1\n" for score in values)
        )
    for name in ("countries", "continents", "country_years", "served_trees"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


def test_incremental_refresh_matches_full_refresh(spark, small_dir, tmp_path):
    for year in (2011, 2013):
        snapshot_df = read_table(spark, small_dir, "country_years").where(
            f"report_year <= {year}"
        )
        snapshot_df.write.parquet(f"{tmp_path}/{year}/country_years.parquet")
        features.refresh_features_for_new_year(
            spark, f"{tmp_path}/{year}", f"{tmp_path}/out"
        )

    merged = features.refresh_features_for_new_year(spark, small_dir, f"{tmp_path}/out")

    assert_matches_sql(merged, REFRESH_FEATURES_FOR_NEW_YEAR, small_dir)


def test_one_off_job_does_not_overwrite_existing_output(spark, small_dir, tmp_path):
    (tmp_path / "summary").write_text("notes")

    with pytest.raises(FileExistsError):
        profiling.explore_yearly_reports(spark, small_dir, str(tmp_path))

    assert [path.read_text() for path in tmp_path.iterdir()] == ["notes"]


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        files = inner_df.inputFiles()
        result = write_and_read_back(inner_df, f"{tmp_path}/result")

    assert outer_df.count() == result.count() == 3
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
