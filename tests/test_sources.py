from pathlib import Path
from types import SimpleNamespace

import pytest

from panelspark import workspace
from panelspark.operators import columns
from panelspark.operators.joins import create_local_df
from panelspark.plans.ingestion_sql import INGEST_YEARLY_FILES
from panelspark.streaming.arrivals import load_arriving_csvs
from tests.support import assert_matches_sql, collect_rows, write_report_files


def test_arriving_files_are_loaded_exactly_once(spark, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    assert load_arriving_csvs(spark, str(landing_dir), output_dir).panel.isEmpty()

    for years in (("2019", "2015"), ("2016", "2017", "2018"), ()):
        write_report_files(small_dir, landing_dir, years)
        loaded = load_arriving_csvs(spark, str(landing_dir), output_dir)

    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({INGEST_YEARLY_FILES})"
    assert_matches_sql(
        loaded.panel.drop("line_id", "file_name"), expected_sql, small_dir
    )
    assert loaded.panel.select("line_id").distinct().count() == loaded.panel.count()
    assert ("missing_columns",) in collect_rows(loaded.quarantine.select("reason"))


def test_snake_case_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        columns.snake_case_columns(spark.sql("SELECT 1 AS `A b`, 2 AS `a_b.`"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()

    assert files and all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))
