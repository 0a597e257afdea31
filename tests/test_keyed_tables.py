import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelspark.operators.joins import create_local_df
from panelspark.sources.keyed_table import RETAINED_COMMITS, MergeRule, ParquetTable
from tests.support import assert_rows_equal, collect_rows

MERGE_RULE = MergeRule("k", version="version", write_once=("since",), serial="id")
MONDAY = datetime(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)
LARGE_KEY = 1 << 40


def make_batch(spark, *rows):
    return create_local_df(
        spark,
        rows,
        "k bigint, version bigint, x double, label string, since timestamp_ntz",
    )


def count_stored_rows(table_dir) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in table_dir.glob("data/*/*.parquet")
    )


def test_small_scattered_upserts_have_low_write_amplification(spark, tmp_path):
    def open_table():
        return ParquetTable(spark, str(tmp_path), MergeRule("id"))

    open_table().create(
        spark.range(100_000, numPartitions=4).withColumn("run", F.lit(0))
    )
    expected = dict.fromkeys(range(100_000), 0)
    for run in range(1, 11):
        open_table().upsert(
            spark.range(run % 4, 102_000, 1000).withColumn("run", F.lit(run))
        )
        expected |= dict.fromkeys(range(run % 4, 102_000, 1000), run)

    assert sorted(collect_rows(open_table().read())) == sorted(expected.items())
    assert count_stored_rows(tmp_path) < 104_000
    active_dirs = {path.split("/")[-2] for path in open_table().read().inputFiles()}
    expired_dirs = {path.split("/")[-1] for path in open_table().expired_folders()}
    assert (
        len(active_dirs) <= 4
        and len(expired_dirs) >= 4
        and not active_dirs & expired_dirs
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), MergeRule("id"))
    table.upsert(spark.range(3).withColumn("x", F.lit(1)))

    with pytest.raises(Exception, match="broken input"):
        table.upsert(
            spark.range(9).withColumn(
                "x", F.expr("if(id < 8, 2, raise_error('broken input'))")
            )
        )

    assert_rows_equal(
        ParquetTable(spark, str(tmp_path), MergeRule("id")).read(),
        [(0, 1), (1, 1), (2, 1)],
    )


def test_writer_deletes_own_expired_layers_and_reports_those_of_other_writers(
    spark, tmp_path
):
    ParquetTable(spark, str(tmp_path), MERGE_RULE).upsert(
        make_batch(spark, (1, 0, 0.0, "a", MONDAY))
    )
    (other_writer_dir,) = tmp_path.glob("data/*")
    table = ParquetTable(spark, str(tmp_path), MERGE_RULE)

    for version in range(1, RETAINED_COMMITS + 4):
        table.upsert(make_batch(spark, (1, version, 0.0, "a", MONDAY)))

    assert other_writer_dir.exists() and table.expired_folders() == [
        str(other_writer_dir)
    ]
    assert len(list(tmp_path.glob("data/*"))) == RETAINED_COMMITS + 2
    assert_rows_equal(table.read().select("version"), [(RETAINED_COMMITS + 3,)])
