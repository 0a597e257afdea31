"""Tests for the code paths that handle large or skewed data, triggered by lowering their thresholds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import mean, sample_std
from panelspark.operators import joins
from panelspark.operators.history import Statistic, TimelineSpec, add_history_features
from panelspark.operators.ordering import add_row_numbers, add_running_total
from panelspark.plans import features
from panelspark.workspace import materialize
from tests.support import assert_rows_equal, collect_rows

NUM_ROWS = 6000


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one entity and year.

    IDs are sparse and clustered, and the null entity is also a hot key.
    """
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "if(id < 5900, id * id, 9000000000000000000 + id) AS id",
            "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 9 != 0 THEN string(id % 701) END AS entity",
            "if(id % 2 = 0 AND id % 50 != 0, 2010, 2005 + pmod(hash(id), 10)) AS year",
            "if(id % 7 = 0, NULL, sin(id)) AS x",
        )
    )


def largest_task_share(df) -> float:
    partition_ids = [
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_history_features_for_hot_keys_match_window_functions(skewed, as_if_large):
    statistics = {"average": Statistic(mean, "x"), "spread": Statistic(sample_std, "x")}
    result = add_history_features(
        skewed, TimelineSpec("entity", "year", "id"), ["x", "year"], statistics
    )

    window = Window.partitionBy("entity")
    lags = (F.lag(name).over(window.orderBy("year", "id")) for name in ("x", "year"))
    assert_rows_equal(
        result,
        collect_rows(
            skewed.select(
                "*", *lags, F.avg("x").over(window), F.stddev("x").over(window)
            )
        ),
    )
    assert largest_task_share(result) < 0.3


def test_salt_buckets_are_sized_by_partition_share_or_explicit_row_count(
    spark, as_if_large
):
    df = spark.range(64_000).selectExpr("if(id < 20000, -1, id % 100) AS key")

    by_share = joins.hot_keys(df, ["key"])
    by_size = joins.hot_keys(df, ["key"], piece_rows=joins.SAMPLES_PER_SALT_BUCKET)

    assert_rows_equal(by_share.table, [(-1, 20_000.0, 20)])
    assert_rows_equal(by_size.table.drop("key"), [(20_000.0, 64)] + [(440.0, 5)] * 63)


@pytest.mark.parametrize(
    "entity",
    ["0", "id % 5", "id DIV 400"],
    ids=["single", "interleaved", "consecutive"],
)
def test_history_features_when_all_keys_are_hot(spark, as_if_large, entity):
    df = spark.range(2000).selectExpr(
        "id", f"{entity} AS entity", "nullif(id % 3, 0) AS year"
    )

    result = add_history_features(df, TimelineSpec("entity", "year", "id"), ["id"])

    previous_id = F.lag("id").over(Window.partitionBy("entity").orderBy("year", "id"))
    assert_rows_equal(result, collect_rows(df.select("*", previous_id)))
    assert largest_task_share(result) < 0.3


def test_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    dimension = joins.create_local_df(
        spark, [("hot", 1), (None, 2), ("5", 3)], "entity string, label int"
    )

    result = joins.lookup(skewed, dimension, ["entity"])

    labels = dict(collect_rows(dimension))
    assert_rows_equal(
        result, [(*row, labels.get(row[1])) for row in collect_rows(skewed)]
    )
    assert largest_task_share(result) < 0.3


def test_row_numbering_splits_skewed_value_across_partitions(skewed, as_if_large):
    numbered = add_row_numbers(skewed.select("year", "id"), ["year", "id"], "number")

    assert_rows_equal(
        numbered,
        [
            (*row, i)
            for i, row in enumerate(
                sorted(collect_rows(skewed.select("year", "id"))), 1
            )
        ],
    )
    assert largest_task_share(numbered) < 0.3


def test_running_totals(spark, as_if_large):
    totals = add_running_total(spark.range(100), ["id"], "id", "before")

    assert_rows_equal(totals, [(i, sum(range(i))) for i in range(100)])
