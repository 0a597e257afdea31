"""Row numbering and top-k operators that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import create_local_df
from panelspark.workspace import checkpoint


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, which should end with a unique column.

    Range partitions are sorted in parallel, and each is offset by the row count of the preceding partitions.
    Partitioning uses all sort columns, so even a skewed value that covers a third of the table is split.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=start
    )
    offsets = [
        (partition_id, start_number - min_id)
        for (partition_id, _, min_id), start_number in zip(
            partition_stats, start_numbers
        )
    ]
    return _join_range_offsets(partitioned_df, offsets).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of an integer column in the given order, excluding the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = (
        F.sum(value_col).over(running_window) - F.col(value_col) + F.col("_shift")
    )
    return _join_range_offsets(partitioned_df, list(offsets)).select(
        *df.columns, preceding_sum.alias(output_col)
    )


def _join_range_offsets(
    partitioned_df: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Broadcast-join the ``_shift`` offset of each ``_range``; there is at most one per shuffle partition."""
    return partitioned_df.join(
        F.broadcast(
            create_local_df(
                partitioned_df.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )


def ordered_head(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1."""
    head_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return head_df.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def distinct_values(
    df: DataFrame, column: str, output_col: str = "sort_no"
) -> DataFrame:
    """Return the distinct values of a column, numbered from 1 in ascending order."""
    return add_row_numbers(
        checkpoint(df.select(column).distinct()), [column], output_col
    )
