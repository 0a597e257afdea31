"""Per-entity history features: lags, differences, expanding means and full-history statistics."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators import joins
from panelspark.workspace import checkpoint

LAG_SUFFIX = "_t1"
CHANGE_SUFFIX = "_diff"


class TimelineSpec(NamedTuple):
    """The columns that partition and order a panel; ``tiebreak`` must be numeric and unique per row."""

    entity: str
    period: str
    tiebreak: str


class Statistic(NamedTuple):
    """An aggregate function from ``functions.numeric``, such as ``mean``, and its input column."""

    function: Callable[..., Column]
    value: Column | str


def build_aggregates(statistics: Mapping[str, Statistic]) -> list[Column]:
    """Convert named statistics to aliased expressions for ``agg``."""
    return [
        agg_func(value).alias(name) for name, (agg_func, value) in statistics.items()
    ]


def add_history_features(
    df: DataFrame,
    timeline: TimelineSpec,
    lags: Sequence[str] = (),
    statistics: Mapping[str, Statistic] | None = None,
    means_so_far: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``<column>_t1`` lag for each column in ``lags``, plus per-entity statistics and expanding means.

    A lag is the value from the entity's previous row, even across a gap or within the same period.
    ``statistics`` include the current row and later periods. ``means_so_far`` maps output names to columns
    whose expanding mean runs through the end of the current period. All features share one shuffle of the table.

    Hot entities, which are too large for one task, are split into consecutive slices. Their statistics and the
    last row of each slice are pre-aggregated and joined back onto the rows that need them.
    """
    entity, period, tiebreak = timeline
    statistics, means_so_far = statistics or {}, means_so_far or {}
    hot_entities = joins.hot_keys(df, [entity])
    if hot_entities.is_empty():
        return df.withColumns(
            _build_window_columns([entity], timeline, lags, statistics, means_so_far)
        )

    sliced_df = _slice_hot_entities(df, timeline, hot_entities)
    slice_key = [entity, "_slice_period", "_slice"]
    is_hot = F.isnotnull("_slice")
    is_first_in_slice = (
        F.row_number().over(Window.partitionBy(*slice_key).orderBy(period, tiebreak))
        == 1
    )
    window_columns = _build_window_columns(
        slice_key, timeline, lags, statistics, means_so_far
    )
    windowed_df = sliced_df.withColumns(
        {**window_columns, "_opens_slice": is_first_in_slice}
    )
    cross_slice_df = _aggregate_across_slices(
        sliced_df.where(is_hot), timeline, lags, statistics, means_so_far
    )
    joined_df = joins.join_group_stats(windowed_df, cross_slice_df, slice_key)
    overrides = {
        c
        + LAG_SUFFIX: _choose_column(
            F.col("_opens_slice"), f"_carried_{c}", c + LAG_SUFFIX
        )
        for c in lags
    }
    overrides |= {
        name: _choose_column(is_hot, f"_overall_{name}", name)
        for name in (*statistics, *means_so_far)
    }
    return joined_df.withColumns(overrides).select(*df.columns, *window_columns)


def _aggregate_across_slices(
    hot_df: DataFrame,
    timeline: TimelineSpec,
    lags: Sequence[str],
    statistics: Mapping[str, Statistic],
    means_so_far: Mapping[str, str],
) -> DataFrame:
    """Compute each slice's ``_carried`` lags (from the previous slice) and ``_overall`` statistics in one pass."""
    slice_key = [timeline.entity, "_slice_period", "_slice"]
    grouping_sets = [slice_key, slice_key[:1]] if statistics else [slice_key]
    agg_df = hot_df.groupingSets(grouping_sets, *slice_key).agg(
        F.count("*"),
        *(
            F.max_by(column, timeline.tiebreak).alias(f"_last_{column}")
            for column in lags
        ),
        *build_aggregates(statistics),
        *(F.sum(column).alias(f"_sum_{name}") for name, column in means_so_far.items()),
        *(
            F.count(column).alias(f"_count_{name}")
            for name, column in means_so_far.items()
        ),
    )
    # The entity-level rollup row has a null slice and sorts last.
    ordered_window = Window.partitionBy(timeline.entity).orderBy(
        F.isnull("_slice"), "_slice_period", "_slice"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expanding_window = Window.partitionBy(timeline.entity).orderBy(
        F.isnull("_slice"), "_slice_period"
    )
    totals = {
        name: [
            F.sum(f"_{agg}_{name}").over(expanding_window) for agg in ("sum", "count")
        ]
        for name in means_so_far
    }
    return agg_df.select(
        *slice_key,
        *(
            F.lag(f"_last_{column}").over(ordered_window).alias(f"_carried_{column}")
            for column in lags
        ),
        *(
            F.last(name).over(full_window).alias(f"_overall_{name}")
            for name in statistics
        ),
        *(
            F.try_divide(*totals[name]).alias(f"_overall_{name}")
            for name in means_so_far
        ),
    ).where("_slice IS NOT NULL")


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return F.when(condition, F.col(if_true)).otherwise(F.col(if_false))


def _build_window_columns(
    keys: Sequence[str],
    timeline: TimelineSpec,
    lags: Sequence[str],
    statistics: Mapping[str, Statistic],
    means_so_far: Mapping[str, str],
) -> dict[str, Column]:
    ordered_window = Window.partitionBy(*keys).orderBy(
        timeline.period, timeline.tiebreak
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expanding_window = Window.partitionBy(*keys).orderBy(timeline.period)
    return {
        **{column + LAG_SUFFIX: F.lag(column).over(ordered_window) for column in lags},
        **{
            name: agg_func(value, full_window)
            for name, (agg_func, value) in statistics.items()
        },
        **{
            name: F.avg(column).over(expanding_window)
            for name, column in means_so_far.items()
        },
    }


def _slice_hot_entities(
    df: DataFrame, timeline: TimelineSpec, hot_entities: joins.Summary
) -> DataFrame:
    """Assign hot entities' rows a ``_slice_period`` and a ``_slice`` by tiebreak range; other rows get nulls.

    A sample of the hot rows is used to split the tiebreak into equal-frequency ranges. Adjacent ranges are
    then merged per entity to reach its target number of slices.
    """
    entity, period, tiebreak = timeline
    n_slices, n_rows = hot_entities.table.agg(F.sum("_pieces"), F.sum("_rows")).first()
    sample_df = df.select(entity, tiebreak).sample(
        min(1.0, joins.SAMPLES_PER_SALT_BUCKET * n_slices / n_rows), seed=0
    )
    hot_sample_df = checkpoint(hot_entities.attach_to(sample_df, [entity], "inner"))
    bounds = hot_sample_df.approxQuantile(
        tiebreak, [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds)), math.inf],
        inputCol=tiebreak,
        outputCol="_range",
    )
    width = F.expr("ceil((max(_range) - min(_range) + 1) / max(_pieces)) AS _width")
    widths = joins.Summary(
        bucketizer.transform(hot_sample_df).groupBy(entity).agg(width),
        joins.max_salt_buckets(df.sparkSession),
    )
    return bucketizer.transform(widths.attach_to(df, [entity])).withColumns(
        {
            "_slice_period": F.when(F.isnotnull("_width"), F.col(period)),
            "_slice": F.expr("int(_range) DIV _width"),
        }
    )


def add_diff_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_diff``, the value minus its lag. Requires the lag columns from ``add_history_features``."""
    return df.withColumns(
        {c + CHANGE_SUFFIX: F.col(c) - F.col(c + LAG_SUFFIX) for c in columns}
    )
