"""Exact and approximate quantiles per group, for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.columns import (
    column_name,
    unpivot_with_column_index,
    aggregate_per_column,
)
from panelspark.operators.joins import Summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BINS_PER_DOUBLING = 64
BINS_PER_BRACKET = 4096
SORTABLE_VALUES = 250_000


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    median_filled: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles, one row per group and ``column_name`` with a non-null value.

    Spark's ``percentile`` holds each group in the memory of a single task. This instead brackets each quantile
    with a histogram, refines large brackets with further histograms, and sorts only the values inside a bracket
    (at most ``SORTABLE_VALUES``). Groups with millions of rows take two passes; those with billions take three.

    For the ``median_filled`` columns, quantiles are computed as if nulls had already been imputed with the
    median, so a cleaning job does not need a second quantile search.
    """
    keys = [*by, "column_no"]
    bracket_keys = [*keys, "probability"]
    values = unpivot_with_column_index(df, columns, by)
    imputed_indices = [i for i, name in enumerate(columns) if name in median_filled]
    brackets = Summary(
        _initial_brackets(values, keys, list(probabilities.values()), imputed_indices)
    )

    def get_values_in_brackets(condition: str) -> DataFrame:
        return (
            brackets.where(condition)
            .attach_to(values, keys, "inner")
            .where("value BETWEEN low AND high")
        )

    needs_refinement = f"low < high AND size > {SORTABLE_VALUES}"
    while not brackets.where(needs_refinement).is_empty():
        linear_bin_expr = f"int((value - low) / (high - low) * {BINS_PER_BRACKET})"
        refined_df = _refine_brackets(
            _histogram(
                get_values_in_brackets(needs_refinement),
                [*bracket_keys, "place"],
                linear_bin_expr,
            ),
            bracket_keys,
        )
        brackets = Summary(
            refined_df.unionByName(brackets.table.where(f"NOT ({needs_refinement})"))
        )

    singleton_bins = get_values_in_brackets("low < high").selectExpr(
        *bracket_keys, "place", "1L AS size", "value AS low", "value AS high"
    )
    quantiles_df = _refine_brackets(singleton_bins, bracket_keys).unionByName(
        brackets.table.where("low = high")
    )
    quantile_aggs = (
        F.expr(f"max(low) FILTER (WHERE probability = {p!r}D) AS {name}")
        for name, p in probabilities.items()
    )
    return (
        Summary(quantiles_df)
        .table.groupBy(*by, column_name(columns))
        .agg(*quantile_aggs)
    )


def _initial_brackets(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    imputed_indices: Sequence[int],
) -> DataFrame:
    """Bracket each quantile with log-scale bins, which do not require knowing the value range."""
    # The smallest nonzero double has magnitude 2 ** -1074, so bins for negative and positive values cannot collide.
    log_bin_expr = f"if(value = 0, 0, int(signum(value) * (log2(abs(value)) + 1075) * {BINS_PER_DOUBLING}))"
    group_window = Window.partitionBy(*keys)
    is_imputed = F.isnull("low") & F.col("column_no").isin(imputed_indices)

    def to_raw_rank(imputed_rank: str) -> str:
        """Map a rank in the imputed column to a rank in the raw column; imputed values all sort at the median."""
        return (
            f"least({imputed_rank}, greatest({imputed_rank} - n_filled, (n - 1) / 2))"
        )

    lower_rank = to_raw_rank("floor(filled_place)")
    upper_rank = to_raw_rank("ceil(filled_place)")
    bins = (
        _histogram(values, keys, log_bin_expr)
        .select(
            "*",
            F.expr("sum(if(low IS NULL, 0, size))").over(group_window).alias("n"),
            F.sum(F.when(is_imputed, F.col("size")).otherwise(0))
            .over(group_window)
            .alias("n_filled"),
        )
        .where("low IS NOT NULL")
    )
    target_ranks_df = (
        _add_cumulative_counts(bins, keys)
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{p!r}D' for p in set(probabilities))})) AS probability",
        )
        .selectExpr("*", "probability * (n + n_filled - 1) AS filled_place")
        .selectExpr(
            "*",
            f"{lower_rank} + (filled_place - floor(filled_place)) * ({upper_rank} - {lower_rank}) AS place",
        )
    )
    return _find_bracket_for_rank(target_ranks_df, [*keys, "probability"])


def _histogram(values: DataFrame, keys: Sequence[str], bin_expr: str) -> DataFrame:
    """Compute each bin's count (``size``), minimum (``low``) and maximum (``high``)."""
    bins = values.groupBy(*keys, F.expr(f"{bin_expr} AS bin"))
    return bins.agg(
        *map(F.expr, ("count(*) AS size", "min(value) AS low", "max(value) AS high"))
    )


def _refine_brackets(bins: DataFrame, bracket_keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the bin that contains its target rank (``place``)."""
    return _find_bracket_for_rank(
        _add_cumulative_counts(bins, bracket_keys), bracket_keys
    )


def _add_cumulative_counts(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of values in preceding bins (``before``) and the next bin's minimum (``after``)."""
    bin_window = Window.partitionBy(*keys).orderBy("low")
    cumulative_count = F.sum("size").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bins.withColumns(
        {
            "before": cumulative_count - F.col("size"),
            "after": F.lead("low").over(bin_window),
        }
    )


def _find_bracket_for_rank(bins: DataFrame, bracket_keys: Sequence[str]) -> DataFrame:
    """Select the bin that contains the fractional rank ``place``.

    If that already determines the quantile, both ``low`` and ``high`` are set to the quantile's value.
    """
    quantile_expr = "if(floor(place) = before + size - 1, high + (place - floor(place)) * coalesce(after - high, 0), NULL)"
    return bins.where("place >= before AND place < before + size").selectExpr(
        *bracket_keys,
        "place - before AS place",
        "size",
        f"coalesce({quantile_expr}, low) AS low",
        f"coalesce({quantile_expr}, high) AS high",
    )


def estimate_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that estimates quantiles with a relative rank error of at most ``rank_error``."""
    # Merging sketches from many tasks can use up their whole error bound, so request half the error.
    return F.percentile_approx(
        F.col(column).cast("double"), list(probabilities), math.ceil(2 / rank_error)
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in a single pass: one row per group and ``column_name``, with an exact ``n_values``."""

    def build_quantile_aggs(column: str) -> dict[str, Column]:
        estimates = estimate_quantiles(column, probabilities.values(), rank_error)
        return {
            "n_values": F.count(column),
            **{name: estimates[i] for i, name in enumerate(probabilities)},
        }

    return aggregate_per_column(df, columns, by, build_quantile_aggs)
