"""Descriptive statistics per group: shape, summaries, histograms and normality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.normal import add_normal_quantile
from panelspark.functions.numeric import sample_std, is_non_constant
from panelspark.operators.columns import unpivot_with_column_index, aggregate_per_column
from panelspark.operators.joins import Summary, join_group_stats
from panelspark.operators.ordering import add_row_numbers
from panelspark.operators.quantiles import estimate_quantiles, exact_quantiles

# Keeps a value in its bin when floating-point rounding puts it just below the bin's lower edge.
EDGE_TOLERANCE = 1e-9

SYMMETRY_TOLERANCE = 1e-12


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return the ``data_type``, row count (``n_rows``) and non-null count (``n_filled``) per group and column."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        df,
        columns,
        by,
        lambda c: {
            "data_type": F.lit(dtypes[c]),
            "n_rows": F.count("*"),
            "n_filled": F.count(c),
        },
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the null count (``n_null``) for each group and column that contains nulls."""
    n_null = (F.col("n_rows") - F.col("n_filled")).alias("n_null")
    return (
        profile(df, columns, by).select(*by, "column_name", n_null).where("n_null > 0")
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quartiles_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles per group and column.

    Quartiles are exact unless precomputed ones are passed in ``quartiles_df``.
    """

    def build_summary_aggs(column: str) -> dict[str, Column]:
        value = F.col(column).cast("double")
        return {
            "n_values": F.count(value),
            "mean": F.avg(value),
            "std": sample_std(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    keys = [*by, "column_name"]
    quartiles_df = (
        exact_quantiles(df, columns, by) if quartiles_df is None else quartiles_df
    )
    return join_group_stats(
        aggregate_per_column(df, columns, by, build_summary_aggs),
        quartiles_df.select(*keys, "q1", "median", "q3"),
        keys,
    ).select(
        *keys, "n_values", "mean", "std", "min_value", "q1", "median", "q3", "max_value"
    )


def histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    The last bin includes the maximum. The range of a constant column is widened by 0.5 on each side.
    """

    def build_bounds_aggs(column: str) -> dict[str, Column]:
        margin = F.when(is_non_constant(column), 0.0).otherwise(0.5)
        column_index = F.lit(columns.index(column))
        return {
            "column_no": column_index,
            "low": F.min(column) - margin,
            "high": F.max(column) + margin,
        }

    keys = [*by, "column_no"]
    bounds = Summary(aggregate_per_column(df, columns, by, build_bounds_aggs))
    values_df = bounds.attach_to(
        unpivot_with_column_index(df, columns, by).where("value IS NOT NULL"), keys
    )
    scaled_value = (
        f"coalesce(try_divide({bins} * (value - low), high - low), {bins // 2})"
    )
    bin_no = F.expr(
        f"int(least({bins - 1}, floor({scaled_value} + {EDGE_TOLERANCE}))) AS bin_no"
    )
    bin_counts = F.expr(
        f"array({', '.join(f'sum(if(bin_no = {i}, count, 0))' for i in range(bins))}) AS counts"
    )
    return (
        bounds.attach_to(
            values_df.groupBy(*keys, bin_no).count().groupBy(*keys).agg(bin_counts),
            keys,
        )
        .select("*", F.posexplode("counts").alias("bin_no", "n_values"))
        .selectExpr(
            *by,
            "column_name",
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {bins} AS upper_edge",
            "n_values",
        )
    )


def distribution_shape(
    df: DataFrame, column: str, by: Sequence[str] = (), kurtosis_threshold: float = 3.0
) -> DataFrame:
    """Compute population skewness and excess kurtosis to four decimals, with labels based on the unrounded values."""
    skewness = F.col("skewness")
    kurtosis = F.col("kurtosis")
    moments_df = df.groupBy(*by).agg(
        F.count(column).alias("n_values"),
        F.when(is_non_constant(column), F.skewness(column)).alias("skewness"),
        F.when(is_non_constant(column), F.kurtosis(column)).alias("kurtosis"),
    )
    # The label text is fixed by the report format.
    skew_label = (
        F.when(F.abs(skewness) <= SYMMETRY_TOLERANCE, "Approximately symmetric")
        .when(skewness > 0, "Slight right skew")
        .when(skewness < 0, "Slight left skew")
    )
    kurtosis_label = F.when(
        kurtosis > kurtosis_threshold, "High kurtosis (extreme values)"
    ).when(kurtosis <= kurtosis_threshold, "Low kurtosis (uniform distribution)")
    return moments_df.select(
        *by,
        "n_values",
        F.bround(skewness, 4).alias("skewness"),
        F.bround(kurtosis, 4).alias("kurtosis"),
        skew_label.alias("skew_label"),
        kurtosis_label.alias("kurtosis_label"),
    )


def normal_qq(
    df: DataFrame, column: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the points of each group's normal Q-Q plot, one per non-null value.

    ``sort_no`` is the value's rank within its group, ``normal_quantile`` is the quantile of its plotting position
    (Filliben, 1975), and ``fitted`` is the value of the group's least-squares line at that quantile.
    """
    values_df = df.select(key, *by, column).where(F.col(column).isNotNull())
    numbered_df = add_row_numbers(values_df, [*by, column, key], "_number")
    group_stats_df = numbered_df.groupBy(*by).agg(
        F.min("_number").alias("_first"), F.count("*").alias("_n")
    )
    plotting_position = F.expr(
        "CASE WHEN 2 * sort_no = _n + 1 THEN 0.5D WHEN sort_no = _n THEN pow(0.5, 1 / _n) "
        "WHEN sort_no = 1 THEN 1 - pow(0.5, 1 / _n) ELSE (sort_no - 0.3175D) / (_n + 0.365D) END"
    )
    ranked_df = join_group_stats(numbered_df, group_stats_df, by).withColumn(
        "sort_no", F.expr("_number - _first + 1")
    )
    points_df = add_normal_quantile(ranked_df, plotting_position)
    regression_df = points_df.groupBy(*by).agg(
        F.regr_slope(column, "normal_quantile").alias("_slope"),
        F.regr_intercept(column, "normal_quantile").alias("_intercept"),
    )
    fitted = F.expr("_intercept + _slope * normal_quantile AS fitted")
    return join_group_stats(points_df, regression_df, by).select(
        key, *by, "sort_no", column, "normal_quantile", fitted
    )


def percentile_qq(
    df: DataFrame, column: str, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Compute a 99-point normal Q-Q plot per group in a single pass, with one ``estimate`` per percentile."""
    estimates = estimate_quantiles(
        column, [percent / 100 for percent in range(1, 100)], rank_error
    )
    return (
        df.groupBy(*by)
        .agg(estimates.alias("estimates"))
        .select(*by, F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent_no", F.col("place") + 1)
        .transform(add_normal_quantile, F.col("percent_no") / 100)
        .select(*by, "percent_no", "normal_quantile", "estimate")
    )
