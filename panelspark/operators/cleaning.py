"""Median imputation and outlier handling using Tukey's IQR fences.

The operators take precomputed quantiles as a DataFrame from ``operators.quantiles``, so the same code works
with exact quartiles, approximate quartiles, or those of another table such as a training set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import sample_std
from panelspark.functions.text import to_sql_literal
from panelspark.operators.columns import column_name
from panelspark.operators.joins import join_group_stats
from panelspark.operators.quantiles import exact_quantiles

IQR_MULTIPLIER = 1.5

# Margin beyond each fence, so that floating-point error never flags a value on the fence as an outlier.
FENCE_TOLERANCE = 1e-9


def outlier_side(
    value: str, q1: str, q3: str, multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Return ``'low'`` or ``'high'`` outside the fences, else null. ``value``, ``q1`` and ``q3`` are column names."""
    fence_offset = f"{multiplier!r}D * (`{q3}` - `{q1}`)"
    return F.expr(
        f"CASE WHEN `{value}` < `{q1}` - {fence_offset} - {FENCE_TOLERANCE} THEN 'low' "
        f"WHEN `{value}` > `{q3}` + {fence_offset} + {FENCE_TOLERANCE} THEN 'high' END"
    )


def find_outliers(
    df: DataFrame,
    quartiles: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per outlier value, with ``column_name``, ``side``, ``outlier_value``, ``q1`` and ``q3``."""
    joined_df = _join_quantiles(
        df, quartiles, by, [(c, name) for c in columns for name in ("q1", "q3")]
    )
    sides = {c: outlier_side(c, f"_q1_{c}", f"_q3_{c}", multiplier) for c in columns}
    stack_exprs = [
        expr
        for c in columns
        for expr in (
            F.lit(c),
            sides[c],
            F.col(c).cast("double"),
            F.col(f"_q1_{c}"),
            F.col(f"_q3_{c}"),
        )
    ]
    output_columns = ("column_name", "side", "outlier_value", "q1", "q3")
    return (
        joined_df.where(F.coalesce(*sides.values()).isNotNull())
        .select(
            *keep,
            *by,
            F.stack(F.lit(len(columns)), *stack_exprs).alias(*output_columns),
        )
        .where(F.col("side").isNotNull())
    )


def replace_with_medians(
    df: DataFrame,
    quantiles: DataFrame,
    by: Sequence[str] = (),
    impute: Sequence[str] = (),
    replace: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Replace nulls in the ``impute`` columns and outliers in the ``replace`` columns with the median."""
    columns = list(dict.fromkeys([*impute, *replace]))
    required = [(c, "median") for c in columns] + [
        (c, name) for c in replace for name in ("q1", "q3")
    ]

    def clean(column: str) -> Column:
        value = F.col(column)
        median = F.col(f"_median_{column}")
        if column in replace:
            side = outlier_side(column, f"_q1_{column}", f"_q3_{column}", multiplier)
            value = F.when(side.isNotNull(), median).otherwise(value)
        return F.coalesce(value, median) if column in impute else value

    return (
        _join_quantiles(df, quantiles, by, required)
        .withColumns({c: clean(c) for c in columns})
        .select(df.columns)
    )


def _join_quantiles(
    df: DataFrame,
    quantiles: DataFrame,
    by: Sequence[str],
    required: Sequence[tuple[str, str]],
) -> DataFrame:
    """Join each group's required quantiles onto its rows, as columns named ``_<quantile>_<column>``."""
    pivot_exprs = [
        F.expr(
            f"max({name}) FILTER (WHERE column_name = {to_sql_literal(column)}) AS `_{name}_{column}`"
        )
        for column, name in required
    ]
    return join_group_stats(df, quantiles.groupBy(*by).agg(*pivot_exprs), by)


def impute_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the exact median of the row's group, or of the whole table."""
    return replace_with_medians(
        df, exact_quantiles(df, columns, by, {"median": 0.5}), by, impute=columns
    )


def impute_and_replace_outliers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    impute: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Fill nulls in the ``impute`` columns, then replace outliers in ``columns``, using each group's exact median."""
    quartiles = exact_quantiles(
        df, list(dict.fromkeys([*columns, *impute])), by, median_filled=impute
    )
    return replace_with_medians(df, quartiles, by, impute, columns, multiplier)


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Fill nulls in numeric columns with a constant."""
    return df.withColumns(
        {column: F.coalesce(column, F.lit(value)) for column in columns}
    )


def copy_raw_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy columns to ``raw_<column>`` before cleaning, as the baseline for ``cleaning_report``."""
    return df.withColumns({f"raw_{column}": F.col(column) for column in columns})


def cleaning_report(
    cleaned_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Report imputed and replaced counts, and the mean and standard deviation before and after, by group and column."""
    value_pairs = F.array(
        *(
            F.struct(F.col(f"raw_{c}").alias("before"), F.col(c).alias("after"))
            for c in columns
        )
    )
    before = F.col("cell.before")
    after = F.col("cell.after")
    metrics = {
        "n_imputed": F.count_if(before.isNull() & after.isNotNull()),
        "n_replaced": F.count_if(before != after),
        "n_null_after": F.count_if(after.isNull()),
        "mean_before": F.avg(before),
        "std_before": sample_std(before),
        "mean_after": F.avg(after),
        "std_after": sample_std(after),
    }
    return (
        cleaned_df.select(*by, F.posexplode(value_pairs).alias("column_no", "cell"))
        .groupBy(*by, "column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*by, column_name(columns), *metrics)
    )
