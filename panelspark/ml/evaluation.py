"""Model evaluation: metrics, leaderboards, residuals and the actual-versus-predicted curve."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import sample_std, is_non_constant
from panelspark.operators.ordering import add_row_numbers
from panelspark.schema import PREDICTION, TARGET


def _drop_null_pairs(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    return df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())


def error_aggregates(
    actual: str = TARGET, predicted: str = PREDICTION
) -> dict[str, Column]:
    """Build ``rmse`` and ``r2 = 1 - SSE / SST`` aggregates for non-null pairs. R2 is null if ``actual`` is constant."""
    error = F.col(actual) - F.col(predicted)
    mse = F.avg(error * error)
    return {
        "rmse": F.sqrt(mse),
        "r2": F.when(is_non_constant(actual), 1 - F.try_divide(mse, F.var_pop(actual))),
    }


def _metric_columns(actual: str, predicted: str) -> list[Column]:
    return [
        F.count(actual).alias("n_rows"),
        *(
            value.alias(name)
            for name, value in error_aggregates(actual, predicted).items()
        ),
        F.min(actual).alias("min_actual"),
        F.max(actual).alias("max_actual"),
    ]


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = TARGET,
    predicted: str = PREDICTION,
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``r2`` and the range of actual values per group. Supports streaming DataFrames."""
    return (
        _drop_null_pairs(df, actual, predicted)
        .groupBy(*by)
        .agg(*_metric_columns(actual, predicted))
    )


def metrics_with_total(
    df: DataFrame, group: str, actual: str = TARGET, predicted: str = PREDICTION
) -> DataFrame:
    """Compute ``regression_metrics`` per group and a grand total row, flagged by ``is_total``, in a single scan."""
    # A rollup of empty input has no total row, so add an all-null row that the aggregates ignore.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = (
        _drop_null_pairs(df, actual, predicted)
        .select(group, actual, predicted)
        .unionByName(null_row_df, True)
    )
    metrics_df = padded_df.rollup(group).agg(
        (F.grouping(group) == 1).alias("is_total"), *_metric_columns(actual, predicted)
    )
    return metrics_df.where("is_total OR n_rows > 0")


def add_residuals(
    df: DataFrame, actual: str = TARGET, predicted: str = PREDICTION
) -> DataFrame:
    """Add ``residual``, which is positive where the model underestimates."""
    return df.withColumn("residual", F.col(actual) - F.col(predicted))


def rank_by_actual(
    df: DataFrame, key: str, actual: str = TARGET, predicted: str = PREDICTION
) -> DataFrame:
    """Return the predictions with a 0-based ``curve_index`` ordered by actual value."""
    points_df = _drop_null_pairs(df, actual, predicted).select(key, actual, predicted)
    return add_row_numbers(points_df, [actual, key], "curve_index", start=0).select(
        key, "curve_index", actual, predicted
    )


def summarise_residuals_by_band(
    df: DataFrame, actual: str = TARGET, predicted: str = PREDICTION
) -> DataFrame:
    """Aggregate residuals by ``score_band``, the floor of the actual value."""
    residual = F.col("residual")
    residuals_df = add_residuals(
        _drop_null_pairs(df, actual, predicted), actual, predicted
    )
    return residuals_df.groupBy(F.floor(actual).alias("score_band")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(residual > 0).alias("n_underestimated"),
        F.avg(residual).alias("mean_residual"),
        sample_std(residual).alias("std_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )
