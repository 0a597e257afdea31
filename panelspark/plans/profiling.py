"""Per-year profiling of the stored panel and exploratory data analysis (EDA) of the yearly report files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import profiling
from panelspark.operators.cleaning import replace_with_medians, find_outliers
from panelspark.operators.columns import (
    drop_incomplete,
    numeric_columns,
    aggregate_per_column,
)
from panelspark.operators.correlation import correlation_matrix, variance_inflation
from panelspark.operators.ordering import ordered_head
from panelspark.operators.quantiles import approximate_quantiles, exact_quantiles
from panelspark.plans.ingestion import load_report_panel
from panelspark.schema import COMMON_COLUMNS, NUMERIC_COLUMNS, TARGET, YEAR
from panelspark.session import run_concurrently
from panelspark.sources.tables import PANEL_COLUMNS, fill_unknown_label, read_panel
from panelspark.workspace import write_and_read_back, require_empty_folder


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the panel, ordered by country and year."""
    panel = fill_unknown_label(read_panel(spark, data_dir))
    return ordered_head(panel, ["country", YEAR, "row_id"], 5, "sort_no").select(
        "sort_no", *PANEL_COLUMNS
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of each column per year."""
    return profiling.profile(read_panel(spark, data_dir), COMMON_COLUMNS, [YEAR])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per year and column, omitting zero counts."""
    return profiling.count_nulls(read_panel(spark, data_dir), COMMON_COLUMNS, [YEAR])


def describe_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column per year."""
    return profiling.describe(read_panel(spark, data_dir), NUMERIC_COLUMNS, [YEAR])


def approx_quartiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per year in a single pass, with a rank error of at most 0.1%."""
    return approximate_quantiles(read_panel(spark, data_dir), NUMERIC_COLUMNS, [YEAR])


def histograms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each numeric column per year."""
    return profiling.histograms(read_panel(spark, data_dir), NUMERIC_COLUMNS, [YEAR])


def correlations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns per year."""
    return correlation_matrix(read_panel(spark, data_dir), NUMERIC_COLUMNS, [YEAR])


def correlations_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the panel's numeric columns across all years."""
    panel = read_panel(spark, data_dir)
    return correlation_matrix(panel, numeric_columns(panel, exclude=["row_id", YEAR]))


def score_shape_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's skewness and kurtosis per year, with descriptive labels."""
    return profiling.distribution_shape(read_panel(spark, data_dir), TARGET, [YEAR])


def normal_qq_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's normal Q-Q plot points and fitted line per year."""
    return _target_normal_qq(read_panel(spark, data_dir), "row_id")


def approx_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's normal Q-Q plot points per year from 99 approximate percentiles."""
    points = profiling.percentile_qq(read_panel(spark, data_dir), TARGET, [YEAR])
    return points.withColumnRenamed("estimate", "score_quantile")


def variance_inflation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's variance inflation factor (VIF) and tolerance per year to measure collinearity."""
    return _predictor_vif(read_panel(spark, data_dir))


def _target_normal_qq(panel: DataFrame, key: str) -> DataFrame:
    return profiling.normal_qq(panel, TARGET, key, [YEAR]).withColumnRenamed(
        "fitted", "fitted_score"
    )


def _predictor_vif(panel: DataFrame) -> DataFrame:
    predictors = [name for name in NUMERIC_COLUMNS if name != TARGET]
    return variance_inflation(drop_incomplete(panel, [TARGET]), predictors, [YEAR])


def explore_yearly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the EDA job: profile and clean each year's files, then write one table per analysis.

    Outliers and histograms use the raw data. Correlations, the target's distribution shape and Q-Q points, and
    VIFs use the cleaned data. The returned summary has one row per year and numeric column.
    """
    output_path = require_empty_folder(spark, output_dir)
    raw_df = load_report_panel(spark, data_dir, output_path)
    raw_quartiles, imputed_trust_quartiles = run_concurrently(
        spark,
        lambda: exact_quantiles(raw_df, NUMERIC_COLUMNS, [YEAR]),
        lambda: exact_quantiles(raw_df, ["trust"], [YEAR], median_filled=["trust"]),
    )
    imputed_quartiles = raw_quartiles.where("column_name != 'trust'").unionByName(
        imputed_trust_quartiles
    )
    cleaned_df = replace_with_medians(
        raw_df, imputed_quartiles, [YEAR], impute=["trust"], replace=NUMERIC_COLUMNS
    )
    table_builders = {
        "description": lambda: profiling.describe(
            raw_df, NUMERIC_COLUMNS, [YEAR], raw_quartiles
        ),
        "outliers": lambda: find_outliers(
            raw_df, raw_quartiles, NUMERIC_COLUMNS, ["line_id", "country"], [YEAR]
        ),
        "histograms": lambda: profiling.histograms(raw_df, NUMERIC_COLUMNS, [YEAR]),
        "correlations": lambda: correlation_matrix(cleaned_df, NUMERIC_COLUMNS, [YEAR]),
        "score_shape": lambda: profiling.distribution_shape(cleaned_df, TARGET, [YEAR]),
        "normal_qq": lambda: _target_normal_qq(cleaned_df, "line_id"),
        "variance_inflation": lambda: _predictor_vif(cleaned_df),
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, write_and_read_back(
            table_builders[name](), f"{output_path}/{name}"
        )

    tables = dict(
        run_concurrently(
            spark, *(partial(write_table, name) for name in table_builders)
        )
    )
    return write_and_read_back(
        _exploration_summary(cleaned_df, tables), f"{output_path}/summary"
    )


def _exploration_summary(
    cleaned_df: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    join_keys = [YEAR, "column_name"]
    outlier_counts = tables["outliers"].groupBy(*join_keys).count()
    target_correlations = (
        tables["correlations"]
        .where(F.col("column_b") == TARGET)
        .withColumnRenamed("column_a", "column_name")
    )
    return (
        aggregate_per_column(
            cleaned_df,
            NUMERIC_COLUMNS,
            [YEAR],
            lambda c: {"n_rows": F.count("*"), "clean_mean": F.avg(c)},
        )
        .join(tables["description"], join_keys)
        .join(target_correlations, join_keys)
        .join(outlier_counts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "n_rows",
            "n_rows - n_values AS n_null",
            *("mean", "std", "min_value", "q1", "median", "q3", "max_value"),
            "coalesce(count, 0) AS n_outliers",
            "clean_mean",
            "pearson_r AS clean_score_corr",
        )
    )
