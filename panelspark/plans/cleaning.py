"""Jobs that handle missing values and outliers in the stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import cleaning
from panelspark.operators.columns import drop_incomplete
from panelspark.operators.joins import Summary
from panelspark.operators.quantiles import approximate_quantiles, exact_quantiles
from panelspark.schema import COMMON_COLUMNS, MEASURES, NUMERIC_COLUMNS, YEAR
from panelspark.sources.tables import PANEL_COLUMNS, read_panel
from panelspark.workspace import require_empty_folder, write_table


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows with no missing values."""
    return drop_incomplete(read_panel(spark, data_dir), COMMON_COLUMNS)


def impute_overall_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``trust`` with the median over all years, as in serving."""
    return _impute_trust(read_panel(spark, data_dir), by=[])


def impute_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``trust`` with the per-year median, as in training."""
    return _impute_trust(read_panel(spark, data_dir), by=[YEAR])


def _impute_trust(panel_df: DataFrame, by: list[str]) -> DataFrame:
    imputed_df = cleaning.impute_median(
        cleaning.copy_raw_columns(panel_df, ["trust"]), ["trust"], by
    )
    return imputed_df.select(
        "row_id",
        YEAR,
        "trust",
        (F.isnull("raw_trust") & F.isnotnull("trust")).alias("was_imputed"),
    )


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside their year's IQR fences, for every numeric column."""
    panel_df = read_panel(spark, data_dir)
    quartiles_df = exact_quantiles(panel_df, NUMERIC_COLUMNS, [YEAR])
    outliers_df = cleaning.find_outliers(
        panel_df, quartiles_df, NUMERIC_COLUMNS, ["row_id"], [YEAR]
    )
    return outliers_df.select(
        "row_id", "column_name", YEAR, "side", "outlier_value", "q1", "q3"
    )


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns with each year's outliers replaced by that year's median."""
    return cleaning.impute_and_replace_outliers(
        read_panel(spark, data_dir).drop("country"), NUMERIC_COLUMNS, [YEAR]
    )


def clean_panel_with_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute trust and replace outliers per year, write the cleaned panel, and report the effect on each measure."""
    panel_df = cleaning.copy_raw_columns(read_panel(spark, data_dir), MEASURES)
    cleaned_df = cleaning.impute_and_replace_outliers(
        panel_df, MEASURES, [YEAR], impute=["trust"]
    )
    return _write_and_report(cleaned_df, require_empty_folder(spark, output_dir))


def approx_clean_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the panel using single-pass approximate quartiles, and report them with the exact changes."""
    panel_df = cleaning.copy_raw_columns(read_panel(spark, data_dir), MEASURES)
    # Sketch results depend on merge order, so the table and the report must share one evaluation.
    quartiles = Summary(approximate_quantiles(panel_df, MEASURES, [YEAR]))
    cleaned_df = cleaning.replace_with_medians(
        panel_df, quartiles.table, [YEAR], impute=["trust"], replace=MEASURES
    )
    report_df = quartiles.attach_to(
        _write_and_report(cleaned_df, require_empty_folder(spark, output_dir)),
        [YEAR, "column_name"],
    )
    return report_df.select(
        *quartiles.table.columns, "n_imputed", "n_replaced", "mean_after"
    )


def _write_and_report(cleaned_df: DataFrame, output_dir: str) -> DataFrame:
    write_table(cleaned_df.select(*PANEL_COLUMNS), f"{output_dir}/clean_panel", [YEAR])
    return cleaning.cleaning_report(cleaned_df, MEASURES, [YEAR])
