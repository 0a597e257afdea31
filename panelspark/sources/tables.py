"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.columns import nullify_non_finite, select_fields
from panelspark.schema import COMMON_COLUMNS, FIELDS, UNKNOWN, YEAR
from panelspark.sources.csv_files import read_report_folder
from panelspark.sources.files import SharedPath

PANEL_COLUMNS = ("row_id", "country", YEAR, *COMMON_COLUMNS[1:])


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without any cleaning."""
    return spark.read.parquet(table_path(data_dir, name))


def has_report_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the reports are stored in the ``report_lines`` table (with stable IDs) rather than CSV files."""
    return SharedPath(spark, table_path(data_dir, "report_lines")).exists()


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly report lines from the ``report_lines`` table, falling back to the CSV files in ``reports/``."""
    if has_report_table(spark, data_dir):
        return read_table(spark, data_dir, "report_lines")
    return read_report_folder(spark, f"{data_dir}/reports")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country-year panel, replacing non-finite values with null."""
    return nullify_non_finite(
        select_fields(read_table(spark, data_dir, "country_years"), PANEL_COLUMNS)
    )


def fill_unknown_label(df: DataFrame, column: str = "country") -> DataFrame:
    """Replace nulls in ``column`` with ``Unknown``."""
    return df.withColumn(column, F.coalesce(column, F.lit(UNKNOWN)))


def read_raw_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature set without cleaning its values. Raises an error if any field is missing."""
    return select_fields(
        read_table(spark, data_dir, "feature_rows"), ["row_id", *FIELDS]
    )


def read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature set, replacing non-finite values with null."""
    return nullify_non_finite(read_raw_feature_rows(spark, data_dir))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored predictions, replacing non-finite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "predicted_data"))


def stream_parquet(
    spark: SparkSession,
    path: str,
    options: Mapping[str, int],
    schema: str | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or a Parquet folder starting from its oldest file."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).options(
        **options
    )
    if SharedPath(spark, path).is_file():
        # The file source only accepts a folder or a glob, so use a glob that matches just this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)
