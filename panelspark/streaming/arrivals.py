"""Incrementally ingest yearly report files exactly once, parsing each with its own header."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.schema import TARGET, YEAR
from panelspark.sources.csv_files import number_lines, stream_report_folder
from panelspark.sources.files import SharedPath
from panelspark.sources.reports import LoadedReports, read_reports, write_reports
from panelspark.sources.tables import stream_parquet, table_path
from panelspark.streaming.runner import Trigger, for_each_batch
from panelspark.workspace import new_scratch_path

# Size of the line ID range reserved for each micro-batch of CSV files, so IDs never collide across batches.
LINE_IDS_PER_BATCH = 1 << 40


def load_arriving_csvs(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger: Trigger = Trigger(),
    files_per_batch: int | None = None,
) -> LoadedReports:
    """Append new CSV files in ``landing_dir`` to ``<output_dir>/loads``. Files must be moved in fully written."""
    stream = stream_report_folder(spark, landing_dir, files_per_batch)
    return _append_report_batches(
        stream,
        lambda batch_df, batch_id: number_lines(
            batch_df, batch_id * LINE_IDS_PER_BATCH + 1
        ),
        output_dir,
        trigger,
    )


def load_arriving_lines(
    lines: DataFrame, output_dir: str, trigger: Trigger = Trigger()
) -> LoadedReports:
    """Append a stream of report lines to ``<output_dir>/loads``. Each file must arrive within one micro-batch."""
    return _append_report_batches(
        lines, lambda batch_df, _: batch_df, output_dir, trigger
    )


def _append_report_batches(
    stream: DataFrame,
    to_lines: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    trigger: Trigger,
) -> LoadedReports:
    """Write each micro-batch to its own partition, so a replayed batch only has to check its own rows."""
    loads_path = f"{output_dir}/loads"
    SharedPath(stream.sparkSession, loads_path).make_folder()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_reports(to_lines(batch_df, batch_id), f"{loads_path}/batch={batch_id}")

    for_each_batch(stream, append_batch, f"{output_dir}/progress", trigger)
    return read_reports(stream.sparkSession, loads_path)


def stream_arriving_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the report files that have arrived since the last run, and summarize the stored panel by year."""
    # Don't limit the micro-batch size: that could separate a report's lines from their header.
    lines = stream_parquet(spark, table_path(data_dir, "report_lines"), options={})
    return (
        load_arriving_lines(lines, output_dir or new_scratch_path(spark))
        .panel.groupBy(YEAR)
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("trust")).alias("n_null_trust"),
            F.avg(TARGET).alias("mean_score"),
            F.avg("trust").alias("mean_trust"),
            F.avg("generosity").alias("mean_generosity"),
        )
    )
