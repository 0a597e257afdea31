"""Running statistics over streams. Late data must always be counted, so no watermarks are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.ml.evaluation import regression_metrics
from panelspark.ml.models import Scorer
from panelspark.operators.cleaning import find_outliers
from panelspark.operators.columns import nullify_non_finite
from panelspark.operators.quantiles import exact_quantiles
from panelspark.plans.predictions import served_model
from panelspark.schema import FEATURES, TARGET, YEAR
from panelspark.sources.files import batch_limit_options
from panelspark.sources.tables import (
    fill_unknown_label,
    read_feature_rows,
    stream_parquet,
    table_path,
)
from panelspark.streaming.messages import decode
from panelspark.streaming.runner import (
    append_to_table,
    upsert_aggregates,
    deduplicate_messages,
)
from panelspark.streaming.scoring import message_stream, valid_messages
from panelspark.workspace import new_scratch_path


def running_metrics(messages: DataFrame, model: Scorer) -> DataFrame:
    """Compute the model's RMSE and R2 per continent over valid messages with a non-null target."""
    labeled_df = valid_messages(messages).where(F.col(TARGET).isNotNull())
    scored_df = fill_unknown_label(model.score(labeled_df), "continent")
    return regression_metrics(scored_df, ["continent"]).selectExpr(
        "continent", "n_rows AS n_messages", "rmse", "r2"
    )


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count deliveries and deduplicated messages (total, valid and rejected) per hour of ``sent_at``."""
    deduplicated_df = deduplicate_messages(
        decode(messages).select(
            "msg_offset", "sent_at", F.isnull("reason").alias("is_valid")
        )
    )
    deliveries_df = messages.select(
        "sent_at", F.lit(None).cast("boolean").alias("is_valid")
    )
    grouped_by_hour = deliveries_df.unionByName(
        deduplicated_df.drop("msg_offset")
    ).groupBy(F.window("sent_at", "1 hour"))
    counts = grouped_by_hour.agg(
        F.count_if(F.isnull("is_valid")).alias("n_deliveries"),
        F.count("is_valid").alias("n_messages"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
    )
    return counts.select(F.col("window.start").alias("hour_start"), *counts.columns[1:])


def feature_outliers(messages: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return valid messages' feature values outside the IQR bounds, which are computed once from the training data."""
    quartiles = exact_quantiles(training_df, FEATURES)
    outliers_df = find_outliers(
        valid_messages(messages), quartiles, FEATURES, keep=["msg_offset"]
    )
    return outliers_df.selectExpr(
        "msg_offset", "column_name AS feature", "outlier_value AS feature_value", "side"
    )


def country_totals(df: DataFrame) -> DataFrame:
    """Compute each country's means and latest score. Late rows count in the means; recency is by year, not arrival."""
    sort_key = F.struct(YEAR, "row_id")
    return (
        fill_unknown_label(nullify_non_finite(df))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(TARGET).alias("country_happiness_mean"),
            F.avg("economy").alias("country_economy_mean"),
            F.max(YEAR).alias("latest_year"),
            F.max_by(TARGET, sort_key).alias("latest_score"),
        )
    )


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the served model's running RMSE and R2 per continent into a table."""
    metrics = running_metrics(
        message_stream(spark, data_dir), served_model(spark, data_dir)
    )
    return upsert_aggregates(
        metrics, "continent", output_dir or new_scratch_path(spark)
    )


def stream_hourly_message_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's hourly message and rejection counts into a table."""
    return upsert_aggregates(
        hourly_counts(message_stream(spark, data_dir)),
        "hour_start",
        output_dir or new_scratch_path(spark),
    )


def stream_feature_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a row to a table for each incoming feature value that is an outlier relative to the training data."""
    outliers_df = feature_outliers(
        message_stream(spark, data_dir), read_feature_rows(spark, data_dir)
    )
    return append_to_table(outliers_df, output_dir or new_scratch_path(spark))


def stream_country_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert per-country statistics into a table as panel rows arrive."""
    stats_df = country_totals(
        stream_parquet(
            spark, table_path(data_dir, "country_years"), batch_limit_options(spark)
        )
    )
    return upsert_aggregates(stats_df, "country", output_dir or new_scratch_path(spark))
