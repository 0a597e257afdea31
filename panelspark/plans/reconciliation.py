"""Reconcile a result table with its source topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.columns import nullify_non_finite, select_fields
from panelspark.plans.predictions import latest_predictions
from panelspark.schema import FIELDS
from panelspark.session import repartition_small_scan
from panelspark.sources.tables import read_table
from panelspark.streaming.messages import accepted, decode


def reconcile(
    messages_df: DataFrame, stored_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the ``status`` of every ``record_key`` in the messages or the stored table, which has one row per key.

    The status is the first match among ``not_sent`` (no message), ``rejected`` (no valid message), ``missing`` (not
    stored), ``stale`` (the stored fields differ from the valid message at ``latest_offset``) and ``current``.
    Stale records list their ``differing_fields``. Comparisons are exact and null-safe, and stored NaN or infinite
    values are treated as null. ``n_messages`` counts distinct offsets, so redeliveries are ignored.

    Offsets are counted without their payloads, and partial aggregation keeps only the latest message per key in
    each task. The fields are therefore shuffled once, and frequently updated keys do not cause data skew.
    """
    counts_df = messages_df.groupBy("record_key").agg(
        F.count_distinct("msg_offset").alias("n_messages")
    )
    valid_df = accepted(
        decode(
            repartition_small_scan(
                messages_df.select("msg_offset", "record_key", "payload")
            ),
            fields,
        ),
        fields,
    )
    latest_df = valid_df.groupBy("record_key").agg(
        F.max("msg_offset").alias("latest_offset"),
        F.max_by(F.struct(*fields), "msg_offset").alias("sent"),
    )
    stored_fields_df = nullify_non_finite(
        select_fields(stored_df, ["record_key", *fields])
    )
    joined_df = counts_df.join(latest_df, "record_key", "left").join(
        stored_fields_df.select("record_key", F.struct(*fields).alias("held")),
        "record_key",
        "full",
    )

    mismatch_conditions = {
        name: ~F.col("sent")[name].eqNullSafe(F.col("held")[name]) for name in fields
    }
    differing_fields = F.concat_ws(
        ",", *(F.when(mismatch_conditions[name], name) for name in sorted(fields))
    )
    status = (
        F.when(F.isnull("n_messages"), "not_sent")
        .when(F.isnull("sent"), "rejected")
        .when(F.isnull("held"), "missing")
        .when(F.col("differing") != "", "stale")
        .otherwise("current")
    )
    return joined_df.withColumn("differing", differing_fields).select(
        "record_key",
        status.alias("status"),
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        "latest_offset",
        F.when(status == "stale", F.col("differing")).alias("differing_fields"),
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest stored predictions with the feature topic and return each record's status."""
    stored_df = latest_predictions(read_table(spark, data_dir, "predicted_data"))
    return reconcile(read_table(spark, data_dir, "feature_messages"), stored_df)
