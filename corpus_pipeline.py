"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema, whatever its columns, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.jaccard_join import drop_near_duplicates
from panelspark.llm.mixing import mix_sources
from panelspark.llm.packing import build_packing_plan
from panelspark.llm.quality import keep_good_documents
from panelspark.llm.secret_scan import redact_secrets
from panelspark.session import repartition_small_scan
from panelspark.sources.tables import read_table
from panelspark.workspace import (
    scratch_scope,
    write_and_read_back,
    require_empty_folder,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short; there is no maximum length."""
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates. Identical rows yield one."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials and update ``n_chars``. Keeps all rows; clean rows are unchanged."""
    return redact_secrets(repartition_small_scan(docs))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", balance_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a Parquet table named after the stage, which the next one reads."""
    output_path = require_empty_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            docs = write_and_read_back(
                stage_fn(spark, docs, sf_dir), f"{output_path}/{stage_name}"
            )
    return docs
