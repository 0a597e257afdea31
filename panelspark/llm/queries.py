"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.embedding_dedup import near_duplicate_vectors
from panelspark.llm.jaccard_join import jaccard_join
from panelspark.llm.language_model import score_documents, train_language_model
from panelspark.llm.mixing import mix_sources
from panelspark.llm.packing import build_packing_plan
from panelspark.llm.quality import BASE_RULES, assess_quality
from panelspark.llm.secret_scan import PATTERNS, scan_secrets
from panelspark.llm.warc import normalise_archives, read_archives, write_archives
from panelspark.session import repartition_small_scan
from panelspark.sources.tables import read_table
from panelspark.workspace import require_empty_folder


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its cluster, and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is too short or repetitive, and its rule results."""
    report = assess_quality(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select("doc_id", *metric_cols, base_failed, "kept", "broken_rules")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. The per-kind counts and ``base_sha256`` (the digest of a
    list in the same format) cover only plaintext findings. An assignment's span includes both key and value.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter("findings", lambda x: F.size(x["encodings"]) == 0)
    span_cols = [
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    ]
    patterns = [replace(pattern, whole_match=True) for pattern in PATTERNS]
    findings_df = scan_secrets(
        repartition_small_scan(read_table(spark, data_dir, "documents")), patterns
    )
    return findings_df.select(
        "doc_id", *(count_findings(pattern.kind) for pattern in PATTERNS), *span_cols
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 80% of them. The CRC-32 of the id selects the ``held_out`` 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents toward a more uniform source distribution with the same total word count as the corpus."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "document.doc_id",
        "document.source",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives to ``whole``, rewrite them as seekable in ``indexed``, and read those back.

    Size and digest are computed from the payload for response records, and taken from the headers for revisits.
    """
    output_path = require_empty_folder(spark, output_dir)
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages, f"{output_path}/whole")
    if (
        failure := normalise_archives(
            spark, f"{output_path}/whole", f"{output_path}/indexed"
        )
        .where("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{failure.source} could not be read back: {failure.error}")

    warc_fields = F.col("warc_fields")
    id_type = pages.schema["page_id"].dataType
    is_revisit = warc_fields["warc-type"] == "revisit"
    declared_size = F.col("http_fields")["content-length"].cast("long")
    declared_digest = F.substring_index(warc_fields["warc-payload-digest"], ":", -1)
    return read_archives(spark, f"{output_path}/indexed").select(
        warc_fields["warc-page-id"].cast(id_type).alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        warc_fields["warc-type"].alias("record_type"),
        warc_fields["warc-refers-to-page-id"].cast(id_type).alias("refers_to"),
    )
