"""Run one corpus operator from a shell or with spark-submit, from a Parquet table to a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.embedding_dedup import near_duplicate_vectors
from panelspark.llm.html_extraction import extract_articles, train_extractor
from panelspark.llm.jaccard_join import drop_near_duplicates, jaccard_join
from panelspark.llm.language_model import score_documents, train_language_model
from panelspark.llm.license_scan import scan_licenses
from panelspark.llm.mixing import mix_sources
from panelspark.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from panelspark.llm.quality import assess_quality, keep_good_documents
from panelspark.llm.secret_scan import redact_secrets, scan_secrets
from panelspark.llm.warc import normalise_archives
from panelspark.session import build_session
from panelspark.workspace import (
    scratch_scope,
    write_and_read_back,
    require_empty_folder,
)

OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "licenses": scan_licenses,
    "quality": assess_quality,
    "filter": keep_good_documents,
    "similar": jaccard_join,
    "dedup": drop_near_duplicates,
    "dedup-vectors": near_duplicate_vectors,
    "secrets": scan_secrets,
    "redact": redact_secrets,
    "mix": lambda docs: mix_sources(docs).select("document.*"),
    "pack": lambda docs: assemble_sequences(pack_chunks(tokenize_and_chunk(docs))),
}
TRAINED_OPERATORS = {
    "extract": (train_extractor, extract_articles),
    "score": (train_language_model, score_documents),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job with its default settings, and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="panelspark.llm", description=__doc__)
    parser.add_argument("job", choices=[*OPERATORS, *TRAINED_OPERATORS, "normalise"])
    parser.add_argument(
        "input", help="a Parquet table, or for 'normalise' a folder of archives"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--train",
        metavar="TABLE",
        help="labelled pages for 'extract', or documents for 'score'",
    )
    args = parser.parse_args(argv)
    if (args.job in TRAINED_OPERATORS) != bool(args.train):
        parser.error(
            f"--train goes with, and only with, {' and '.join(TRAINED_OPERATORS)}"
        )
    try:
        with scratch_scope():
            _run(SparkSession.getActiveSession() or build_session(), args).show()
    except FileExistsError as error:
        parser.exit(1, f"panelspark.llm: {error}\n")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output_path = require_empty_folder(spark, args.output)
    if args.job == "normalise":
        return normalise_archives(spark, args.input, output_path).orderBy(
            "error", ascending=False
        )
    input_df = spark.read.parquet(args.input)
    if args.job in OPERATORS:
        return write_and_read_back(OPERATORS[args.job](input_df), output_path)
    train_fn, apply_fn = TRAINED_OPERATORS[args.job]
    return write_and_read_back(
        apply_fn(input_df, train_fn(spark.read.parquet(args.train))), output_path
    )


if __name__ == "__main__":
    main()
