"""Write pages as WARC, make whole-file gzip archives splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially, by one task. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of their offsets.
``read_archives`` can then split the archive across tasks and seek directly to any record.

Tasks stream the files through ``pyarrow.fs``, so directories must be on a filesystem that it supports and all
executors share. Files are renamed to their final path only once complete, and a retried task overwrites its own output.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.columns import quoted_col, sanitize_text
from panelspark.llm.warc_format import (
    CHUNK_BYTES,
    RECORD_TERMINATOR,
    CorruptArchiveError,
    format_record,
    read_records,
    parse_http_message,
)
from panelspark.operators.joins import lookup
from panelspark.sources.files import SharedPath
from panelspark.workspace import materialize, require_empty_folder

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 4
SPLIT_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
INDEX_SUFFIX = ".index.jsonl"

INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new directory, as one whole-file gzip archive per partition.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response``, and the others as ``revisit`` records that reference it and omit the payload. Ids are stored in
    ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``. Returns one row per ``archive`` with its ``n_records``.

    The payload is the full HTML in UTF-8, or empty if that is null. A null id or URL omits the corresponding field,
    and null ids sort last. Rows tied for the smallest id are all responses, and duplicate rows produce duplicate
    records. Other columns are ignored regardless of their names, and an empty DataFrame writes no archive.
    """
    output_uri = _create_output_dir(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages.select(
        quoted_col(id_column),
        quoted_col(url_column).cast("string"),
        sanitize_text(html_column).cast("binary"),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            n_records = 0
            compressor = _create_gzip_compressor()
            with _open_atomic_output(output_uri, name) as archive:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    archive.write(compressor.compress(record))
                archive.write(compressor.flush())
            yield pa.record_batch({"archive": [name], "n_records": [n_records]})

    records_df = _plan_revisits(payloads_df.toDF("id", "url", "payload"), revisit_bytes)
    return materialize(
        records_df.mapInArrow(write_partition, "archive string, n_records long")
    )


def normalise_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Recursively rewrite each ``*.warc.gz`` to a new directory, with one gzip member per record and an index.

    Record headers and content blocks are preserved byte for byte. Each archive is streamed in chunks by one task,
    so memory use does not depend on record size. Multi-member archives are also accepted. The index,
    ``<archive>.index.jsonl``, has one line per record with the ``offset`` and ``length`` of its gzip member.

    Returns one row per ``source`` with the new ``archive``, its ``n_records`` and an ``error``. The error is null
    unless the source is corrupt, in which case the index lists the complete records before the corruption. Source
    files are never modified.
    """
    output_uri = _create_output_dir(spark, output_dir)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    sources_df = (
        spark.read.format("binaryFile")
        .load(input_dir, **options)
        .selectExpr("_metadata.file_path AS path")
    )
    schema = StructType.fromDDL(
        "source string, archive string, n_records long, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(path, output_uri)
                    for path in batch["path"].to_pylist()
                ],
                arrow_schema,
            )

    return materialize(
        sources_df.repartition(max(1, sources_df.count())).mapInArrow(
            normalise_partition, schema
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes from a directory written by ``normalise_archives``."""
    options = {"pathGlobFilter": f"*{INDEX_SUFFIX}", "mode": "FAILFAST"}
    return spark.read.schema(INDEX_SCHEMA).options(**options).json(archive_dir)


def read_archives(
    spark: SparkSession, archive_dir: str, index: DataFrame | None = None
) -> DataFrame:
    """Read the records in a normalised directory, optionally restricted to those listed in ``index``.

    Each row has the ``archive``, the ``offset``, the ``warc_fields`` and ``http_fields`` maps keyed by lowercase
    name, and the ``payload``. Archives are divided into splits of ``SPLIT_BYTES`` that can be read in parallel.
    """
    dir_uri = SharedPath(spark, archive_dir).uri()
    header_ddl = "warc_fields map<string, string>, http_fields map<string, string>"
    schema = StructType.fromDDL(
        f"archive string, offset long, {header_ddl}, payload binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, members in zip(batch["archive"], batch["members"]):
                for rows in _read_gzip_members(
                    dir_uri, archive.as_py(), members.as_py()
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(arrow_schema))
                    )

    index = read_index(spark, archive_dir) if index is None else index
    members = F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("members")
    splits_df = materialize(
        index.groupBy(
            "archive", F.expr(f"offset DIV {SPLIT_BYTES}").alias("split")
        ).agg(members)
    )
    return splits_df.repartition(max(1, splits_df.count())).mapInArrow(
        read_partition, schema
    )


def _plan_revisits(df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``digest`` and ``size`` columns. For revisits, set ``original`` and null out the payload."""
    df = df.withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "size": F.octet_length("payload")}
    )
    original = F.min(
        F.struct(F.col("id").isNull().alias("has_no_id"), "id", "url")
    ).alias("original")
    digests_df = (
        df.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
    )
    joined_df = lookup(
        df, materialize(digests_df.where("copies > 1").drop("copies")), ["digest"]
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original.id").eqNullSafe(
        F.col("id")
    )
    masked_columns = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return joined_df.withColumns(masked_columns)


def _format_page_record(page: dict, warc_date: str) -> bytes:
    digest = page["digest"].hex()
    original = page["original"]

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['id'], row['url'], digest))).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return format_record(fields, http_header.encode() + (page["payload"] or b""))


def _normalise_archive(source: str, output_uri: str) -> dict:
    """Rewrite and index one archive. The output name includes a hash of the source path to avoid name collisions."""
    stem = unquote(source.rpartition("/")[2]).removesuffix(".warc.gz")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "archive": name, "n_records": 0, "error": None}
    fs, path = _resolve_filesystem(source)
    with fs.open_input_stream(path, None, CHUNK_BYTES) as compressed:
        with _open_atomic_output(
            output_uri, name + INDEX_SUFFIX
        ) as index, _open_atomic_output(output_uri, name) as archive:
            try:
                for record in read_records(
                    gzip.GzipFile(fileobj=compressed, mode="rb")
                ):
                    offset, compressor = archive.tell(), _create_gzip_compressor()
                    for chunk in chain(
                        [record.head], record.chunks, [RECORD_TERMINATOR]
                    ):
                        archive.write(compressor.compress(chunk))
                    archive.write(compressor.flush())
                    index.write(
                        _format_index_line(
                            name, offset, archive.tell() - offset, record.fields
                        )
                    )
                    report["n_records"] += 1
            except (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as exc:
                report["error"] = str(exc)
    return report


def _format_index_line(
    archive: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    entry = {"archive": archive, "offset": offset, "length": length}
    return (
        json.dumps(
            entry
            | {column: fields.get(field) for column, field in column_to_field.items()}
        ).encode()
        + b"\n"
    )


def _read_gzip_members(
    dir_uri: str, archive: str, members: list[dict]
) -> Iterator[list[tuple]]:
    """Fetch one split with a single range read and decompress its gzip members in batches of bounded size."""
    fs, path = _resolve_filesystem(f"{dir_uri}/{quote(archive)}")
    start = members[0]["offset"]
    end = members[-1]["offset"] + members[-1]["length"]
    with fs.open_input_file(path) as file:
        data = memoryview(file.read_at(end - start, start))
    rows, batch_bytes = [], 0
    for member in members:
        decompressed = zlib.decompress(
            data[member["offset"] - start :][: member["length"]], zlib.MAX_WBITS | 16
        )
        record = next(read_records(io.BytesIO(decompressed)))
        rows.append(
            (
                archive,
                member["offset"],
                record.fields,
                *parse_http_message(record.fields, b"".join(record.chunks)),
            )
        )
        batch_bytes += len(decompressed)
        if batch_bytes > BATCH_BYTES or member is members[-1]:
            yield rows
            rows, batch_bytes = [], 0


def _create_gzip_compressor():
    return zlib.compressobj(COMPRESSION_LEVEL, wbits=zlib.MAX_WBITS | 16)


def _create_output_dir(spark: SparkSession, path: str) -> str:
    output_dir = SharedPath(spark, require_empty_folder(spark, path))
    output_dir.make_folder()
    return output_dir.uri()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def _open_atomic_output(dir_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a hidden temporary file, and rename it to ``name`` once the write succeeds."""
    fs, path = _resolve_filesystem(dir_uri)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
