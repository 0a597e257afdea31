"""Pack tokenized documents into training sequences with best-fit decreasing, splitting only oversized documents.

``tokenize_and_chunk`` creates chunks, ``pack_chunks`` assigns them to sequences and ``assemble_sequences``
concatenates their token ids. The ids are serialized as one binary value of little-endian unsigned 32-bit
integers, readable with ``numpy.frombuffer``.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    small_batches,
    split_text_batches,
)
from panelspark.llm.best_fit import BestFitPacker
from panelspark.llm.columns import row_hash, select_id_and_text, get_column_type
from panelspark.llm.tokenizing import BlockTokenizer, default_tokenizer_path, pack_ids
from panelspark.session import broadcast_object, repartition_small_scan
from panelspark.workspace import materialize

SEQUENCE_LENGTH = 2048
TOKENIZE_BATCH_BYTES = 2 << 20
# Approximate number of chunks packed per task. Larger partitions barely reduce padding any further.
SHARD_PIECES = 100_000


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each row has the id, the zero-based chunk index ``piece``, its ``start`` token offset in the document, its
    ``length`` and its token ``ids``. Only a document's first chunk may be shorter than ``capacity``.

    Null texts are treated as empty and produce one chunk containing only ``end_id``. Rows are chunked independently,
    so duplicate rows produce duplicate chunks, and null or duplicate ids have no effect. Other columns are ignored
    regardless of their names, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")
    texts = select_id_and_text(docs, id_column, text_column)
    tokenizer = broadcast_object(
        docs.sparkSession, BlockTokenizer(tokenizer_path or default_tokenizer_path())
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.value.encode(block["text"])
            yield _pieces(
                block["id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    schema = f"id {get_column_type(texts, 'id')}, piece int, start long, length long, ids binary"
    return (
        repartition_small_scan(texts)
        .mapInArrow(chunk_batches, schema)
        .withColumnRenamed("id", id_column)
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = get_parent_indices(n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (doc_lengths - (n_chunks - 1) * capacity)[
        doc_indices
    ] + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    serialized_ids = pack_ids(ids, sizes_to_offsets(lengths)).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        ends - lengths,
        lengths,
        serialized_ids,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Chunks are repartitioned round-robin so that every partition has the length distribution of the whole corpus.
    Each partition is sorted by descending length and streamed through a ``BestFitPacker``. Sequence ids are
    unique but not consecutive.

    Duplicate rows are separate chunks, and ties in length are broken by row hash. A length that is null or outside
    1 to ``capacity`` raises an error. Other columns are preserved, but existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input produces an empty result.
    """
    with small_batches(chunks.sparkSession):
        chunks = materialize(chunks.drop("sequence_id", "offset"))
    n_partitions = max(1, ceil(chunks.count() / SHARD_PIECES))

    @F.arrow_udf("bin long, offset long")
    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = BestFitPacker(capacity)
        for lengths in batches:
            assignments = np.array(
                [packer.place(length or 0) for length in lengths.to_pylist()], np.int64
            )
            yield pa.StructArray.from_arrays(
                list(assignments.reshape(-1, 2).T), ["bin", "offset"]
            )

    # Each assignment depends on the preceding rows, so the UDF is marked nondeterministic to block filter pushdown.
    sorted_chunks = chunks.repartition(n_partitions).sortWithinPartitions(
        F.desc("length"), row_hash(chunks)
    )
    assigned = sorted_chunks.select(
        F.struct("*").alias("row"),
        assign_bins.asNondeterministic()("length").alias("place"),
    )
    sequence_id = F.col("place.bin") * n_partitions + F.spark_partition_id()
    return materialize(
        assigned.select("row.*", sequence_id.alias("sequence_id"), "place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``lengths`` for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, F.col("parts.length").alias("lengths"))
    )


def build_packing_plan(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_path: str | None = None
) -> DataFrame:
    """Chunk and pack documents, replacing the token ids with an ``ids_crc32`` checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(docs, capacity, tokenizer_path)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
