"""Compress each document's n-gram set into a short, globally ordered list that preserves all intersection sizes.

An n-gram unique to one document is never part of an intersection, so it is only counted. N-grams that occur in
exactly the same documents, such as those of a copied passage, appear in the same intersections, so they are
merged into one *atom* weighted by the number of n-grams. Atom ids are assigned so that rare atoms sort first.

This takes one pass over the texts and two shuffles. Each *block* of documents hash-partitions its distinct
n-grams into *shards*, tagging each with a posting list id (``holders``) that identifies the block's documents
containing it. A shard therefore receives at most one entry per block for an n-gram, however frequent it is.
Shards return the atoms of each posting list, and blocks map them to documents with a document index (``roster``).
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.arrays import (
    sizes_to_offsets,
    group_into_lists,
    flatten_list_array,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
    to_list_array,
)
from panelspark.llm.columns import count_text_bytes, get_column_type
from panelspark.llm.hashing import extend, hash_words, mix64, hash_to_bucket
from panelspark.session import shuffle_partitions, repartition_small_scan

BLOCK_TEXT_BYTES = 4 << 20
SHARD_TEXT_BYTES = 8 << 20

# The low bits of an atom id are a hash of its document set. The high bits hold log2 of its document frequency.
NGRAM_ID_BITS = 57


def build_ordered_sets(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Map rows of ``id``, ``tiebreak`` and ``text`` to ``id``, ``tiebreak``, ``size``, ``atoms`` and ``remaining``.

    ``size`` is the number of distinct word n-grams. ``atoms`` is sorted ascending, and ``remaining`` holds the
    inclusive suffix sums of the atom weights. Both are empty if the fraction of the set that occurs in other
    documents is below ``threshold``.
    """
    n_shards = max(
        shuffle_partitions(texts.sparkSession),
        ceil(count_text_bytes(texts) / SHARD_TEXT_BYTES),
    )
    doc_ddl = f"id {get_column_type(texts, 'id')}, tiebreak long, size long"
    common_ddl = f"block long, roster array<struct<{doc_ddl}, holders array<int>>>, holders array<int>"
    request_schema = StructType.fromDDL(
        f"{common_ddl}, shard long, ngrams array<long>, counts array<int>"
    )
    response_schema = StructType.fromDDL(
        f"{common_ddl}, atoms array<long>, weights array<int>"
    )
    request_arrow_schema = to_arrow_schema(request_schema)
    response_arrow_schema = to_arrow_schema(response_schema)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_TEXT_BYTES):
            yield from _union_by_name(
                request_arrow_schema, *_build_requests_and_doc_index(block, n, n_shards)
            ).to_batches()

    def build_responses(shard: pa.Table) -> pa.Table:
        return _union_by_name(
            response_arrow_schema,
            _compute_shard_atoms(shard),
            shard.select(["block", "roster"]).drop_null(),
        )

    # Sort so that blocks are deterministic across task retries.
    indexed_df = (
        repartition_small_scan(texts)
        .sortWithinPartitions("tiebreak")
        .withColumn("row", F.monotonically_increasing_id())
    )
    responses_df = (
        indexed_df.mapInArrow(build_requests, request_schema)
        .groupBy("shard")
        .applyInArrow(build_responses, response_schema)
    )
    output_ddl = f"{doc_ddl}, atoms array<long>, remaining array<int>"
    return responses_df.groupBy("block").applyInArrow(
        lambda block: _collect_document_atoms(block, threshold), output_ddl
    )


def _union_by_name(layout: pa.Schema, *tables: pa.Table) -> pa.Table:
    """Union the tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(
        [layout.empty_table(), *tables], promote_options="default"
    ).combine_chunks()


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and text index. A non-empty text of fewer than ``n`` words is padded to one n-gram."""
    word_hashes, offsets = hash_words(texts)
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(n - sizes, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    sizes = sizes + padding
    hashes = word_hashes
    for shift in range(1, n):
        hashes = extend(hashes[:-1], word_hashes[shift:])
    n_windows = np.maximum(sizes - n + 1, 0)
    return hashes[
        concat_ranges(sizes_to_offsets(sizes)[:-1], n_windows)
    ], get_parent_indices(n_windows)


def _build_requests_and_doc_index(
    block: pa.RecordBatch, n: int, n_shards: int
) -> tuple[pa.Table, pa.Table]:
    block_id = block["row"][0].as_py()
    n_docs = len(block)
    hashes, docs = _hash_ngrams(block["text"], n)
    codes, ngrams = pd.factorize(hashes)
    postings = np.sort(codes << 32 | docs)
    postings = postings[find_run_offsets(postings)[:-1]]
    docs = postings & 0xFFFFFFFF
    offsets = find_run_offsets(postings >> 32)
    counts = np.diff(offsets).astype(np.int32)

    posting_list_ids, fingerprints = pd.factorize(
        np.add.reduceat(mix64(np.arange(n_docs))[docs], offsets[:-1])
    )
    entries = {
        "ngrams": ngrams.view(np.int64),
        "holders": posting_list_ids.astype(np.int32),
        "counts": counts,
    }
    requests = group_into_lists("shard", hash_to_bucket(ngrams, n_shards), entries)

    representatives = np.empty(len(fingerprints), np.int64)
    representatives[posting_list_ids] = np.arange(len(posting_list_ids))
    member_docs = docs[concat_ranges(offsets[representatives], counts[representatives])]
    list_ids_by_doc = get_parent_indices(counts[representatives])[
        np.argsort(member_docs)
    ].astype(np.int32)
    doc_index = pa.record_batch(
        {
            "id": block["id"],
            "tiebreak": block["tiebreak"],
            "size": np.bincount(docs, minlength=n_docs),
            "holders": to_list_array(
                list_ids_by_doc,
                sizes_to_offsets(np.bincount(member_docs, minlength=n_docs)),
            ),
        }
    )
    shuffle_keys = {
        "block": [block_id],
        "shard": hash_to_bucket(mix64(np.array([block_id])), n_shards),
    }
    return (
        requests.append_column("block", pa.repeat(block_id, len(requests))),
        pa.table(
            {
                **shuffle_keys,
                "roster": to_list_array(doc_index.to_struct_array(), [0, n_docs]),
            }
        ),
    )


def _compute_shard_atoms(shard: pa.Table) -> pa.Table:
    """Count this shard's shared n-grams by block, posting list and atom, returning one row per block."""
    ngrams, offsets = flatten_list_array(shard["ngrams"])
    codes, unique_ngrams = pd.factorize(ngrams)
    doc_freqs = np.bincount(codes, flatten_list_array(shard["counts"])[0])[codes]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    codes = codes[shared_indices]
    posting_list_ids = flatten_list_array(shard["holders"])[0][shared_indices]
    block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))[shared_indices]

    fingerprints = np.zeros(len(unique_ngrams), np.uint64)
    np.add.at(
        fingerprints,
        codes,
        mix64(mix64(block_ids) + posting_list_ids.astype(np.uint64)),
    )
    log_doc_freqs = np.ceil(np.log2(doc_freqs[shared_indices])).astype(np.int64)
    atoms = log_doc_freqs << NGRAM_ID_BITS | (
        fingerprints[codes] >> (64 - NGRAM_ID_BITS)
    ).view(np.int64)

    atom_table = pa.table(
        {"block": block_ids, "holders": posting_list_ids, "atoms": atoms}
    )
    atom_table = atom_table.group_by(
        atom_table.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    columns = {name: atom_table[name].to_numpy() for name in ("holders", "atoms")}
    weights = atom_table["count_all"].to_numpy().astype(np.int32)
    return group_into_lists(
        "block", atom_table["block"].to_numpy(), {**columns, "weights": weights}
    )


def _collect_document_atoms(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum atom weights across shards and list the atoms of each document whose shared fraction meets the threshold."""
    doc_index = pa.Table.from_struct_array(pc.list_flatten(block["roster"]))
    atom_table = pa.table(
        {name: pc.list_flatten(block[name]) for name in ("holders", "atoms", "weights")}
    )
    atom_table = (
        atom_table.group_by(["holders", "atoms"], use_threads=False)
        .aggregate([("weights", "sum")])
        .sort_by("holders")
    )
    sorted_list_ids, atoms, weights = (
        atom_table[name].to_numpy() for name in ("holders", "atoms", "weights_sum")
    )

    doc_list_ids, offsets = flatten_list_array(doc_index["holders"])
    starts = np.searchsorted(sorted_list_ids, doc_list_ids)
    ends = np.searchsorted(sorted_list_ids, doc_list_ids, "right")
    docs = np.repeat(get_parent_indices(np.diff(offsets)), ends - starts)
    indices = concat_ranges(starts, ends - starts)
    n_shared = np.bincount(docs, weights[indices], len(doc_index))
    meets_threshold = (
        n_shared * threshold.denominator
        >= doc_index["size"].to_numpy() * threshold.numerator
    )[docs]
    docs = docs[meets_threshold]
    indices = indices[meets_threshold]
    indices = indices[np.lexsort((atoms[indices], docs))]

    offsets = sizes_to_offsets(np.bincount(docs, minlength=len(doc_index)))
    prefix_sums = sizes_to_offsets(weights[indices])
    suffix_sums = (prefix_sums[offsets[1:]][docs] - prefix_sums[:-1]).astype(np.int32)
    doc_atoms = doc_index.drop_columns("holders").append_column(
        "atoms", to_list_array(atoms[indices], offsets)
    )
    return doc_atoms.append_column("remaining", to_list_array(suffix_sums, offsets))
