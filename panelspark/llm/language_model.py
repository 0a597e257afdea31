"""Word n-gram language model with counts stored in a log-frequency Bloom filter.

Training counts all n-grams in one shuffle and builds the filter in shards, partitioned by hash range.
Scoring broadcasts the shards and does map-side lookups. If the model is too large to broadcast, it stays on the
executors and the n-grams of each block of texts are shuffled to it instead. Both strategies give the same scores.

Texts are split into words on ASCII whitespace, A-Z are lowercased, and an end-of-sequence (EOS) token is
appended. The EOS token also serves as the context of the first word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.arrays import (
    sizes_to_offsets,
    group_into_lists,
    flatten_list_array,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
    to_list_array,
)
from panelspark.llm.bloom import LogFrequencyFilter
from panelspark.llm.columns import (
    count_text_bytes,
    sanitize_text,
    select_id_and_text,
    get_column_type,
)
from panelspark.llm.hashing import GOLDEN_GAMMA, extend, hash_words, hash_to_bucket
from panelspark.llm.shared_bytes import SharedBytes
from panelspark.session import repartition_small_scan
from panelspark.workspace import materialize

SHARD_TEXT_BYTES = 8 << 20
MIN_SHARDS = 16
BROADCAST_BYTES = 256 << 20
BROADCAST_CHUNK_BYTES = 8 << 20

SHARD_ARRAY_COLUMNS = ("bits", "tokens", "counts")
END = GOLDEN_GAMMA


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each n-gram order with the next lower one, down to add-half unigram probabilities.

    An order's interpolation weight is ``weight * c / (c + prior)``, where ``c`` is its context count. An unseen
    context therefore backs off entirely to the lower order.
    """

    weight: float = 0.5
    prior: float = 50.0

    def __post_init__(self):
        if not (0 <= self.weight < 1 and self.prior > 0):
            raise ValueError(
                "The weight must be at least 0 and below 1, and the prior positive."
            )

    def interpolate(
        self, lower: np.ndarray, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        return lower + self.weight * (counts - context_counts * lower) / (
            context_counts + self.prior
        )


@dataclass(frozen=True)
class ModelMetadata:
    """Model settings and training corpus statistics, without the shard data."""

    order: int
    filter: LogFrequencyFilter
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_distinct_tokens: int

    def add_half(self, counts: np.ndarray) -> np.ndarray:
        """Return add-half smoothed probabilities for token counts, reserving mass for one unknown token."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct_tokens + 1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds each ``shard``'s filter ``bits``, sorted ``tokens`` and exact ``counts``."""

    summary: ModelMetadata
    shards: DataFrame


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bloom: LogFrequencyFilter = LogFrequencyFilter(),
    text_column: str = "text",
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, without truncation or pruning.

    Null texts are treated as empty and contain only the EOS token. Duplicate rows are counted each time, and other
    columns are ignored. A model trained on empty input has an empty vocabulary and scores every text as 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    n_shards = max(
        MIN_SHARDS, ceil(max(1, order - 1) * count_text_bytes(texts) / SHARD_TEXT_BYTES)
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            keys, counts = np.unique(
                _NgramKeys(block["text"], order).all_keys(), return_counts=True
            )
            columns = {"keys": keys.view(np.int64), "counts": counts.astype(np.int32)}
            yield from group_into_lists(
                "shard", hash_to_bucket(keys, n_shards), columns
            ).to_batches()

    def build_shard(group: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            flatten_list_array(group["keys"])[0].view(np.uint64), return_inverse=True
        )
        counts = np.bincount(
            key_indices, flatten_list_array(group["counts"])[0]
        ).astype(np.uint64)
        is_unigram = keys & 1 == 1
        arrays = {
            "bits": bloom.build(keys, counts),
            "tokens": keys[is_unigram],
            "counts": counts[is_unigram],
        }
        totals = {
            "n_bytes": sum(array.nbytes for array in arrays.values()),
            "n_tokens": int(arrays["counts"].sum()),
            "n_distinct": len(arrays["tokens"]),
        }
        serialized = {
            name: array.astype("<u8").tobytes() for name, array in arrays.items()
        }
        return pa.Table.from_pylist(
            [{"shard": group["shard"][0].as_py(), **serialized, **totals}]
        )

    partial_counts = repartition_small_scan(texts).mapInArrow(
        count_ngrams, "shard long, keys array<long>, counts array<int>"
    )
    schema = "shard long, bits binary, tokens binary, counts binary, n_bytes long, n_tokens long, n_distinct long"
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, schema)
    )
    totals = shards.agg(
        F.sum("n_bytes"), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    metadata = ModelMetadata(order, bloom, n_shards, *(total or 0 for total in totals))
    return LanguageModel(metadata, shards.select("shard", *SHARD_ARRAY_COLUMNS))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each input row.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under exact
    add-half unigram probabilities, a baseline for measuring the effect of word order. ``n_known`` counts the
    tokens seen in training. The model is broadcast if its size is at most ``broadcast_bytes``.

    Null texts are treated as empty and have one token. Rows are scored independently, so null or duplicate ids
    and duplicate rows have no effect. Other columns are ignored regardless of their names, and empty input
    produces an empty result.
    """
    texts = repartition_small_scan(select_id_and_text(docs, id_column, text_column))
    scorer = _NgramScorer(model.summary, smoothing)
    schema = f"id {get_column_type(texts, 'id')}, n_tokens long, n_known long, base_score double, score double"
    score_fn = (
        _score_with_broadcast
        if model.summary.n_bytes <= broadcast_bytes
        else _score_with_shuffle
    )
    return score_fn(texts, model.shards, scorer, schema).withColumnRenamed(
        "id", id_column
    )


class _NgramKeys:
    """Hash keys of the n-grams ending at each token in a batch of texts. Only unigrams have odd keys."""

    def __init__(self, texts: pa.Array, order: int):
        word_hashes, offsets = hash_words(texts)
        self.sizes = np.diff(offsets) + 1
        self.keys = [np.insert(word_hashes, offsets[1:], END) | 1]
        while len(self.keys) < order:
            self.keys.append(extend(np.roll(self.keys[-1], 1), self.keys[0]) >> 1 << 1)
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        self.fits = [positions >= length - 2 for length in range(1, order + 1)]

    def all_keys(self) -> np.ndarray:
        """Return the keys grouped by n-gram order, excluding n-grams that cross a document boundary."""
        return np.concatenate([keys[mask] for keys, mask in zip(self.keys, self.fits)])


@dataclass(frozen=True)
class _NgramScorer:
    summary: ModelMetadata
    smoothing: Smoothing

    def look_up(
        self, shards: Mapping[int, Mapping[str, bytes]], keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Bloom filter count estimates and exact unigram counts. ``keys`` must be grouped by shard."""
        estimates = np.zeros(len(keys))
        exact_counts = np.zeros(len(keys))
        shard_ids = hash_to_bucket(keys, self.summary.n_shards)
        for start, end in pairwise(find_run_offsets(shard_ids)):
            if shard := shards.get(shard_ids[start]):
                bits, tokens, counts = (
                    np.frombuffer(shard[name], "<u8") for name in SHARD_ARRAY_COLUMNS
                )
                estimates[start:end] = self.summary.filter.counts(bits, keys[start:end])
                if len(tokens):
                    unigram_indices = start + np.flatnonzero(keys[start:end] & 1)
                    positions = np.searchsorted(tokens[:-1], keys[unigram_indices])
                    exact_counts[unigram_indices] = np.where(
                        tokens[positions] == keys[unigram_indices], counts[positions], 0
                    )
        return estimates, exact_counts

    def score(self, block: pa.RecordBatch, lookup_fn) -> pa.RecordBatch:
        """Score a block. Capping each n-gram's count at its sub-n-grams' counts removes many filter false positives."""
        ngrams = _NgramKeys(block["text"], self.summary.order)
        keys, key_indices = np.unique(ngrams.all_keys(), return_inverse=True)
        estimates, exact_counts = lookup_fn(keys)
        unigram_indices, *higher_order_indices = np.split(
            key_indices, np.cumsum([mask.sum() for mask in ngrams.fits])[:-1]
        )
        capped_counts = estimates[unigram_indices]
        probs = np.minimum(self.summary.add_half(capped_counts), 1.0)
        for key_indices, mask in zip(higher_order_indices, ngrams.fits[1:]):
            context_counts = np.roll(capped_counts, 1) * mask
            counts = np.zeros(len(mask))
            counts[mask] = estimates[key_indices]
            capped_counts = np.minimum(
                counts, np.minimum(context_counts, capped_counts)
            )
            probs = self.smoothing.interpolate(probs, capped_counts, context_counts)
        per_token = {
            "n_known": (exact_counts[unigram_indices] > 0).astype(np.int64),
            "base_score": np.log10(
                self.summary.add_half(exact_counts[unigram_indices])
            ),
            "score": np.log10(probs),
        }
        sums = {
            name: np.add.reduceat(values, sizes_to_offsets(ngrams.sizes)[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch({"id": block["id"], "n_tokens": ngrams.sizes, **sums})


def _score_with_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: _NgramScorer, schema: str
) -> DataFrame:
    """Score texts against a broadcast model. Scores are materialized eagerly so that the model can be released."""
    broadcasts = list(_broadcast_shard_chunks(shards))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_shards = defaultdict(dict)
        for broadcast, manifest in broadcasts:
            data = broadcast.view()
            for shard_id, name, byte_range in manifest:
                local_shards[shard_id][name] = data[byte_range]
        for block in split_text_batches(batches):
            yield scorer.score(block, lambda keys: scorer.look_up(local_shards, keys))

    try:
        return materialize(texts.mapInArrow(score_batches, schema))
    finally:
        for broadcast, _ in broadcasts:
            broadcast.destroy()


def _broadcast_shard_chunks(
    shards: DataFrame,
) -> Iterator[tuple[SharedBytes, list[tuple[int, str, slice]]]]:
    """Broadcast shards in chunks to bound Python driver memory, yielding each with a manifest of its byte ranges."""
    data, manifest = bytearray(), []
    for row in shards.toLocalIterator():
        for name in SHARD_ARRAY_COLUMNS:
            manifest.append(
                (row.shard, name, slice(len(data), len(data) + len(row[name])))
            )
            data += row[name]
        if len(data) >= BROADCAST_CHUNK_BYTES:
            yield SharedBytes(shards.sparkSession, data), manifest
            data, manifest = bytearray(), []
    yield SharedBytes(shards.sparkSession, data), manifest


def _score_with_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _NgramScorer, schema: str
) -> DataFrame:
    """Score texts by shuffling their n-gram lookups to the shards.

    Each block deduplicates its n-grams first, so even the most frequent word is not a hot key. If the input is
    larger than the shards were sized for, the lookups are salted (``wave``) across replicas of the shards.
    """
    response_schema = StructType.fromDDL(
        "block long, shard long, estimates array<double>, exact array<double>"
    )
    response_arrow_schema = to_arrow_schema(response_schema)

    def assign_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            yield block.set_column(2, "block", pa.repeat(block["block"][0], len(block)))

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(
            _NgramKeys(block["text"].combine_chunks(), scorer.summary.order).all_keys()
        )
        keys = keys[find_run_offsets(keys)[:-1]]
        block_requests = group_into_lists(
            "shard",
            hash_to_bucket(keys, scorer.summary.n_shards),
            {"keys": keys.view(np.int64)},
        )
        return block_requests.append_column(
            "block", pa.repeat(block["block"][0], len(block_requests))
        )

    def look_up_counts(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, offsets = flatten_list_array(shard_requests["keys"])
        counts = scorer.look_up(
            {row["shard"]: row for row in shard.to_pylist()}, keys.view(np.uint64)
        )
        count_columns = [to_list_array(values, offsets) for values in counts]
        return pa.table(
            [shard_requests["block"], shard_requests["shard"], *count_columns],
            schema=response_arrow_schema,
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        in_key_order = block_responses.sort_by("shard")
        counts = [
            flatten_list_array(in_key_order[name])[0] for name in ("estimates", "exact")
        ]
        return pa.table(
            scorer.score(block.combine_chunks().to_batches()[0], lambda keys: counts)
        )

    numbered = texts.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(
        numbered.mapInArrow(
            assign_block_ids,
            f"id {get_column_type(texts, 'id')}, text string, block long",
        )
    )
    n_salts = max(
        1, ceil(count_text_bytes(blocks) / (SHARD_TEXT_BYTES * scorer.summary.n_shards))
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard long, keys array<long>, block long"
    )
    requests = requests.withColumn(
        "wave", F.pmod(F.hash("block"), F.lit(n_salts))
    ).groupBy("shard", "wave")
    replicas = shards.withColumn(
        "wave", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    ).groupBy("shard", "wave")
    responses = requests.cogroup(replicas).applyInArrow(look_up_counts, response_schema)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
