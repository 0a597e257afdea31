"""Bin predictors and pack them into row blocks for the tree learners."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bin indices must fit in one byte.
MAX_BINS = 256
BLOCK_CELLS = 4_000_000
BLOCK_SCHEMA = "codes binary, ids binary, labels binary"

# As in MLlib, bin edges are estimated from a sample of this many rows, or the bin count squared if that is larger.
BIN_EDGE_SAMPLE_ROWS = 10_000


class Block(NamedTuple):
    """A block of rows: bin indices of shape (n_predictors, n_rows), unique row ids and labels."""

    codes: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def unpack(cls, records: Sequence[Mapping[str, bytes]]) -> "Block":
        """Deserialize ``BLOCK_SCHEMA`` records and concatenate them into one block."""
        ids = [np.frombuffer(record["ids"], np.int64) for record in records]
        codes = [
            np.frombuffer(record["codes"], np.uint8).reshape(-1, len(row_ids))
            for record, row_ids in zip(records, ids)
        ]
        return cls(
            np.hstack(codes),
            np.hstack(ids),
            np.hstack([np.frombuffer(record["labels"]) for record in records]),
        )

    def pack(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in zip(self._fields, self)}

    def take(self, indices: np.ndarray) -> "Block":
        return Block(*(values.take(indices, axis=-1) for values in self))


def compute_bin_edges(
    df: DataFrame, n_rows: int, n_predictors: int, bins: int, seed: int
) -> list[list[float]]:
    """Compute the edges of up to ``bins`` approximately equal-frequency bins for each predictor in ``features``."""
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"A predictor may have 2 to {MAX_BINS} bins")

    def compute_predictor_edges(value_counts: pa.Table) -> pa.Table:
        predictor, values, counts = (
            column.to_numpy() for column in value_counts.sort_by("value").columns
        )
        bin_edges = values[:-1] / 2 + values[1:] / 2
        if len(values) > bins:
            cum_counts = np.cumsum(counts)
            quantile_ranks = np.arange(1, bins)
            nearest_idx = np.searchsorted(
                (cum_counts[:-1] + cum_counts[1:]) / 2,
                quantile_ranks * cum_counts[-1] / bins,
                "right",
            )
            distinct_idx = (
                np.maximum.accumulate(nearest_idx - quantile_ranks) + quantile_ranks
            )
            bin_edges = bin_edges[distinct_idx[distinct_idx < len(bin_edges)]]
        return pa.table(
            {
                "predictor": predictor[:1],
                "borders": pa.array([bin_edges], pa.list_(pa.float64())),
            }
        )

    sample_df = df.sample(min(1.0, max(BIN_EDGE_SAMPLE_ROWS, bins**2) / n_rows), seed)
    exploded_df = sample_df.select(
        F.posexplode(vector_to_array("features")).alias("predictor", "value")
    )
    counts_by_predictor = (
        exploded_df.groupBy("predictor", "value").count().groupBy("predictor")
    )
    edges_by_predictor = dict(
        counts_by_predictor.applyInArrow(
            compute_predictor_edges, "predictor int, borders array<double>"
        ).collect()
    )
    return [edges_by_predictor.get(predictor, []) for predictor in range(n_predictors)]


def assign_bins(features: pa.Array, bin_edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return bin indices of shape (n_predictors, n_rows). A value equal to an edge falls in the lower bin."""
    values = features.flatten().to_numpy().reshape(-1, len(bin_edges)).T
    return np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, values)], np.uint8
    )


def to_binned_blocks(df: DataFrame, bin_edges: Sequence[Sequence[float]]) -> DataFrame:
    """Bin and pack rows of ``features``, ``id`` and ``label`` into ``BLOCK_SCHEMA`` records, without a shuffle."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            Block(
                assign_bins(features, bin_edges), ids.to_numpy(), labels.to_numpy()
            ).pack()
            for features, ids, labels in (
                batch.columns for batch in batches if batch.num_rows
            )
        )
        for block in merge_blocks(records):
            yield pa.RecordBatch.from_pylist([block.pack()])

    return df.select(
        vector_to_array("features"), "id", F.col("label").cast("double")
    ).mapInArrow(pack_partition, BLOCK_SCHEMA)


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the records of Arrow batches as dicts, converting one at a time because they are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def merge_blocks(records: Iterator[Mapping[str, bytes]]) -> Iterator[Block]:
    """Merge serialized records into blocks, flushing whenever the buffer reaches ``BLOCK_CELLS``."""
    buffer, n_cells = [], 0
    for record in records:
        buffer.append(record)
        n_cells += len(record["codes"])
        if n_cells >= BLOCK_CELLS:
            yield Block.unpack(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield Block.unpack(buffer)
