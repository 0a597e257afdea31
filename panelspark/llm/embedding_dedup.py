"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity of ``c`` equals a distance of ``sqrt(2 - 2c)``. Each hash table projects the
normalised vectors onto a few Gaussian directions and quantises each projection into intervals. Vectors with the same
intervals share a bucket, and pairs within a bucket are verified by exact cosine similarity, in tiles of bounded size.

There are many tables, and most vectors in a bucket are unrelated. To reduce shuffle size, only a short SimHash sketch
of each vector (the signs of additional projections; Charikar, 2002) is shuffled to its buckets. Full vectors are
joined in only where the sketches indicate a candidate pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from panelspark.llm.arrays import (
    flatten_list_array,
    concat_ranges,
    iter_sorted_groups,
    to_list_array,
)
from panelspark.llm.clusters import (
    GroupSalting,
    deduplicate_by_digest,
    repartition_by_tile,
    explode_salts,
    assign_clusters,
    find_tile_components,
)
from panelspark.llm.columns import quoted_col
from panelspark.llm.components import find_component_roots
from panelspark.llm.hashing import extend, mix64
from panelspark.workspace import materialize

# Target number of unrelated vectors per bucket, which determines the number of projections per table.
VECTORS_PER_BUCKET = 256
# Larger buckets are salted into slices of about this size, and each pair of slices forms a tile.
SLICE_VECTORS = 1024
# Interval width as a multiple of the maximum link distance. The paper recommends 4.
WIDTH_PER_RADIUS = 4.0
HASH_BATCH_SIZE = 1024
SKETCH_BITS = 256
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
SKETCH_FALSE_NEGATIVE_RATE = 0.01


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart share an interval of a random Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


@dataclass(frozen=True)
class StableHash:
    """``tables`` LSH functions, each combining ``directions`` projections quantised into intervals of ``width``.

    Two vectors are treated as unrelated if the Hamming distance between their sketches exceeds ``sketch_distance``.
    """

    tables: int
    directions: int
    width: float
    sketch_distance: int
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def for_recall(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "StableHash":
        """Choose enough projections to keep buckets small, and enough tables to reach ``recall`` at ``threshold``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = WIDTH_PER_RADIUS * radius
        min_directions = math.log(VECTORS_PER_BUCKET / max(n_vectors, 1)) / math.log(
            collision_probability(math.sqrt(2), width)
        )
        directions = max(2, math.ceil(min_directions))
        miss_rate = 1 - recall
        p_collision = collision_probability(radius, width) ** directions
        tables = math.ceil(
            math.log(miss_rate * (1 - SKETCH_FALSE_NEGATIVE_RATE))
            / math.log1p(-p_collision)
        )
        p_flip = math.acos(threshold) / math.pi
        bits = SKETCH_BITS
        binomial_pmf = [
            math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
            for n in range(bits, -1, -1)
        ]
        sketch_distance = bits - int(
            np.searchsorted(
                np.cumsum(binomial_pmf), miss_rate * SKETCH_FALSE_NEGATIVE_RATE
            )
        )
        return cls(tables, directions, width, sketch_distance, seed)

    def buckets_and_sketches(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bucket in every table, and its sketch packed into 64-bit words.

        The vectors and the projection matrix are quantised to a binary grid on which their product is exact, so
        bucket assignment is deterministic across machines and batches.
        """
        dimensions = unit_vectors.shape[1]
        n_projections = self.directions * self.tables
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            projection_matrix = _quantise(
                rng.normal(size=(dimensions, n_projections + SKETCH_BITS))
            )
            self._drawn[dimensions] = projection_matrix, rng.random(n_projections)
        projection_matrix, shifts = self._drawn[dimensions]
        bucket_projections, sketch_projections = np.hsplit(
            _quantise(unit_vectors) @ projection_matrix, [n_projections]
        )
        intervals = (
            np.floor(bucket_projections / self.width + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        buckets = np.full((len(unit_vectors), self.tables), dimensions, np.uint64)
        for direction_intervals in np.hsplit(intervals, self.directions):
            buckets = extend(buckets, direction_intervals)
        return mix64(buckets).view(np.int64), np.packbits(
            sketch_projections > 0, axis=1
        ).view(np.int64)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, and return one row per input row.

    The output columns are the id, ``n_links`` (the number of other rows directly linked to this one),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has that id). Pairs
    below the threshold are never linked. A pair exactly at the threshold is found with probability ``recall``
    regardless of table size, closer pairs with higher probability, and identical vectors always.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor are vectors of
    different lengths. Duplicate rows and rows with a null or duplicate id are processed like any other. A cluster
    whose ids are all null has a null ``component_id`` and is kept. Other columns are ignored regardless of their
    names, and an empty input gives an empty result.

    Counting the links in a group of near-duplicates takes time quadratic in the group size, but the work is
    distributed evenly and pairs are never materialised.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    members_df = materialize(_prepare_members(vectors, id_column, vector_column))
    nodes_df = materialize(deduplicate_by_digest(members_df, "vector"))
    hasher = StableHash.for_recall(nodes_df.count(), threshold, recall, seed)

    groups_df = _find_candidate_groups(
        _assign_lsh_buckets(nodes_df, hasher), hasher
    ).join(nodes_df.select("node", "copies", "vector"), "node")
    components_df = find_tile_components(
        groups_df,
        ["group"],
        lambda group: _find_links_in_group(group, hasher, threshold),
    )
    clustered_df = assign_clusters(members_df.drop("vector"), nodes_df, components_df)
    return clustered_df.select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.col("is_first").alias("kept"),
    )


def _prepare_members(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        quoted_col(id_column).alias("id"), quoted_col(vector_column).alias("vector")
    )
    if getattr(df.schema["vector"].dataType, "elementType", None) != FloatType():
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    digest_halves = [
        F.xxhash64(F.lit(half), "vector").alias(half) for half in ("upper", "lower")
    ]
    return df.withColumns(
        {"tiebreak": F.lit(0), "digest": F.when(is_valid, F.struct(*digest_halves))}
    )


def _assign_lsh_buckets(nodes_df: DataFrame, hasher: StableHash) -> DataFrame:
    """Return one row per ``node`` and hash ``table``, with the node's ``sketch`` and its ``bucket`` in that table."""

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(HASH_BATCH_SIZE)
        ):
            values, offsets = flatten_list_array(batch["vector"])
            lengths = np.diff(offsets)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                scaled, norms = _rescale_with_norms(
                    values[concat_ranges(offsets[rows], lengths[rows])].reshape(
                        -1, length
                    )
                )
                hashes = hasher.buckets_and_sketches(scaled / norms[:, None])
                list_arrays = [
                    to_list_array(
                        matrix.ravel(), np.arange(len(rows) + 1) * matrix.shape[1]
                    )
                    for matrix in hashes
                ]
                yield pa.record_batch(
                    [batch["node"].take(rows), *list_arrays],
                    ["node", "buckets", "sketch"],
                )

    schema = "node long, buckets array<long>, sketch array<long>"
    hashed_df = materialize(
        nodes_df.select("node", "vector").mapInArrow(hash_vectors, schema)
    )
    return hashed_df.select(
        "node", "sketch", F.posexplode("buckets").alias("table", "bucket")
    )


def _find_candidate_groups(buckets_df: DataFrame, hasher: StableHash) -> DataFrame:
    """Return the nodes with a similar sketch in some tile, labelled by their connected ``group`` in that tile.

    A group that occurs in several hash tables is deduplicated, keeping the first table.
    """

    def find_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, tile_keys):
            yield from _find_groups_in_tile(tile, hasher.sketch_distance)

    bucket_keys = ["bucket", "table"]
    tile_keys = ["bucket", "table", "low", "high"]
    tiles_df = GroupSalting(buckets_df, bucket_keys, F.lit(1 / SLICE_VECTORS)).assign(
        buckets_df, "slice"
    )
    tiles_df = tiles_df.withColumn("other", explode_salts())
    tiles_df = tiles_df.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    # Each tile of a salted bucket covers different pairs, so its groups must never be merged with those of other tiles.
    tiles_df = tiles_df.withColumn(
        "mark", F.when(F.col("slices") > 1, F.xxhash64(*tile_keys)).otherwise(0)
    )
    schema = "group long, node long, table int, low long, high long, slice long"
    groups_df = repartition_by_tile(
        tiles_df.drop("slices", "other"), tile_keys
    ).mapInArrow(find_groups, schema)
    return groups_df.groupBy("group", "node", "low", "high", "slice").agg(
        F.min("table").alias("table")
    )


def _split_tile_rows(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high slices, which may be the same slice."""
    slices = tile["slice"].to_numpy()
    return np.flatnonzero(slices == tile["low"][0].as_py()), np.flatnonzero(
        slices == tile["high"][0].as_py()
    )


def _extract_unique_pairs(
    is_close: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the pairs set in ``is_close``, counting each pair once."""
    left, right = np.nonzero(is_close)
    is_unique = (left < right) | (rows[0] != columns[0]) if len(left) else []
    return rows[left[is_unique]], columns[right[is_unique]]


def _find_groups_in_tile(tile: pa.Table, sketch_distance: int) -> list[pa.RecordBatch]:
    rows, columns = _split_tile_rows(tile)
    hamming_distances = np.zeros((len(rows), len(columns)), np.uint16)
    for words in (
        flatten_list_array(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1).T
    ):
        hamming_distances += np.bitwise_count(words[rows, None] ^ words[columns])
    left, right = _extract_unique_pairs(
        hamming_distances <= sketch_distance, rows, columns
    )
    if not len(left):
        return []
    roots = find_component_roots(len(tile), left, right)
    group_ids = tile["mark"].to_numpy().copy()
    np.add.at(group_ids, roots, mix64(tile["node"].to_numpy()).view(np.int64))
    grouped = tile.select(["node", "table", "low", "high", "slice"]).add_column(
        0, "group", pa.array(group_ids[roots])
    )
    return grouped.filter(np.bincount(roots)[roots] > 1).to_batches()


def _find_links_in_group(
    group: pa.Table, hasher: StableHash, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose cosine similarity meets ``threshold``, excluding those found by an earlier hash table."""
    scaled, norms = _rescale_with_norms(
        flatten_list_array(group["vector"])[0].reshape(len(group), -1)
    )
    rows, columns = _split_tile_rows(group)
    similarities = (
        scaled[rows] @ scaled[columns].T / np.outer(norms[rows], norms[columns])
    )
    left, right = _extract_unique_pairs(similarities >= threshold, rows, columns)
    if len(left):
        for buckets in hasher.buckets_and_sketches(scaled / norms[:, None])[0].T[
            : group["table"][0].as_py()
        ]:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
    return left, right


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64, scaled by powers of two to avoid overflow when squaring, and their L2 norms."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 2.0**20) / 2.0**20
