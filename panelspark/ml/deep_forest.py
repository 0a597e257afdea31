"""Distributed training, storage and scoring for a random forest of deep trees.

Fully grown trees have about as many nodes as training rows, so they do not fit on one machine. Large nodes are split
using histograms aggregated across tasks. The rows of each smaller node are then shuffled to a single task, which grows
the full *subtree* and writes it to a table. Trees that reach a subtree through the same splits form a *tree group*
(the ``grove`` column) and share one shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import Vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.ml.binning import (
    BLOCK_SCHEMA,
    Block,
    assign_bins,
    merge_blocks,
    iter_records,
    to_binned_blocks,
)
from panelspark.ml.branches import grow_subtree
from panelspark.ml.training_set import TrainingSet
from panelspark.ml.trees import (
    LEAF,
    Tree,
    find_best_splits,
    histograms,
    round_for_exact_sum,
)
from panelspark.operators.joins import create_local_df
from panelspark.workspace import checkpoint, materialize, write_table

N_BINS = 32

# Approximate size limits for a subtree: number of cells (rows x predictors) and fraction of the training rows.
BRANCH_CELLS = 16_000_000
SUBTREE_FRACTION = 1 / 6

# Per-task memory budget for the histograms of one pass.
BYTES_PER_PASS = 64 << 20

_SUBTREE_SCHEMA = (
    "grove long, path array<long>, tree long, depth long, predictors binary, cuts binary, values binary, "
    "gains array<double>"
)
_SPLIT_SCHEMA = "node long, predictors long, cuts long, gains double, counts array<double>, sums array<double>"
_PARTIAL_PREDICTION_SCHEMA = "span long, grove long, places binary, votes binary"
_ROWS_PER_SPAN = 1 << 14
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(13)]) * 2**32

# Path from the root to a node, as flattened (predictor, threshold, side) triples. Side is 0 for left, 1 for right.
Path = tuple[int, ...]


def compute_bootstrap_weights(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Return each row's Poisson bootstrap count for a tree, derived from a hash so that all tasks agree."""
    hashes = ids.view(np.uint64) + np.random.SeedSequence([seed, tree]).generate_state(
        1, np.uint64
    )
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> 31) * np.uint64(multiplier)
    uniforms = (hashes >> 32).astype(np.uint32)
    counts = np.zeros(len(ids), np.uint8)
    for threshold in _POISSON_CDF.astype(np.uint32):
        counts += uniforms > threshold
    return counts.astype(float)


def fit_forest(
    training: TrainingSet,
    trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
    group_size: int,
    output: str,
) -> "DeepForest":
    """Fit each tree on a bootstrap sample of all rows, considering every predictor at each split."""
    borders, blocks = training.binned(N_BINS, seed)
    spark = blocks.sparkSession
    stats = training.extent
    n_features = len(borders)
    max_subtree_rows = min(BRANCH_CELLS / n_features, SUBTREE_FRACTION * stats.n)
    large_nodes = [((), tree) for tree in range(trees)]
    small_nodes = defaultdict(list)
    leaves = []
    gains = np.zeros((trees, n_features))
    while large_nodes:
        nodes_per_pass = max(1, BYTES_PER_PASS // (16 * n_features * N_BINS))
        nodes = sorted(large_nodes[:nodes_per_pass])
        large_nodes = large_nodes[nodes_per_pass:]
        for node, predictor, threshold, gain, counts, sums in _find_node_splits(
            training, nodes, min_leaf_rows, seed
        ):
            path, tree = nodes[node]
            if predictor == LEAF or len(path) == 3 * depth:
                leaves.append(
                    (path, tree, stats.label_centre + sum(sums) / max(sum(counts), 1))
                )
                continue
            gains[tree, predictor] += gain
            for side, count in enumerate(counts):
                if count > max_subtree_rows:
                    large_nodes.append(((*path, predictor, threshold, side), tree))
                else:
                    small_nodes[*path, predictor, threshold, side].append(tree)
    tree_groups = [
        (path, tree_ids)
        for path in sorted(small_nodes)
        for tree_ids in batched(sorted(small_nodes[path]), group_size)
    ]

    def grow_subtrees(key: tuple, packed_blocks: pa.Table) -> pa.Table:
        (path, tree_ids), block, records = (
            tree_groups[key[0].as_py()],
            Block.unpack(packed_blocks.to_pylist()),
            [],
        )
        codes, ids, labels = block.take(np.argsort(block.ids))
        for tree in tree_ids:
            weights = compute_bootstrap_weights(ids, tree, seed)
            subtree_and_gains = grow_subtree(
                codes, labels, weights, N_BINS, depth - len(path) // 3, min_leaf_rows
            )
            records.append(
                _serialise_subtree(key[0].as_py(), path, tree, *subtree_and_gains)
            )
        return pa.Table.from_pylist(records)

    group_blocks = _split_blocks_by_tree_group(
        blocks, {group_id: path for group_id, (path, _) in enumerate(tree_groups)}
    )
    num_partitions = _choose_num_partitions(
        blocks, stats.n * n_features * trees, len(tree_groups)
    )
    grown_df = (
        group_blocks.repartitionById(num_partitions, "grove")
        .groupBy("grove")
        .applyInArrow(grow_subtrees, _SUBTREE_SCHEMA)
    )
    leaf_records = [
        _serialise_subtree(
            group_id,
            path,
            tree,
            Tree(np.int32([LEAF]), np.uint8([0]), np.array([value]), 0),
            np.zeros(n_features),
        )
        for group_id, (path, tree, value) in enumerate(leaves, start=len(tree_groups))
    ]
    subtrees_df = materialize(
        grown_df.unionByName(
            create_local_df(
                spark,
                [tuple(record.values()) for record in leaf_records],
                _SUBTREE_SCHEMA,
            )
        )
    )
    sorted_gains = F.sort_array(F.collect_list("col"))
    grouped_gains = subtrees_df.select("tree", F.posexplode("gains")).groupBy(
        "tree", "pos"
    )
    for tree, predictor, gain in grouped_gains.agg(
        F.aggregate(sorted_gains, F.lit(0.0), lambda acc, x: acc + x)
    ).collect():
        gains[tree, predictor] += gain
    importances = sum(tree_gains / (tree_gains.sum() or 1.0) for tree_gains in gains)
    return DeepForest(subtrees_df)._set(
        borders=borders, shares=importances.tolist(), outputCol=output
    )


def _find_node_splits(
    training: TrainingSet,
    nodes: Sequence[tuple[Path, int]],
    min_leaf_rows: int,
    seed: int,
) -> list:
    """Find the best split for each ``(path, tree)`` node in a single pass. Only histograms are shuffled."""
    (borders, blocks), stats = training.binned(N_BINS, seed), training.extent
    shape = (2, 1, len(borders), N_BINS)
    centre = stats.label_centre
    bound = stats.label_mass

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(nodes), *shape))
        for block in merge_blocks(iter_records(batches)):
            centred = block._replace(
                labels=round_for_exact_sum(block.labels - centre, bound)
            )
            for total, (_, tree), node_block in zip(
                totals, nodes, _filter_by_paths(centred, [path for path, _ in nodes])
            ):
                weights = compute_bootstrap_weights(node_block.ids, tree, seed)
                total += histograms(
                    node_block.codes, 0, 1, N_BINS, weights * node_block.labels, weights
                )
        for node, total in enumerate(totals):
            yield pa.RecordBatch.from_pylist(
                [{"node": node, "totals": total.tobytes()}]
            )

    def select_best_split(key: tuple, parts: pa.Table) -> pa.Table:
        totals = sum(
            np.frombuffer(part.as_buffer()) for part in parts["totals"]
        ).reshape(shape)
        split = {
            name: values.tolist()
            for name, values in find_best_splits(totals, min_leaf_rows)
            ._asdict()
            .items()
        }
        return pa.table({"node": [key[0].as_py()], **split})

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    histograms_df = blocks.coalesce(parallelism).mapInArrow(
        build_histograms, "node long, totals binary"
    )
    return sorted(
        histograms_df.groupBy("node")
        .applyInArrow(select_best_split, _SPLIT_SCHEMA)
        .collect()
    )


def _filter_by_paths(block: Block, paths: Sequence[Path]) -> Iterator[Block]:
    """Yield the rows matching each path, reusing the results for any prefix shared with the previous path."""
    stack = [((), block)]
    for path in paths:
        stack = [
            (prefix, subset)
            for prefix, subset in stack
            if prefix == path[: len(prefix)]
        ]
        for end in range(3 * len(stack), len(path) + 1, 3):
            (predictor, threshold, side), subset = path[end - 3 : end], stack[-1][1]
            stack.append(
                (
                    path[:end],
                    subset.take(
                        np.flatnonzero((subset.codes[predictor] > threshold) == side)
                    ),
                )
            )
        yield stack[-1][1]


def _split_blocks_by_tree_group(
    blocks: DataFrame, paths: Mapping[int, Path]
) -> DataFrame:
    """Split each block into one sub-block per matching tree group, keyed by ``grove``."""
    group_ids = sorted(paths, key=paths.get)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in merge_blocks(iter_records(batches)):
            for group_id, subset in zip(
                group_ids,
                _filter_by_paths(block, [paths[group_id] for group_id in group_ids]),
            ):
                if len(subset.ids):
                    yield pa.RecordBatch.from_pylist(
                        [{"grove": np.int32(group_id), **subset.pack()}]
                    )

    return blocks.mapInArrow(split_blocks, f"grove int, {BLOCK_SCHEMA}")


def _choose_num_partitions(df: DataFrame, n_cells: int, n_groups: int) -> int:
    """Choose an explicit partition count. Groups are compute-heavy, so small partitions must not be coalesced."""
    return max(
        1,
        min(
            n_groups,
            max(
                2 * df.sparkSession.sparkContext.defaultParallelism,
                n_cells // (2 * BRANCH_CELLS),
            ),
        ),
    )


def _serialise_subtree(
    grove: int, path: Path, tree: int, subtree: Tree, gains: np.ndarray
) -> dict:
    return {
        "grove": grove,
        "path": list(path),
        "tree": tree,
        "depth": subtree.depth,
        "predictors": subtree.predictors.tobytes(),
        "cuts": subtree.cuts.tobytes(),
        "values": subtree.values[subtree.predictors == LEAF].tobytes(),
        "gains": gains.tolist(),
    }


def _deserialise_subtree(record: Mapping) -> Tree:
    predictors = np.frombuffer(record["predictors"], np.int32)
    values = np.zeros(len(predictors))
    values[predictors == LEAF] = np.frombuffer(record["values"])
    return Tree(
        predictors, np.frombuffer(record["cuts"], np.uint8), values, record["depth"]
    )


class DeepForest(Transformer, HasOutputCol, MLReadable, MLWritable):
    """Scores the ``features`` column of a batch DataFrame or micro-batch, adding the sum of the trees' predictions."""

    borders = Param(
        Params._dummy(), "borders", "the borders between the bins of each predictor"
    )
    shares = Param(
        Params._dummy(),
        "shares",
        "each predictor's share of the error removed, summed over the trees",
    )

    def __init__(self, subtrees_df: DataFrame | None = None):
        super().__init__()
        self.branches = subtrees_df

    @property
    def trees(self) -> list["StoredTree"]:
        depths = (
            self.branches.groupBy("tree")
            .agg(F.expr("max(depth + size(path) DIV 3)"))
            .collect()
        )
        borders = self.getOrDefault(self.borders)
        return [
            StoredTree(self.branches.where(f"tree = {tree}"), borders, depth)
            for tree, depth in sorted(depths)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Shuffle rows to their subtrees, sum the partial predictions by row ID range, and join them back."""
        borders = self.getOrDefault(self.borders)
        indexed_df = checkpoint(
            dataset.withColumn("_row", F.monotonically_increasing_id())
        )
        paths = {
            group_id: tuple(path)
            for group_id, path in self.branches.select("grove", "path")
            .distinct()
            .collect()
        }
        group_blocks = _split_blocks_by_tree_group(
            to_binned_blocks(
                indexed_df.selectExpr("features", "_row AS id", "0 AS label"), borders
            ),
            paths,
        )
        num_partitions = _choose_num_partitions(
            indexed_df,
            indexed_df.count()
            * len(borders)
            * self.branches.select("tree").distinct().count(),
            len(paths),
        )
        combined_df = self.branches.drop("path", "gains").unionByName(
            group_blocks, allowMissingColumns=True
        )
        combined_df = combined_df.repartitionById(
            num_partitions, F.col("grove").cast("int")
        )
        partials_df = combined_df.sortWithinPartitions(
            "grove", F.asc_nulls_last("tree")
        ).mapInArrow(_predict_partition, _PARTIAL_PREDICTION_SCHEMA)
        totals_df = partials_df.groupBy("span").applyInArrow(
            _sum_partial_predictions, "_row long, _votes double"
        )
        return indexed_df.join(
            totals_df.withColumnRenamed("_votes", self.getOutputCol()), "_row"
        ).drop("_row")

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)


def _predict_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each tree group's rows through its subtrees. The input must have a group's subtrees before its rows."""
    for group_id, records in groupby(iter_records(batches), itemgetter("grove")):
        for is_data, run in groupby(records, lambda record: record["tree"] is None):
            if not is_data:
                subtrees = [_deserialise_subtree(record) for record in run]
                continue
            for block in merge_blocks(run):
                order = np.argsort(block.ids, kind="stable")
                predictions = sum(subtree.predict(block.codes) for subtree in subtrees)[
                    order
                ]
                spans, starts = np.unique(
                    block.ids[order] // _ROWS_PER_SPAN, return_index=True
                )
                offsets = (block.ids[order] % _ROWS_PER_SPAN).astype(np.uint16)
                binary_columns = (
                    [chunk.tobytes() for chunk in np.split(values, starts[1:])]
                    for values in (offsets, predictions)
                )
                yield pa.record_batch(
                    [spans, [group_id] * len(spans), *binary_columns],
                    ["span", "grove", "places", "votes"],
                )


def _sum_partial_predictions(key: tuple, parts: pa.Table) -> pa.Table:
    columns = parts.sort_by("grove").to_pydict()
    offsets = np.frombuffer(b"".join(columns["places"]), np.uint16)
    unique_offsets = np.flatnonzero(np.bincount(offsets))
    totals = np.bincount(offsets, np.frombuffer(b"".join(columns["votes"])))
    return pa.table(
        {
            "_row": key[0].as_py() * _ROWS_PER_SPAN + unique_offsets,
            "_votes": totals[unique_offsets],
        }
    )


class StoredTree:
    """A single tree of a forest, for inspection. Its subtrees are collected lazily on the first prediction."""

    def __init__(
        self, subtrees_df: DataFrame, borders: Sequence[Sequence[float]], depth: int
    ):
        self._table = subtrees_df
        self._borders = borders
        self.depth = depth

    @cached_property
    def _branches(self) -> dict[Path, Tree]:
        return {
            tuple(record.path): _deserialise_subtree(record)
            for record in self._table.collect()
        }

    def predict(self, features: Vector) -> float:
        row = Block(
            assign_bins(pa.array([features.toArray()]), self._borders),
            np.zeros(1),
            np.zeros(1),
        )
        candidates = zip(
            self._branches.values(), _filter_by_paths(row, list(self._branches))
        )
        return next(
            subtree.predict(subset.codes).item()
            for subtree, subset in candidates
            if len(subset.ids)
        )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_table(self.instance.branches, f"{path}/branches")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> DeepForest:
        forest = super().load(path)
        forest.branches = self.sparkSession.read.parquet(f"{path}/branches")
        return forest
