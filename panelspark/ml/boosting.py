"""Gradient boosting with squared error loss, on data that stays binned and cached across all rounds.

Each tree level takes one pass over the data, in which tasks aggregate histograms. There are thousands of short
passes, so they run on an RDD to avoid query planning overhead. The first two levels usually share a pass.
"""

import gc
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelspark.ml.binning import Block, assign_bins
from panelspark.ml.training_set import MAX_CELLS_PER_TASK, TrainingSet
from panelspark.ml.trees import (
    LEAF,
    Tree,
    find_best_splits,
    histograms,
    leading_splits,
    round_for_exact_sum,
)
from panelspark.session import preserialize_function

# Below this many cells, task startup takes longer than the pass itself.
MIN_CELLS_PER_TASK = 1_000_000
CHUNK_ROWS = 1 << 16

# Above this many partitions, histograms are merged on the executors with treeReduce.
MOST_PARTS = 32
CHECKPOINT_ROUNDS = 10

# Each candidate root split doubles the number of histograms in a tree's first pass.
N_ROOT_CANDIDATES = 3

# A task result in this size range fills only one full TCP segment, so the remainder waits 40 ms for a delayed ACK.
SLOW_RESULT_SIZE_RANGE = range(63 << 10, 144 << 10)

# PySpark compresses the serialized storage levels, which would force decompression on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class BoostedModel(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Scores ``features`` in a batch or streaming DataFrame, appending the sum of the trees' predictions."""

    borders = Param(
        Params._dummy(), "borders", "the borders between the bins of each predictor"
    )
    trees = Param(
        Params._dummy(), "trees", "each tree's predictors, cuts, values and depth"
    )
    gains = Param(
        Params._dummy(),
        "gains",
        "the squared training error that each predictor removes",
    )
    errors = Param(
        Params._dummy(), "errors", "the mean squared training error after each tree"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = self.getOrDefault(self.borders)
        trees = [
            Tree(np.int32(predictors), np.uint8(thresholds), np.array(values), depth)
            for predictors, thresholds, values, depth in self.getOrDefault(self.trees)
        ]

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            codes = assign_bins(features, bin_edges)
            return pa.array(sum(tree.predict(codes) for tree in trees))

        return dataset.withColumn(
            self.getOutputCol(), predict(vector_to_array("features"))
        )


def fit_boosted_trees(
    training_set: TrainingSet,
    rounds: int,
    rate: float,
    depth: int,
    min_leaf_rows: int,
    bins: int,
    seed: int,
    output: str,
) -> BoostedModel:
    """Fit each tree to the residuals of the previous ones. The learning ``rate`` scales every tree but the first."""
    (bin_edges, blocks_df), stats = training_set.binned(bins, seed), training_set.extent
    trees = []
    gains = np.zeros(len(bin_edges))
    errors = []
    root_candidates = []
    histogram_fn = preserialize_function(
        partial(_compute_partition_histograms, bins, stats.label_mass)
    )
    rdd = previous_rdd = _build_residual_chunks(
        blocks_df, stats.n * len(bin_edges), stats.label_centre
    ).persist(CACHE_LEVEL)
    try:
        for round_idx in range(rounds):
            step = rate if trees else 1.0
            tree, tree_gains, error, root_candidates = _grow(
                rdd, histogram_fn, depth, min_leaf_rows, step, root_candidates
            )
            if previous_rdd is not rdd:
                previous_rdd.unpersist()
            trees.append(tree._replace(values=step * tree.values))
            gains += step * (2 - step) * tree_gains
            errors.append(error)
            previous_rdd, rdd = rdd, rdd.map(
                partial(_update_residuals, trees[-1])
            ).persist(CACHE_LEVEL)
            if round_idx % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
                rdd.checkpoint()
        errors.append(rdd.map(lambda chunk: np.square(chunk[1]).sum()).sum())
    finally:
        previous_rdd.unpersist()
        rdd.unpersist()
    trees[0] = trees[0]._replace(values=trees[0].values + stats.label_centre)
    return BoostedModel()._set(
        borders=bin_edges,
        trees=[[np.asarray(field).tolist() for field in tree] for tree in trees],
        gains=gains.tolist(),
        errors=[float(error) / stats.n for error in errors[1:]],
        outputCol=output,
    )


def _build_residual_chunks(
    blocks_df: DataFrame, n_cells: int, label_centre: float
) -> RDD:
    """Build an RDD of (bin indices, residuals) chunks, partitioned evenly across cores to avoid straggler tasks."""
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(2, n_cells // MIN_CELLS_PER_TASK),
        n_cores * math.ceil(n_cells / n_cores / (4 * MAX_CELLS_PER_TASK)),
    )

    def split_rows(
        codes: np.ndarray, residuals: np.ndarray, parts: int
    ) -> Iterator[tuple]:
        return zip(
            map(np.ascontiguousarray, np.array_split(codes, parts, axis=1)),
            np.array_split(residuals, parts),
        )

    def split_across_partitions(record: Row) -> Iterator[tuple]:
        block = Block.unpack([record])
        return enumerate(
            split_rows(block.codes, block.labels - label_centre, n_partitions)
        )

    def rechunk_partition(chunks: Iterator[tuple]) -> Iterator[tuple]:
        codes, residuals = map(np.hstack, zip(*chunks))
        return split_rows(codes, residuals, len(residuals) // CHUNK_ROWS + 1)

    return (
        blocks_df.rdd.flatMap(split_across_partitions)
        .partitionBy(n_partitions, int)
        .values()
        .mapPartitions(rechunk_partition)
    )


def _update_residuals(tree: Tree, chunk: tuple) -> tuple:
    codes, residuals = chunk
    return codes, residuals - tree.predict(codes)


def _grow(
    rows: RDD,
    count: Callable,
    depth: int,
    min_leaf_rows: int,
    step: float,
    root_candidates: list[tuple[int, int]],
) -> tuple[Tree, np.ndarray, float, list[tuple[int, int]]]:
    """Fit a tree to the residuals. Return it, its gain per predictor, the prior squared error and new root candidates.

    The new candidates are the most likely root splits of the next tree, after subtracting ``step`` times this one.
    Root histograms are computed separately for each side of each candidate, which saves the second pass if the best
    split is among them. The candidates never affect the fitted tree.
    """

    def aggregate_histograms(tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, float]:
        # Pass the tree as a plain tuple to avoid serializing its class definition.
        partials = rows.mapPartitions(partial(count, tuple(tree), nodes))
        return (
            partials.treeReduce(_merge_histograms)
            if rows.getNumPartitions() > MOST_PARTS
            else _merge_histograms(*partials.collect())
        )

    tree, level_nodes = Tree(
        np.int32([LEAF]), np.uint8([0]), np.zeros(1), 0
    ), np.arange(1)
    candidate_hists, error = aggregate_histograms(
        *_build_oblivious_tree(root_candidates)
    )
    root_hist = totals = candidate_hists.sum(axis=1, keepdims=True)
    tree.values[0], gains = totals[1, 0, 0].sum() / totals[0, 0, 0].sum(), np.zeros(
        totals.shape[2]
    )
    prediction_sums = tree.values[0] * root_hist[0, 0]
    while tree.depth < depth:
        splits = find_best_splits(totals, min_leaf_rows)
        if not (has_split := splits.predictors != LEAF).any():
            break
        tree.predictors[level_nodes], tree.cuts[level_nodes] = (
            splits.predictors,
            splits.cuts,
        )
        gains += np.bincount(
            splits.predictors[has_split], splits.gains[has_split], len(gains)
        )
        means = (splits.sums[has_split] / splits.counts[has_split]).ravel()
        deltas = means - tree.values[level_nodes[has_split]].repeat(2)
        level_nodes = len(tree.values) + np.arange(len(means))
        new_leaves = (
            np.full(len(means), LEAF, np.int32),
            np.zeros(len(means), np.uint8),
            means,
        )
        tree = Tree(*map(np.append, tree, new_leaves), tree.depth + 1)
        if tree.depth < depth:
            # Histogram subtraction: aggregate only the smaller sibling and derive the other from the parent.
            left_children = np.arange(0, len(means), 2)
            smaller_side = splits.counts[has_split].argmin(axis=1)
            if (
                tree.depth == 1
                and (root_split := (tree.predictors[0], tree.cuts[0]))
                in root_candidates
            ):
                sides = (
                    np.arange(candidate_hists.shape[1])
                    >> root_candidates.index(root_split)
                    & 1
                )
                smaller_hists = candidate_hists[:, sides == smaller_side].sum(
                    axis=1, keepdims=True
                )
            else:
                smaller_hists, _ = aggregate_histograms(
                    tree, level_nodes[left_children + smaller_side]
                )
            totals = np.repeat(totals[:, has_split] - smaller_hists, 2, axis=1)
            totals[:, left_children + smaller_side] = smaller_hists
            prediction_sums += np.einsum("n,npb->pb", deltas, totals[0])
    root_hist[1] -= step * prediction_sums
    return (
        tree,
        gains,
        error,
        leading_splits(root_hist, min_leaf_rows, N_ROOT_CANDIDATES if depth > 1 else 0),
    )


def _build_oblivious_tree(splits: list[tuple[int, int]]) -> tuple[Tree, np.ndarray]:
    """Return a tree with one split per level, and its leaves. Bit ``i`` of a leaf's position is its side of split ``i``."""
    predictors, thresholds = np.repeat(
        [*splits[::-1], (LEAF, 0)], 2 ** np.arange(len(splits) + 1), axis=0
    ).T
    tree = Tree(
        np.int32(predictors),
        np.uint8(thresholds),
        np.zeros(len(thresholds)),
        len(splits),
    )
    return tree, np.flatnonzero(predictors == LEAF)


def _compute_partition_histograms(
    bins: int,
    sum_bound: float,
    parts: tuple,
    nodes: np.ndarray,
    chunks: Iterator[tuple],
) -> Iterator[tuple]:
    """Yield one partition's histograms for the given tree nodes, and the sum of squared residuals in those nodes."""
    _freeze_gc_once()
    tree = Tree(*parts)
    node_to_slot = np.full(len(tree.values), -1, np.min_scalar_type(-len(nodes)))
    totals = 0.0
    error = 0.0
    node_to_slot[nodes] = np.arange(len(nodes))
    for codes, residuals in chunks:
        row_slots = 0
        if tree.depth:
            row_slots = node_to_slot.take(tree.leaves(codes))
            if len(row_idx := np.flatnonzero(row_slots >= 0)) < len(residuals):
                codes, residuals, row_slots = (
                    values.take(row_idx, axis=-1)
                    for values in (codes, residuals, row_slots)
                )
        totals += histograms(
            codes,
            row_slots,
            len(nodes),
            bins,
            round_for_exact_sum(residuals, sum_bound),
            None,
        )
        error += np.square(residuals).sum()
    yield _pad_task_result(totals, error)


def _pad_task_result(
    totals: np.ndarray, error: float
) -> tuple[np.ndarray, float, bytes]:
    """Pad a task result whose size falls in ``SLOW_RESULT_SIZE_RANGE`` to avoid the delayed ACK stall."""
    return (
        totals,
        error,
        bytes(
            SLOW_RESULT_SIZE_RANGE.stop - totals.nbytes
            if totals.nbytes in SLOW_RESULT_SIZE_RANGE
            else 0
        ),
    )


def _freeze_gc_once() -> None:
    """Exclude loaded modules from the worker's GC run after each task, which can take as long as a short pass."""
    # Some interpreters start with a few hundred objects frozen.
    if gc.get_freeze_count() < 1000:
        gc.freeze()


def _merge_histograms(*parts: tuple) -> tuple:
    return sum(part[0] for part in parts), sum(part[1] for part in parts)
