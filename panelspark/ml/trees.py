"""A regression tree over binned predictors, with histogram-based split finding for distributed training."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1

# Up to this many nodes, evaluating every split on every row is faster than traversing the tree for each row.
FEW_NODES = 255

# Limits on bundling predictors into a joint histogram: the maximum cell count and the minimum rows per cell.
MAX_JOINT_HISTOGRAM_CELLS = 1 << 15
ROWS_PER_CELL = 2


class Tree(NamedTuple):
    """Nodes in breadth-first order. A row goes right if its bin for the node's predictor exceeds the threshold."""

    predictors: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    depth: int

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        n_rows = codes.shape[1]
        is_split = self.predictors != LEAF
        left_children = np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
        )
        if 1 < len(is_split) <= FEW_NODES:
            leaves_by_node = dict(
                enumerate(np.arange(len(is_split), dtype=np.uint8)[:, None])
            )
            for node, left in zip(
                np.flatnonzero(is_split)[::-1].tolist(),
                left_children[is_split][::-1].tolist(),
            ):
                goes_right = (codes[self.predictors[node]] > self.cuts[node]).view(
                    np.uint8
                )
                left_leaves = leaves_by_node.pop(left)
                right_leaves = leaves_by_node.pop(left + 1)
                leaves_by_node[node] = left_leaves ^ goes_right * (
                    left_leaves ^ right_leaves
                )
            return leaves_by_node[0]
        offsets = np.where(is_split, self.predictors, 0).astype(np.intp) * n_rows
        thresholds = np.where(is_split, self.cuts, 255).astype(np.uint8)
        flat_codes = codes.ravel()
        rows = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.intp)
        for _ in range(self.depth):
            nodes = left_children.take(nodes) + (
                flat_codes.take(offsets.take(nodes) + rows) > thresholds.take(nodes)
            )
        return nodes

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(codes))


class Splits(NamedTuple):
    """Each node's best split, its gain (reduction in squared error), and its children's row counts and label sums."""

    predictors: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def round_for_exact_sum(values: np.ndarray, bound: float) -> np.ndarray:
    """Quantize values so that floating-point sums up to ``bound`` are exact, regardless of summation order."""
    step = math.ldexp(1.0, max(math.frexp(bound)[1] - 51, -1022))
    return np.rint(values / step) * step


def histograms(
    codes: np.ndarray,
    nodes: np.ndarray | int,
    n_nodes: int,
    bins: int,
    sums: np.ndarray,
    counts: np.ndarray | None,
) -> np.ndarray:
    """Aggregate ``counts`` (1 per row by default) and ``sums`` by node, predictor and bin."""
    hist = np.zeros((2, n_nodes, len(codes), bins))
    sizes = [int(max_bin) + 1 for max_bin in codes.max(axis=1, initial=0)]
    nodes = np.array(
        nodes,
        np.min_scalar_type(max(MAX_JOINT_HISTOGRAM_CELLS, n_nodes * bins)),
        ndmin=1,
    )
    for bundle in _bundle_features(
        sizes,
        min(MAX_JOINT_HISTOGRAM_CELLS, codes.shape[1] // ROWS_PER_CELL) // n_nodes,
    ):
        cell_ids, n_cells = nodes, n_nodes
        for predictor in bundle:
            cell_ids, n_cells = (
                cell_ids * sizes[predictor] + codes[predictor],
                n_cells * sizes[predictor],
            )
        cell_ids = cell_ids.astype(np.intp)
        joint = np.array(
            [np.bincount(cell_ids, weights, n_cells) for weights in (counts, sums)]
        )
        for predictor in bundle[:-1]:
            joint = joint.reshape(2, n_nodes, sizes[predictor], -1)
            hist[:, :, predictor, : sizes[predictor]], joint = np.einsum(
                "...i->...", joint
            ), joint.sum(axis=2)
        hist[:, :, bundle[-1], : sizes[bundle[-1]]] = joint.reshape(2, n_nodes, -1)
    return hist


def _bundle_features(sizes: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Bundle consecutive predictors into small joint histograms, so one scan gives each predictor's marginal."""
    bundle, n_cells = [], 1
    for predictor, size in enumerate(sizes):
        if bundle and n_cells * size > max_cells:
            yield bundle
            bundle, n_cells = [], 1
        bundle.append(predictor)
        n_cells *= size
    yield bundle


def find_best_splits(totals: np.ndarray, min_leaf_rows: int) -> Splits:
    """Pick each node's best split from the merged ``histograms``: the first on ties, or ``LEAF`` if none has a gain."""
    _, n_nodes, _, bins = totals.shape
    gains, counts, sums = _evaluate_splits(totals, min_leaf_rows)
    nodes = np.arange(n_nodes)
    best = gains.argmax(axis=1)
    predictors = np.where(gains[nodes, best] > 0, best // bins, LEAF)
    return Splits(
        predictors,
        best % bins,
        gains[nodes, best],
        counts[:, nodes, best].T,
        sums[:, nodes, best].T,
    )


def leading_splits(
    totals: np.ndarray, min_leaf_rows: int, n: int
) -> list[tuple[int, int]]:
    """Return the first node's top ``n`` splits by gain, as (predictor, threshold) pairs."""
    gains, _, _ = _evaluate_splits(totals, min_leaf_rows)
    return [
        divmod(split, totals.shape[3])
        for split in np.argsort(-gains[0], kind="stable")[:n].tolist()
    ]


def _evaluate_splits(totals: np.ndarray, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Compute the gain, and both children's row counts and label sums, for each node and candidate split."""
    left = np.cumsum(totals, axis=3)
    counts, sums = np.stack([left, left[..., -1:] - left], axis=1).reshape(
        2, 2, totals.shape[1], -1
    )
    means = sums / np.maximum(counts, 1)
    gains = (means[0] - means[1]) ** 2 * (
        counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1)
    )
    gains[np.minimum(*counts) < min_leaf_rows] = 0.0
    return gains, counts, sums
