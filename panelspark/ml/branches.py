"""Grow a subtree in memory, after Spark has collocated its rows in one task."""

import numpy as np

from panelspark.ml.trees import LEAF, Tree

# A node with at most this many rows has fewer possible splits than a histogram has cells.
SMALL_NODE_ROWS = 8

# Nodes are searched in batches of about this many candidate splits, to fit in the CPU cache.
BATCH_CELLS = 1 << 17

_TINY = np.finfo(float).tiny


def grow_subtree(
    codes: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    bins: int,
    depth: int,
    min_leaf_rows: int,
) -> tuple[Tree, np.ndarray]:
    """Fit a tree to rows weighted by ``sample_counts``. Return it with the squared error reduction per predictor."""
    row_idx = np.flatnonzero(sample_counts)
    levels = []
    gains = np.zeros(len(codes))
    # A node's rows are not contiguous. A row-major layout fetches each in one read instead of one per predictor.
    sizes = np.array([len(row_idx)])
    row_major_codes = np.ascontiguousarray(codes.T)
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        weights = sample_counts.take(row_idx)
        values = labels.take(row_idx)
        counts = np.add.reduceat(weights, starts)
        means = np.add.reduceat(weights * values, starts) / counts
        residuals = weights * (values - means.repeat(sizes))
        is_splittable = (
            np.maximum.reduceat(values, starts) > np.minimum.reduceat(values, starts)
        ) & (len(levels) < depth)
        scales = np.where(
            is_splittable, 4 * np.add.reduceat(np.abs(residuals), starts), 1.0
        )
        # Scale residuals to sum to less than 0.5, so that one float encodes both a count and a residual sum.
        packed = weights + residuals / scales.repeat(sizes)

        predictors = np.full(len(sizes), LEAF, np.int32)
        thresholds = np.zeros(len(sizes), np.uint8)
        size_classes = np.minimum(sizes, SMALL_NODE_ROWS + 1)
        for size_class in np.unique(size_classes[is_splittable]).tolist():
            nodes = np.flatnonzero(is_splittable & (size_classes == size_class))
            batch_size = max(
                1,
                BATCH_CELLS
                // (
                    len(codes) * (bins if size_class > SMALL_NODE_ROWS else size_class)
                ),
            )
            for batch in np.split(nodes, range(batch_size, len(nodes), batch_size)):
                ends = np.cumsum(sizes[batch])
                positions = np.arange(ends[-1]) + np.repeat(
                    starts[batch] - ends + sizes[batch], sizes[batch]
                )
                split_args = (
                    row_major_codes.take(row_idx.take(positions), axis=0),
                    packed.take(positions),
                    counts[batch],
                    min_leaf_rows,
                )
                best_predictors, thresholds[batch], scores = (
                    _find_histogram_splits(*split_args, sizes[batch], bins)
                    if size_class > SMALL_NODE_ROWS
                    else _find_exact_splits(*split_args)
                )
                predictors[batch] = np.where(scores > 0, best_predictors, LEAF)
                gains += np.bincount(
                    best_predictors,
                    scores * counts[batch] * scales[batch] ** 2,
                    len(codes),
                )
        levels.append((predictors, thresholds, means))

        has_split = predictors != LEAF
        row_idx = row_idx[has_split.repeat(sizes)]
        sizes = sizes[has_split]
        goes_right = row_major_codes.take(
            row_idx * len(codes) + predictors[has_split].repeat(sizes)
        ) > thresholds[has_split].repeat(sizes)
        children = np.arange(0, 2 * len(sizes), 2).repeat(sizes) + goes_right
        # Downcast so that NumPy can use its linear-time radix sort, which handles integers of up to 16 bits.
        order = np.argsort(
            children.astype(np.min_scalar_type(2 * len(sizes))), kind="stable"
        )
        row_idx = row_idx.take(order)
        sizes = np.bincount(children)
    return Tree(*map(np.concatenate, zip(*levels)), len(levels) - 1), gains


def _compute_split_scores(
    left_sums: np.ndarray, counts: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Convert packed left-child sums, in place, to scores proportional to the split gains."""
    denominator = np.rint(left_sums)
    left_sums -= denominator
    left_sums *= left_sums
    denominator *= counts - denominator
    if min_leaf_rows > 1:
        denominator *= denominator >= np.where(
            counts >= 2 * min_leaf_rows,
            min_leaf_rows * (counts - min_leaf_rows),
            np.inf,
        )
    # Zero out invalid splits: squared sums are below 1, and the denominator is 0 if invalid and at least 1 otherwise.
    np.minimum(left_sums, denominator, out=left_sums)
    denominator += _TINY
    left_sums /= denominator
    return left_sums


def _find_histogram_splits(
    codes: np.ndarray,
    packed: np.ndarray,
    counts: np.ndarray,
    min_leaf_rows: int,
    sizes: np.ndarray,
    bins: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's best predictor, threshold and score over all bins. ``codes`` is (n_rows, n_predictors)."""
    n_nodes = len(counts)
    codes = np.ascontiguousarray(codes.T)
    nodes = np.arange(n_nodes, dtype=np.min_scalar_type(n_nodes * bins))
    left_sums = np.empty((bins, len(codes), n_nodes))
    for predictor, cell_idx in enumerate(
        codes * nodes.dtype.type(n_nodes) + np.repeat(nodes, sizes)
    ):
        left_sums[:, predictor] = np.bincount(cell_idx, packed, bins * n_nodes).reshape(
            bins, n_nodes
        )
    for threshold in range(1, bins - 1):
        left_sums[threshold] += left_sums[threshold - 1]
    scores = _compute_split_scores(
        left_sums[:-1], np.tile(counts, (len(codes), 1)), min_leaf_rows
    )
    best_predictors = scores.max(axis=0).argmax(axis=0)
    threshold_scores = scores[:, best_predictors, nodes]
    return (
        best_predictors,
        threshold_scores.argmax(axis=0),
        threshold_scores.max(axis=0),
    )


def _find_exact_splits(
    codes: np.ndarray, packed: np.ndarray, counts: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Find the best splits of small, equal-sized nodes by trying each row as a threshold. Each subset is scored once."""
    n_nodes = len(counts)
    nodes = np.arange(len(counts))
    codes = np.ascontiguousarray(
        codes.reshape(n_nodes, -1, codes.shape[1]).transpose(1, 2, 0)
    )
    subset_sums = np.zeros((1, n_nodes))
    subset_masks = np.zeros(codes.shape, np.uint8)
    for row in packed.reshape(n_nodes, -1).T:
        subset_sums = np.vstack([subset_sums, subset_sums + row])
    for row in codes[::-1]:
        subset_masks += subset_masks
        subset_masks += (row <= codes).view(np.uint8)
    scores = (
        _compute_split_scores(subset_sums, counts, min_leaf_rows)
        .T.ravel()
        .take(subset_masks + nodes * len(subset_sums))
    )
    best_predictors = scores.max(axis=0).argmax(axis=0)
    threshold_scores = scores[:, best_predictors, nodes]
    return (
        best_predictors,
        codes[threshold_scores.argmax(axis=0), best_predictors, nodes],
        threshold_scores.max(axis=0),
    )
