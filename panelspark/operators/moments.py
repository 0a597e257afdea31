"""Compute means, sums of squares and cross products for many column pairs in a single pass.

Thirty columns make hundreds of pairs, which is too wide for Spark's generated aggregation code. Each task
therefore reduces its rows with matrix products, and Spark merges the tasks' partial moments.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelspark.functions.text import quoted

# A task flushes its partial moments once it exceeds this many pairs, which bounds its memory usage.
PAIRS_PER_TASK = 1_000_000


class _Moments(NamedTuple):
    """One matrix per statistic. Cell (i, j) covers the rows where columns a[i] and b[j] are both non-null."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    products: np.ndarray
    min_a: np.ndarray
    max_a: np.ndarray
    min_b: np.ndarray
    max_b: np.ndarray


def pairwise_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    against: Sequence[str] | None = None,
) -> DataFrame:
    """Compute moments per group, ``column_a`` in ``columns`` and ``column_b`` in ``against`` (default: ``columns``).

    Statistics cover the ``n_pairs`` rows where both values are non-null: ``mean_a``, ``mean_b``, the centred sums
    of squares ``squares_a`` and ``squares_b`` (exactly 0 for a constant column), and the centred sum of ``products``.
    """
    by, left_cols, right_cols = list(by), list(columns), list(against or columns)
    schema = StructType(
        [df.schema[name] for name in by]
        + [StructField(name, StringType()) for name in ("column_a", "column_b")]
        + [StructField(name, DoubleType()) for name in _Moments._fields]
    )
    aliases = {
        name: f"_value_{i}"
        for i, name in enumerate(dict.fromkeys(left_cols + right_cols))
    }

    def to_record_batch(key: tuple, moments: _Moments) -> pa.RecordBatch:
        name_arrays = [
            pa.array(np.repeat(left_cols, len(right_cols))),
            pa.array(np.tile(right_cols, len(left_cols))),
        ]
        moment_arrays = (
            pa.array(matrix.ravel(), from_pandas=True) for matrix in moments
        )
        arrays = [
            *(pa.repeat(key_value, moments.n.size) for key_value in key),
            *name_arrays,
            *moment_arrays,
        ]
        return pa.record_batch(arrays, names=schema.names)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials: dict[tuple, _Moments] = {}
        for batch in batches:
            data = {
                name: batch[alias].to_numpy(zero_copy_only=False)
                for name, alias in aliases.items()
            }
            for key, indices in _iter_groups(batch, by):
                moments = _compute_moments(
                    *(
                        np.stack([data[name][indices] for name in cols])
                        for cols in (left_cols, right_cols)
                    )
                )
                partials[key] = (
                    _merge(partials[key], moments) if key in partials else moments
                )
                if len(partials) * moments.n.size > PAIRS_PER_TASK:
                    yield from (to_record_batch(*item) for item in partials.items())
                    partials.clear()
        yield from (to_record_batch(*item) for item in partials.items())

    numeric_df = df.selectExpr(
        *map(quoted, by),
        *(f"double({quoted(c)}) AS {alias}" for c, alias in aliases.items()),
    )
    return _merge_partial_moments(
        numeric_df.mapInArrow(aggregate_partition, schema),
        [*by, "column_a", "column_b"],
    )


def _merge_partial_moments(
    partials_df: DataFrame, pair_keys: Sequence[str]
) -> DataFrame:
    """Merge partial moments around the overall means, avoiding the catastrophic cancellation of raw power sums."""
    pair_window = Window.partitionBy(*pair_keys)
    overall_means = {
        f"overall_{side}": F.try_divide(
            F.expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    squares_template = "if(min(min_{0}) < max(max_{0}), sum(squares_{0} + n * pow(mean_{0} - overall_{0}, 2)), 0)"
    return (
        partials_df.withColumns(overall_means)
        .groupBy(*pair_keys)
        .agg(
            F.expr("bigint(sum(n)) AS n_pairs"),
            *(F.max(f"overall_{side}").alias(f"mean_{side}") for side in "ab"),
            *(
                F.expr(squares_template.format(side)).alias(f"squares_{side}")
                for side in "ab"
            ),
            F.expr(
                "sum(products + n * (mean_a - overall_a) * (mean_b - overall_b)) AS products"
            ),
        )
    )


def _iter_groups(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    """Yield the key and row indices of each group in a batch."""
    if by:
        indexed_table = pa.table(batch.select(by)).append_column(
            "_row", pa.array(np.arange(batch.num_rows))
        )
        groups = indexed_table.group_by(by, use_threads=False).aggregate(
            [("_row", "list")]
        )
        for *key, indices in zip(*(groups[name] for name in [*by, "_row_list"])):
            yield tuple(key), indices.values.to_numpy()
    elif batch.num_rows:
        yield (), slice(None)


def _compute_moments(a: np.ndarray, b: np.ndarray) -> _Moments:
    """Compute the pairwise moments of two blocks, each with one column per matrix row and NaN for missing values."""
    (mask_a, centre_a, dev_a), (mask_b, centre_b, dev_b) = _centre_columns(
        a
    ), _centre_columns(b)
    n = mask_a @ mask_b.T
    shift_a = dev_a @ mask_b.T / np.maximum(n, 1)
    shift_b = mask_a @ dev_b.T / np.maximum(n, 1)
    return _Moments(
        n,
        centre_a + shift_a,
        centre_b.T + shift_b,
        dev_a**2 @ mask_b.T - n * shift_a**2,
        mask_a @ dev_b.T**2 - n * shift_b**2,
        dev_a @ dev_b.T - n * shift_a * shift_b,
        *_pairwise_min_max(a, mask_b),
        *(bound.T for bound in _pairwise_min_max(b, mask_a)),
    )


def _centre_columns(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's non-null mask, upper median (a centre robust to outliers) and deviations from it."""
    mask = ~np.isnan(block)
    median = np.take_along_axis(
        np.sort(block), mask.sum(axis=1, keepdims=True) // 2, axis=1
    )
    return (
        mask.astype(float),
        np.nan_to_num(median),
        np.where(mask, block - median, 0.0),
    )


def _pairwise_min_max(block: np.ndarray, other_mask: np.ndarray) -> list[np.ndarray]:
    """Return each column's min and max over the rows where each column of the other block is non-null."""
    bounds = []
    for ufunc in (np.fmin, np.fmax):
        bound = np.repeat(
            ufunc.reduce(block, axis=1, keepdims=True), len(other_mask), axis=1
        )
        for other_idx in np.flatnonzero(~other_mask.all(axis=1)):
            filtered_block = block.compress(other_mask[other_idx] > 0, axis=1)
            bound[:, other_idx] = ufunc.reduce(filtered_block, axis=1, initial=np.nan)
        bounds.append(bound)
    return bounds


def _merge(x: _Moments, y: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    y_fraction = y.n / np.maximum(x.n + y.n, 1)
    delta_a = y.mean_a - x.mean_a
    delta_b = y.mean_b - x.mean_b
    weight = x.n * y_fraction
    return _Moments(
        x.n + y.n,
        x.mean_a + delta_a * y_fraction,
        x.mean_b + delta_b * y_fraction,
        x.squares_a + y.squares_a + weight * delta_a**2,
        x.squares_b + y.squares_b + weight * delta_b**2,
        x.products + y.products + weight * delta_a * delta_b,
        np.fmin(x.min_a, y.min_a),
        np.fmax(x.max_a, y.max_a),
        np.fmin(x.min_b, y.min_b),
        np.fmax(x.max_b, y.max_b),
    )
