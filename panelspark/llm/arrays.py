"""Conversions between Arrow batches and flat NumPy arrays inside a task.

A list of lists is stored as ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the sizes of consecutive lists."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges into one array, where range ``i`` has ``sizes[i]`` elements and begins at ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + np.arange(
        0, step * offsets[-1], step
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows, each with at most ``max_bytes`` of ``text`` excluding its last row."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(find_run_offsets(starts // max_bytes)):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about two blocks, as each is copied several times on its way to Python."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 2 * BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def group_into_lists(
    key_name: str, key: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.Table:
    """Group by ``key`` and collect the other columns into lists, which are far cheaper to shuffle than tiny rows."""
    order = np.argsort(
        key.astype(np.min_scalar_type(key.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(key[order])
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({key_name: key[order[offsets[:-1]]], **list_columns})


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition that is sorted by integer keys."""
    current_key, group_batches = None, []
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(find_run_offsets(*key_columns)):
            key = [column[start] for column in key_columns]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            current_key = key
            group_batches.append(batch.slice(start, end - start))
    if group_batches:
        yield pa.Table.from_batches(group_batches)
