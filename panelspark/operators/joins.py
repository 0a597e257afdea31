"""Skew-aware joins that broadcast tables measured to be small and salt hot keys when a shuffle is required."""

from collections.abc import Callable, Sequence
from copy import copy
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from panelspark.functions.text import quoted
from panelspark.session import run_concurrently, shuffle_partitions
from panelspark.workspace import materialize

SUMMARY_ROWS = 20_000
BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS = 20_000
SAMPLES_PER_SALT_BUCKET = 100
BLOOM_FILTER_WORDS = 1 << 19

# Use more salt buckets than shuffle partitions, so that a few buckets hashing to one partition do not cause skew.
SALT_BUCKETS_PER_PARTITION = 8


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side values, such as a model's coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


class Summary:
    """A table of statistics that is computed once and then joined back onto the source rows.

    A table of up to ``max_rows`` rows (default ``SUMMARY_ROWS``) is collected to the driver and broadcast. A
    larger one is materialized to shared storage and joined like any other table.
    """

    def __init__(self, df: DataFrame, max_rows: int | None = None):
        max_rows = max_rows or SUMMARY_ROWS
        head = df.limit(max_rows + 1).toArrow()
        self.is_small = head.num_rows <= max_rows
        if self.is_small:
            # Non-nullable keys allow a plain equality hash join, which is much faster than a null-safe one.
            fields = [
                StructField(f.name, f.dataType, head[f.name].null_count > 0)
                for f in df.schema
            ]
            self._rows = df.sparkSession.createDataFrame(head, StructType(fields))
        else:
            self._rows = materialize(df)

    @property
    def table(self) -> DataFrame:
        """The statistics DataFrame. A small summary is coalesced to one partition to avoid downstream shuffles."""
        return self._rows.coalesce(1) if self.is_small else self._rows

    def is_empty(self) -> bool:
        return self._rows.isEmpty()

    def where(self, condition: str) -> "Summary":
        """Return a filtered summary without recomputing the statistics."""
        filtered = copy(self)
        filtered._rows = self._rows.where(condition)
        return filtered

    def attach_to(
        self, df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the statistics onto ``df``. The join is null-safe, matching how ``groupBy`` treats null keys."""
        if self.is_small:
            return _join(df, F.broadcast(self._rows), on, how)
        return lookup(df, self._rows, on, how)


def join_group_stats(
    df: DataFrame, statistics: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group statistics onto ``df``. With no join keys, add the single statistics row as literal columns."""
    if on:
        return Summary(statistics).attach_to(df, on, how)
    row = statistics.first()
    return df.withColumns(
        {f.name: F.lit(row[f.name]).cast(f.dataType) for f in statistics.schema}
    )


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    size_bytes: int | None = None,
    for_reuse: bool = False,
) -> DataFrame:
    """Join a dimension table of any size onto a DataFrame whose join keys may be skewed.

    Unless ``size_bytes`` is given, the dimension is scanned once to estimate its size, so it should be a stored
    table or a simple view of one. With ``for_reuse``, the result of a shuffle join is materialized so that
    later actions do not repeat the shuffle.
    """
    if (
        estimate_size_bytes(dimension) if size_bytes is None else size_bytes
    ) <= BROADCAST_BYTES:
        return _join(df, F.broadcast(dimension), on, how)
    joined_df = salted_join(df, dimension, on, how)
    return materialize(joined_df) if for_reuse else joined_df


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``other``, plus a few false positives, using a bounded-size broadcast Bloom filter."""
    key_hash = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"pmod({key_hash}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the maximum useful number of salt buckets per key on this cluster."""
    return SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    piece_rows: float | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> Summary:
    """Find keys too large for one task, with their estimated row count (``_rows``) and salt bucket count (``_pieces``).

    By default, a bucket holds a fraction of the average partition's rows, and at least ``HOT_KEY_ROWS``.
    Cluster size bounds the number of hot keys. They affect only partitioning, never results, so counts are
    estimated from a sample, as in Spark's range partitioning. With ``expand``, counts refer to the output of
    that row-wise transformation of ``df``, but only the sampled rows are expanded.
    """
    max_buckets = max_salt_buckets(df.sparkSession)
    min_rows = piece_rows or HOT_KEY_ROWS
    fraction = min(1.0, SAMPLES_PER_SALT_BUCKET / min_rows)
    sample_df = (
        expand(df.sample(fraction, seed=0))
        if expand
        else df.select(*keys).sample(fraction, seed=0)
    )
    per_key_and_total = sample_df.groupingSets([keys, []], *keys)
    counts_df = per_key_and_total.agg(
        (F.count("*") / fraction).alias("_rows"),
        (F.grouping_id() > 0).alias("_is_total"),
    )
    largest = Summary(
        counts_df.where(f"_rows > {min_rows}")
        .orderBy(F.desc("_rows"))
        .limit(max_buckets + 1),
        max_buckets + 1,
    )
    candidates = largest.where("NOT _is_total")
    if candidates.is_empty():
        return candidates
    piece_rows = piece_rows or max(
        min_rows, largest.where("_is_total").table.first()["_rows"] / max_buckets
    )
    n_buckets = F.least(F.ceil(F.col("_rows") / piece_rows), F.lit(max_buckets)).cast(
        "int"
    )
    return Summary(
        candidates.table.select(*keys, "_rows", n_buckets.alias("_pieces")).where(
            "_pieces > 1"
        ),
        max_buckets,
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    piece_rows: int | None = None,
    hot_summary: Summary | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Set ``piece_rows`` (rows per salt bucket) for high-fanout joins, where even a small key is expensive. The salt
    is a hash of the row, so partitioning is deterministic across task retries. Pass the result of ``hot_keys``
    as ``hot_summary`` to reuse it across several joins of the same table.
    """
    salted_df, replicated_df, salt_cols = _salt(
        df, other, on, hot_summary or hot_keys(df, on, piece_rows), "_salt"
    )
    return _join(salted_df, replicated_df.hint("merge"), [*on, *salt_cols], how).drop(
        *salt_cols
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], piece_rows: int
) -> DataFrame:
    """Inner join with skew on either or both sides, pairing each left salt bucket with each right one per key."""
    hot_key_jobs = (partial(hot_keys, side, on, piece_rows) for side in (left, right))
    hot_left, hot_right = run_concurrently(left.sparkSession, *hot_key_jobs)
    left, right, left_salts = _salt(left, right, on, hot_left, "_salt")
    right, left, right_salts = _salt(right, left, on, hot_right, "_other_salt")
    return _join(
        left, right.hint("merge"), [*on, *left_salts, *right_salts], "inner"
    ).drop(*left_salts, *right_salts)


def _salt(
    df: DataFrame, other: DataFrame, on: Sequence[str], hot_summary: Summary, name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot-key rows in ``df`` and replicate their matches in ``other`` per salt. Also return the salt columns."""
    if hot_summary.is_empty():
        return df, other, []
    n_buckets = F.coalesce("_pieces", F.lit(1))
    hash_cols = [
        F.col(quoted(c)).cast("string") if "map<" in dtype else F.col(quoted(c))
        for c, dtype in df.dtypes
    ]
    salted_df = hot_summary.attach_to(df, on).withColumn(
        name, F.pmod(F.xxhash64(*hash_cols), n_buckets)
    )
    replicated_df = hot_summary.attach_to(other, on).withColumn(
        name, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("_rows", "_pieces"),
        replicated_df.drop("_rows", "_pieces"),
        [name],
    )


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in on}
    operators = {
        key: "<=>" if left.schema[key].nullable and right.schema[key].nullable else "="
        for key in on
    }
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} {operators[key]} {quoted(aliases[key])}" for key in on
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in a hash table: per row, a header, 8 bytes per column and variable-length data."""
    row_bytes: Column = F.lit(32 + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.coalesce(
                4 * F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
