"""Keyed tables with upsert support, and idempotent appends."""

import json
import uuid
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators.columns import stack
from panelspark.operators.joins import lookup, max_salt_buckets
from panelspark.sources.files import SharedPath

# An existing layer is compacted into the new layer if its row count is at most this multiple of the new layer's.
COMPACTION_RATIO = 2

# Superseded layers are retained for this many more commits, since running queries may still be reading them.
RETAINED_COMMITS = 3


@dataclass(frozen=True)
class MergeRule:
    """Defines how incoming rows are merged with existing rows.

    With a ``version`` column, a row is only replaced by a higher version, so out-of-order and duplicate
    deliveries are safe. A batch without that column must have unique keys and always overwrites. ``write_once``
    columns are set only on insert, as is ``serial``, a unique surrogate key that the table generates.
    """

    key: str
    version: str | None = None
    write_once: tuple[str, ...] = ()
    serial: str | None = None

    def newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key. Map-side aggregation prevents skew from frequently updated keys."""
        if self.version not in changes.columns:
            return changes
        value_columns = [name for name in changes.columns if name != self.key]
        latest_df = changes.groupBy(self.key).agg(
            F.max_by(F.struct(*value_columns), self.version).alias("_row")
        )
        return latest_df.select(self.key, "_row.*")

    def updatable(self, changes: DataFrame) -> list[str]:
        return [
            name
            for name in changes.columns
            if name not in (self.key, self.serial, *self.write_once)
        ]


class KeyedTable(Protocol):
    """Storage-independent interface for a table with one row per key."""

    def upsert(self, changes: DataFrame) -> None:
        """Upsert atomically, creating the table if needed. Columns absent from ``changes`` keep their values."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


class _Layer(NamedTuple):
    folder: str
    rows: int


class _CommitState(NamedTuple):
    """Contents of a commit file: the schema, the layers (oldest first) and the highest serial in use."""

    schema: str
    layers: list[_Layer]
    last_serial: int


class ParquetTable:
    """A single-writer, merge-on-read keyed table on plain Parquet.

    An upsert writes the changed rows as a new *layer*, then a small commit file that lists the layers. A job
    that fails before committing leaves the table unchanged. Reads resolve each key to its row in the newest
    layer that contains it. Similarly sized layers are compacted on write, with parallelism that scales with
    their size, so both the layer count and write amplification grow logarithmically with the table size.
    """

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        self.spark, self.rule = spark, rule
        self._root = SharedPath(spark, path)
        self._commits = self._root / "commits"
        self._number = max(
            (int(name.removesuffix(".json")) for name in self._commits.names()),
            default=0,
        )
        self._own_folders: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def exists(self) -> bool:
        return self._state() is not None

    def read(self) -> DataFrame:
        """Return the current rows. The base layer holds most of them, so it is only anti-joined against newer keys."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"No table at {self._root}")
        base_df, *delta_dfs = self._scan(self.spark, state)
        if not delta_dfs:
            return base_df.drop("_layer")
        unchanged_df = base_df.drop("_layer").join(
            stack(delta_dfs).select(self.rule.key), self.rule.key, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(delta_dfs)).select(
            *base_df.columns[:-1]
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which must have unique keys."""
        if self.exists():
            raise FileExistsError(f"There already is a table at {self._root}")
        df = self._draw_serials(df, 0)
        self._add_layer(df, _CommitState(df.schema.toNullable().json(), [], 0))

    def upsert(self, changes: DataFrame) -> None:
        changes = self.rule.newest(changes)
        state = self._state()
        if state is None:
            self.create(changes)
            return
        changes = self._draw_serials(changes, state.last_serial).persist()
        try:
            self._apply(changes, state)
        finally:
            changes.unpersist()

    def expired_folders(self) -> list[str]:
        """List data folders that no retained commit references. They are safe to delete when no writer is running.

        A writer deletes its own layers once they expire, but never files left by another run.
        """
        self._state()
        retained_commits = range(
            max(1, self._number - RETAINED_COMMITS), self._number + 1
        )
        referenced = {
            layer.folder
            for commit_id in retained_commits
            for layer in self._read_commit(commit_id).layers
        }
        data_folders = (f"data/{name}" for name in (self._root / "data").names())
        return [
            f"{self._root}/{folder}"
            for folder in data_folders
            if folder not in referenced
        ]

    def _apply(self, changes: DataFrame, state: _CommitState) -> None:
        """Merge a batch into the table and commit. The key lookup shuffles existing rows only if the batch is large."""
        key = F.col(self.rule.key)
        key_bytes = F.sum(48 + F.coalesce(F.octet_length(key.cast("string")), F.lit(0)))
        n_rows, size_in_bytes, min_key, max_key = changes.agg(
            F.count("*"), key_bytes, F.min(key), F.max(key)
        ).first()
        if not n_rows:
            return
        layers = self._scan(changes.sparkSession, state)
        candidates_df = (
            stack(layers).where(key.between(min_key, max_key))
            if isinstance(min_key, int)
            else stack(layers)
        )
        existing_df = self._newest(
            [
                lookup(
                    candidates_df,
                    changes.select(key),
                    [self.rule.key],
                    "inner",
                    size_in_bytes,
                )
            ]
        )
        merged_df = self._merge(existing_df.select(*layers[0].columns[:-1]), changes)
        retained_layers = list(state.layers)

        while retained_layers and retained_layers[-1].rows <= COMPACTION_RATIO * n_rows:
            n_rows += retained_layers.pop().rows
        if layers_to_compact := layers[len(retained_layers) :]:
            merged_df = self._newest(
                [*layers_to_compact, merged_df.withColumn("_layer", F.lit(len(layers)))]
            )
        self._add_layer(merged_df, state._replace(layers=retained_layers))

    def _add_layer(self, df: DataFrame, state: _CommitState) -> None:
        """Write ``df`` as a new layer on top of the layers in ``state``, then commit."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._root}/{folder}")
        self._own_folders.add(folder)

        (written_df,) = self._scan(
            df.sparkSession, state._replace(layers=[_Layer(folder, 0)])
        )
        n_rows, max_serial = written_df.agg(
            F.count("*"), F.max(self.rule.serial or F.lit(0))
        ).first()
        new_state = _CommitState(
            state.schema,
            [*state.layers, _Layer(folder, n_rows)],
            max(state.last_serial, max_serial or 0),
        )
        self._commit_file(self._number + 1).create_text(json.dumps(new_state._asdict()))
        self._retire(self._own_folders - {layer.folder for layer in new_state.layers})

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        return (
            MergeRule(self.rule.key, version="_layer")
            .newest(stack(layers))
            .drop("_layer")
        )

    def _merge(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the full merged row for each key that ``changes`` inserts or updates."""
        key, version = self.rule.key, self.rule.version
        if unknown_columns := set(changes.columns) - set(existing_df.columns):
            raise ValueError(
                f"The table at {self._root} has no column {', '.join(sorted(unknown_columns))}"
            )
        updatable_columns = self.rule.updatable(changes)

        def merge_expr(name: str) -> str:
            if name not in changes.columns:
                return f"old.{name}"
            return (
                f"new.{name}"
                if name in updatable_columns
                else f"if(old.{key} IS NULL, new.{name}, old.{name})"
            )

        joined_df = changes.alias("new").join(
            existing_df.alias("old"), F.expr(f"old.{key} = new.{key}"), "left"
        )
        if version in changes.columns:
            joined_df = joined_df.where(
                f"old.{version} IS NULL OR new.{version} > old.{version}"
            )
        return joined_df.select(
            *(
                F.expr(merge_expr(field.name)).cast(field.dataType).alias(field.name)
                for field in existing_df.schema
            )
        )

    def _draw_serials(self, changes: DataFrame, last_serial: int) -> DataFrame:
        """Assign unique serials, interleaved across hash buckets. As with a database sequence, updates leave gaps."""
        if self.rule.serial is None or self.rule.serial in changes.columns:
            return changes
        n_buckets = max_salt_buckets(self.spark)
        bucket = F.pmod(F.xxhash64(self.rule.key), F.lit(n_buckets))
        row_index = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(self.rule.key))
            .cast("bigint")
            - 1
        )
        return changes.withColumn(
            self.rule.serial, last_serial + 1 + bucket + n_buckets * row_index
        )

    def _scan(self, spark: SparkSession, state: _CommitState) -> list[DataFrame]:
        """Return one DataFrame per layer, with the layer index in a trailing ``_layer`` column."""
        reader = spark.read.schema(StructType.fromJson(json.loads(state.schema)))
        layer_dfs = (
            reader.parquet(f"{self._root}/{layer.folder}") for layer in state.layers
        )
        return [
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        ]

    def _commit_file(self, commit_id: int) -> SharedPath:
        return self._commits / f"{commit_id:012d}.json"

    def _state(self) -> _CommitState | None:
        while self._commit_file(self._number + 1).exists():
            self._number += 1
        return self._read_commit(self._number) if self._number else None

    def _read_commit(self, commit_id: int) -> _CommitState:
        state = _CommitState(**json.loads(self._commit_file(commit_id).read_text()))
        return state._replace(layers=[_Layer(*layer) for layer in state.layers])

    def _retire(self, folders: set[str]) -> None:
        """Queue layers that this writer wrote and superseded for deletion, and delete those past retention."""
        self._own_folders -= folders
        self._replaced.append(folders)
        while len(self._replaced) > RETAINED_COMMITS:
            for folder in self._replaced.popleft():
                (self._root / folder).remove()


def append_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Append the rows whose keys are not yet in a partitioned Parquet table, and return the full table.

    Existing keys are read only from the top-level partitions present in ``df``, so a key must never change partition.
    """
    reader = df.sparkSession.read.schema(df.schema)
    partition_column = partition_by[0]
    new_df = df
    if SharedPath(df.sparkSession, path).exists():
        partition_values = [
            row[0] for row in df.select(partition_column).distinct().collect()
        ]
        existing_df = reader.parquet(path).where(
            F.col(partition_column).isin(partition_values)
        )
        new_df = df.join(existing_df.select(*keys), list(keys), "left_anti")
    new_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return reader.parquet(path).select(*df.columns)
