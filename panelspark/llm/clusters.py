"""Shared steps of near-duplicate detection: collapse exact duplicates, find edges per tile and assign clusters.

A *member* is an input row with an ``id``, a ``tiebreak`` and a ``digest``. Members with the same digest match
each other and have the same neighbours, so a single *node* represents them all. A null digest marks a member
that cannot match anything. A *tile* is a group of nodes small enough to search in one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import iter_sorted_groups
from panelspark.llm.components import connected_components, find_component_roots
from panelspark.operators.joins import Summary, salted_join
from panelspark.session import shuffle_partitions
from panelspark.workspace import materialize

TILES_PER_BATCH = 256

LinkFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class GroupSalting:
    """Salts skewed groups: a group whose total ``load`` exceeds 1 is split into ``ceil(sum(load))`` buckets."""

    def __init__(self, df: DataFrame, keys: Sequence[str], load: Column):
        self._keys = keys
        self._crowded = Summary(
            df.groupBy(*keys)
            .agg(F.ceil(F.sum(load)).alias("slices"))
            .where("slices > 1")
        )

    def cuts_nothing(self) -> bool:
        return self._crowded.is_empty()

    def assign(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add ``slices``, the bucket count of each row's group, and ``salt_column``, the bucket its node hashes to."""
        with_counts_df = self._crowded.attach_to(df, self._keys).fillna({"slices": 1})
        return with_counts_df.withColumn(
            salt_column, F.pmod(F.xxhash64("node", F.lit(salt_column)), F.col("slices"))
        )


def explode_salts() -> Column:
    """Replicate each row from ``GroupSalting.assign`` once per salt value of its group."""
    return F.explode(F.sequence(F.lit(0), F.col("slices") - 1))


def deduplicate_by_digest(members: DataFrame, *content_columns: str) -> DataFrame:
    """Return one row per digest with a ``node`` id, its count of ``copies``, its ``first`` member and its content.

    Node ids are stable only after the result has been materialised.
    """
    content_aggs = [F.any_value(name).alias(name) for name in content_columns]
    nodes = members.where("digest IS NOT NULL").groupBy("digest")
    nodes = nodes.agg(
        F.count("*").alias("copies"),
        F.min(_member_sort_key()).alias("first"),
        *content_aggs
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def repartition_by_tile(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate and sort each tile's rows. The explicit count stops AQE coalescing small but CPU-heavy partitions."""
    return tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *keys
    ).sortWithinPartitions(*keys, "node")


def find_tile_components(
    tiles: DataFrame, keys: Sequence[str], find_edges: LinkFinder
) -> DataFrame:
    """Search each tile and materialise every matched ``node`` with its tile-local ``n_links`` and component ``root``.

    ``find_edges`` returns the row indices of both endpoints of each edge in a tile. The edges never leave the
    task, so the result is no larger than the input, however dense the graph is.
    """

    def summarise_tile(tile: pa.Table) -> np.ndarray:
        left, right = find_edges(tile)
        if not len(left):
            return np.empty((3, 0), np.int64)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        size = len(tile)
        n_links = (
            np.bincount(left, copies[right], size)
            + np.bincount(right, copies[left], size)
        ).astype(np.int64)
        return np.stack(
            [nodes, nodes[find_component_roots(size, left, right)], n_links]
        )[:, n_links > 0]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summaries in batched(
            map(summarise_tile, iter_sorted_groups(batches, keys)), TILES_PER_BATCH
        ):
            yield pa.record_batch(
                list(np.hstack(summaries)), ["node", "root", "n_links"]
            )

    return materialize(
        repartition_by_tile(tiles, keys).mapInArrow(
            search_partition, "node long, root long, n_links long"
        )
    )


def assign_clusters(
    members: DataFrame, nodes: DataFrame, tile_components: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``is_first``, which flags each cluster's first member.

    ``component_id`` is the smallest id in the cluster. Null ids sort last, and ``tiebreak`` orders equal ids.
    """
    roots = connected_components(
        tile_components.where("node != root").select("node", "root")
    )
    node_dfs = [
        nodes.select(
            "node",
            "digest",
            "first",
            (F.col("copies") - 1).alias("n_links"),
            F.col("node").alias("root"),
        ),
        tile_components.select("node", "n_links"),
        roots,
    ]
    per_node = (
        node_dfs[0]
        .unionByName(node_dfs[1], True)
        .unionByName(node_dfs[2], True)
        .groupBy("node")
    )
    min_aggs = [F.min(name).alias(name) for name in ("digest", "first", "root")]
    per_node = materialize(
        per_node.agg(F.sum("n_links").alias("n_links"), *min_aggs).drop("node")
    )
    representatives = per_node.groupBy("root").agg(F.min("first").alias("first"))
    labels = salted_join(
        per_node.drop("first"), representatives, ["root"], "inner"
    ).drop("root")

    labelled_df = salted_join(
        members.where("digest IS NOT NULL"), labels, ["digest"], "inner"
    )
    no_digest_df = members.where("digest IS NULL").withColumns(
        {"n_links": F.lit(0).cast("long"), "first": _member_sort_key()}
    )
    cluster_columns = {
        "component_id": F.col("first.id"),
        "is_first": F.col("first") == _member_sort_key(),
    }
    return (
        labelled_df.unionByName(no_digest_df)
        .withColumns(cluster_columns)
        .drop("first", "digest")
    )


def _member_sort_key() -> Column:
    return F.struct(F.col("id").isNull().alias("has_no_id"), "id", "tiebreak")
