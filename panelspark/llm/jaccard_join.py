"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

1. ``shared_ngrams`` sorts every n-gram set by one global order, rarest first.
2. Equivalent sets, such as duplicates or one template with different serial numbers, are collapsed into one node.
3. Each node is indexed in one trie of bounded size. A MinHash assigns its bucket (``family``) so that similar
   sets share tries, and large buckets are split across several tries.
4. Prefix filtering: two similar sets must share an atom in their prefixes. Each node is therefore routed as a
   probe only to the tries that contain one of its prefix atoms, and traverses them (``prefix_tree``).

Each pair is compared once, in the trie that indexes the smaller set. Nothing is capped or sampled. N-grams are
compared by hash, so the result is exact except for hash collisions.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import flatten_list_array, small_batches
from panelspark.llm.clusters import (
    GroupSalting,
    deduplicate_by_digest,
    explode_salts,
    assign_clusters,
    find_tile_components,
)
from panelspark.llm.columns import row_hash, quoted_col, sanitize_text
from panelspark.llm.prefix_tree import OrderedSets, PrefixTree
from panelspark.llm.shared_ngrams import NGRAM_ID_BITS, build_ordered_sets
from panelspark.operators.joins import lookup, salted_join
from panelspark.workspace import materialize

# Approximate limits on the number of sets and atoms in a trie, and in each batch of probes sent to it.
TILE_SETS = 1024
ATOMS_PER_TILE = 1 << 19


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose n-gram Jaccard similarity is at least ``threshold``, returning one row per input row.

    The output columns are the id, ``n_shingles`` (the set size), ``component_id`` (the smallest id in the
    connected component, including the row's own) and ``n_links`` (the number of other rows directly linked to it).

    Words are split on ASCII whitespace, and A-Z are lowercased. Texts are never truncated. A text with fewer than
    ``n`` words forms a single n-gram; null or blank texts are never linked. The threshold is inclusive.
    Duplicate rows and rows with a null or duplicate id are treated as regular documents; a cluster with only
    null ids has a null ``component_id``. Other columns are ignored regardless of their names, and empty input
    produces an empty result.

    Counting every link is quadratic in the size of a near-duplicate group, although the work is evenly
    distributed. ``drop_near_duplicates`` does not need the counts and avoids this cost.
    """
    clustered = _cluster_documents(
        docs, threshold, n, id_column, text_column, count_links=True
    )
    return clustered.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per ``jaccard_join`` cluster, preserving all columns regardless of their names.

    The row with the smallest id is kept. Null ids sort last, ties are broken by row hash, and exact duplicates are
    reduced to one row. Rows without words belong to no cluster and are all kept. Empty input produces an empty result.
    """
    clustered = _cluster_documents(
        docs, threshold, n, id_column, text_column, count_links=False
    ).where("n_links > 0")
    duplicate_keys = (
        clustered.groupBy("id", "tiebreak", "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"))
    keyed = docs.select(
        quoted_col(id_column).alias("id"),
        row_hash(docs).alias("tiebreak"),
        F.struct("*").alias("row"),
    )
    flagged = lookup(keyed, duplicate_keys, ["id", "tiebreak"])
    deduplicated = flagged.where("is_first IS NULL")
    if not duplicate_keys.where("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("is_first").dropDuplicates(["id", "tiebreak"])
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame,
    min_similarity: float,
    n: int,
    id_column: str,
    text_column: str,
    count_links: bool,
):
    if not 0 < min_similarity <= 1 or n < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and n must be at least 1."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = docs.select(
        quoted_col(id_column), row_hash(docs), sanitize_text(text_column)
    ).toDF("id", "tiebreak", "text")
    with small_batches(docs.sparkSession):
        members = materialize(
            build_ordered_sets(texts, n, threshold).withColumn(
                "digest", _dedup_digest(threshold)
            )
        )
    nodes = materialize(
        deduplicate_by_digest(members, "size", "atoms", "remaining").withColumn(
            "family", _minhash_family(threshold)
        )
    )

    sets = nodes.select(
        "node",
        "copies",
        "family",
        "size",
        "atoms",
        "remaining",
        F.lit(False).alias("is_settled"),
    )
    links = (
        _find_all_links(sets, threshold)
        if count_links
        else _find_spanning_links(sets, threshold)
    )
    return assign_clusters(members.drop("atoms", "remaining"), nodes, links)


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _meets_threshold_for_equal_size(overlap: Column, threshold: Fraction) -> Column:
    return _meets_threshold(overlap, F.col("size"), F.col("size"), threshold)


def _meets_threshold_for_subset(overlap: Column, threshold: Fraction) -> Column:
    return _meets_threshold(overlap, F.col("size"), overlap, threshold)


def _is_indexable(threshold: Fraction) -> Column:
    """Return whether a set has enough shared n-grams to match a set of equal or larger size."""
    return _meets_threshold_for_equal_size(F.get("remaining", 0), threshold)


def _dedup_digest(threshold: Fraction) -> Column:
    """Return a digest that is equal for sets with the same size and atoms, if those atoms alone meet the threshold."""
    content = F.concat_ws(" ", "size", F.col("atoms").cast("string"))
    unique_id = F.monotonically_increasing_id().cast("string")
    return F.when(
        F.size("atoms") > 0,
        F.unhex(F.md5(F.when(_is_indexable(threshold), content).otherwise(unique_id))),
    )


def _suffix_weight_after(position: Column) -> Column:
    return F.coalesce(F.get("remaining", position + 1), F.lit(0))


def _weight_at(position: Column) -> Column:
    return F.get("remaining", position) - _suffix_weight_after(position)


def _minhash_family(threshold: Fraction) -> Column:
    """Compute a weighted MinHash of a set, skipping the rarest atoms, where near-duplicates differ most."""

    def hash_atom(atom: Column, position: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(atom), 11) + 1) / float(1 << 53)
        candidate = F.struct(
            (-F.log(uniform) / _weight_at(position)).alias("draw"), atom.alias("atom")
        )
        return F.when(
            ~_meets_threshold_for_subset(_suffix_weight_after(position), threshold),
            candidate,
        )

    return F.array_min(F.transform("atoms", hash_atom))["atom"]


def _tile_load() -> Column:
    """Return the fraction of a tile's capacity that a set uses."""
    return F.least(
        F.greatest(F.lit(1 / TILE_SETS), F.size("atoms") / ATOMS_PER_TILE), F.lit(1.0)
    )


def _find_all_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all links, except those between two ``is_settled`` sets in the same family."""
    indexed = sets.where(_is_indexable(threshold))
    indexed = (
        GroupSalting(indexed, ["family"], _tile_load())
        .assign(indexed, "trie")
        .drop("slices")
    )
    return _probe_tries(
        indexed,
        sets,
        _route_probes(indexed, sets, threshold),
        threshold,
        only_larger=True,
    )


def _route_probes(
    indexed: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Route each set to the tries that may contain a smaller match, filtering on their possible first common atom."""

    def explode_prefix(predicate) -> Column:
        return F.inline(
            F.filter(
                F.arrays_zip("atoms", "remaining"),
                lambda x: predicate(x["remaining"], threshold),
            )
        )

    sort_key = F.struct("size", "node")
    prefix_index = indexed.select(
        "family",
        "trie",
        "size",
        "node",
        explode_prefix(_meets_threshold_for_equal_size),
    )
    prefix_index = prefix_index.groupBy("atoms", "family").agg(
        F.min(sort_key).alias("least"),
        F.max("remaining").alias("most_remaining"),
        F.collect_set("trie").alias("tries"),
    )
    skipped_family = F.when(F.col("is_settled"), F.col("family")).alias("skipped")
    probes = sets.select(
        "node",
        "size",
        _tile_load().alias("load"),
        skipped_family,
        explode_prefix(_meets_threshold_for_subset),
    )
    is_candidate = _meets_threshold(
        F.least("remaining", "most_remaining"),
        F.col("size"),
        F.col("least.size"),
        threshold,
    )
    candidates = salted_join(probes, prefix_index, ["atoms"], "inner")
    candidates = candidates.where(
        is_candidate
        & (F.col("least") < sort_key)
        & ~F.col("skipped").eqNullSafe(F.col("family"))
    )
    tries = F.array_distinct(F.flatten(F.collect_set("tries"))).alias("tries")
    routes = candidates.groupBy("node", "family").agg(
        F.max("load").alias("load"), tries
    )
    return materialize(
        routes.select("node", "load", "family", F.explode("tries").alias("trie"))
    )


def _probe_tries(
    indexed: DataFrame,
    sets: DataFrame,
    routes: DataFrame,
    threshold: Fraction,
    only_larger: bool,
) -> DataFrame:
    """Co-locate each trie with its probes and search it. Hot tries are rebuilt for each probe batch (``wave``)."""
    trie_keys = ["family", "trie"]
    set_columns = ["node", "copies", "size", "atoms", "remaining"]
    salting = GroupSalting(routes, trie_keys, F.col("load"))
    probes = salting.assign(routes, "wave").join(sets.select(*set_columns), "node")
    probed_sets = salting.assign(
        indexed.join(routes.select(*trie_keys).distinct(), trie_keys, "left_semi"),
        "wave",
    )
    tiles = probed_sets.select(
        *trie_keys,
        explode_salts().alias("wave"),
        *set_columns,
        F.lit(False).alias("is_probe"),
    )
    tiles = tiles.unionByName(
        probes.select(*trie_keys, "wave", *set_columns, F.lit(True).alias("is_probe"))
    )
    return find_tile_components(
        tiles,
        [*trie_keys, "wave"],
        lambda tile: _find_links_in_tile(tile, threshold, only_larger),
    )


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction, only_larger: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Link indexed sets to similar probes other than themselves; ``only_larger`` requires a greater (size, node)."""
    (atoms, offsets), (remaining, _) = flatten_list_array(
        tile["atoms"]
    ), flatten_list_array(tile["remaining"])
    next_remaining = np.roll(remaining, -1)
    next_remaining[offsets[1:] - 1] = 0
    sizes, nodes, is_probe = (
        tile[name].to_numpy() for name in ("size", "node", "is_probe")
    )
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    tree = PrefixTree(
        OrderedSets(atoms, remaining - next_remaining, offsets, sizes),
        np.flatnonzero(~is_probe),
    )
    for row, probes in tree.similar(np.flatnonzero(is_probe), threshold):
        order_diff = np.where(
            sizes[probes] == sizes[row],
            nodes[probes] - nodes[row],
            sizes[probes] - sizes[row],
        )
        matches = probes[order_diff > 0 if only_larger else order_diff != 0]
        left.append(np.full(len(matches), row))
        right.append(matches)
    return np.concatenate(left), np.concatenate(right)


def _find_spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find a subset of the links that yields the same connected components as all links.

    Each large family is first compared with its most representative set. Sets that match it are marked
    ``is_settled``: they are already in the same cluster, so they need not be compared with each other.
    """
    salting = GroupSalting(sets, ["family"], _tile_load())
    if salting.cuts_nothing():
        return _find_all_links(sets, threshold)
    large_families = (
        salting.assign(sets, "trie")
        .where("slices > 1")
        .drop("slices")
        .withColumn("trie", F.lit(0))
    )
    frequency_scores = F.transform(
        "atoms",
        lambda atom, position: F.shiftright(atom, NGRAM_ID_BITS) * _weight_at(position),
    )
    mean_score = F.aggregate(
        frequency_scores, F.lit(0.0), lambda acc, x: acc + x
    ) / F.col("size")
    representatives = large_families.groupBy("family").agg(
        F.max_by(F.struct("*"), F.struct(mean_score, "node")).alias("leader")
    )
    routes = large_families.select("node", _tile_load().alias("load"), "family", "trie")
    representative_links = _probe_tries(
        representatives.select("leader.*"), sets, routes, threshold, only_larger=False
    )

    matched_nodes = representative_links.select(
        "node", F.lit(True).alias("is_settled")
    ).distinct()
    flagged = (
        sets.drop("is_settled")
        .join(matched_nodes, "node", "left")
        .fillna({"is_settled": False})
    )
    flagged = materialize(
        flagged.withColumn("family", F.xxhash64("family", "is_settled"))
    )
    return representative_links.unionByName(_find_all_links(flagged, threshold))
