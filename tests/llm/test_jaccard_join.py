import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelspark.llm import jaccard_join as join_module
from panelspark.llm import shared_ngrams
from panelspark.llm.arrays import sizes_to_offsets
from panelspark.llm.components import connected_components
from panelspark.llm.hashing import hash_words
from panelspark.llm.jaccard_join import drop_near_duplicates, jaccard_join
from panelspark.llm.prefix_tree import OrderedSets, PrefixTree
from tests.llm.support import (
    clusters,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def shingles(text, n):
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)}
        if words
        else set()
    )


def brute_force_dedup(rows, threshold=Fraction(3, 4), n=5):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], n) for row in rows]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    edges = [
        (i, j)
        for i, j, overlap, total in pairs
        if overlap and overlap >= threshold * (total - overlap)
    ]
    return [
        (id_, len(s), root, degree)
        for id_, s, (degree, root) in zip(ids, sets, clusters(ids, edges))
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice([f"edit{seed}", "the", ""])
    return " ".join(words)


def build_corpus():
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    window_words = generate_text(3, 400).split()
    texts = [apply_random_edits(base, seed, seed % 7) for seed in range(150)]
    texts += [f"{boilerplate} serial {i}" for i in range(30)] + [
        generate_text(4, 90)
    ] * 20
    texts += [
        f"{generate_text(seed, seed % 40)} {boilerplate}" for seed in range(100, 160)
    ]
    texts += [
        " ".join(window_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        None,
        "",
        " \n",
        None,
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        "x " * 50,
        "x " * 9,
    ]
    texts += [
        generate_text(5, 60_000),
        apply_random_edits(generate_text(5, 60_000), 0, 1000),
        apply_random_edits(generate_text(5, 60_000), 1, 4000),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))
    return rows + [
        rows[0],
        rows[0],
        (None, base),
        (None, "no id"),
        (None, "no id"),
        (rows[5][0], "same id"),
        (7, None),
    ]


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits to force many blocks, shards, prefix trees and processing rounds."""
    monkeypatch.setattr(join_module, "TILE_SETS", 16)
    monkeypatch.setattr(shared_ngrams, "BLOCK_TEXT_BYTES", 5_000)
    monkeypatch.setattr(shared_ngrams, "SHARD_TEXT_BYTES", 50_000)


def test_jaccard_join_matches_brute_force(spark):
    rows = build_corpus()

    assert_rows_equal(
        jaccard_join(with_clashing_columns(create_documents_df(spark, rows))),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize(("threshold", "n"), [(Fraction(3, 4), 5), (Fraction(1, 2), 2)])
def test_splitting_skewed_groups_does_not_drop_or_duplicate_pairs(
    spark, tiny_limits, threshold, n
):
    rows = build_corpus()

    assert_rows_equal(
        jaccard_join(create_documents_df(spark, rows), float(threshold), n),
        brute_force_dedup(rows, threshold, n),
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark, tiny_limits):
    rows = build_corpus()
    docs = with_clashing_columns(create_documents_df(spark, rows))
    assignments = list(zip(rows, brute_force_dedup(rows)))
    singletons = [row for row, (*_, n_links) in assignments if not n_links]
    representatives = {
        row for row, (id_, _, root, n_links) in assignments if n_links and id_ == root
    }

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), singletons + list(representatives)
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = create_documents_df(spark, [])

    assert (
        collect_rows(jaccard_join(empty_df))
        == collect_rows(drop_near_duplicates(empty_df))
        == []
    )


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    rows = np.arange(len(sets))
    weights = np.array([1, 3, 1, 2, 7, 1, 1, 4, 1, 2])
    elements = np.concatenate([sorted(s) for s in sets])
    sizes = [weights[list(s)].sum() + len(s) % 2 for s in sets]
    tree = PrefixTree(
        OrderedSets(
            elements,
            weights[elements],
            sizes_to_offsets([len(s) for s in sets]),
            np.array(sizes),
        ),
        rows,
    )

    actual = [
        (row, probe)
        for row, probes in tree.similar(rows, threshold)
        for probe in probes
    ]

    overlaps = {
        (i, j): int(weights[list(sets[i] & sets[j])].sum()) for i in rows for j in rows
    }
    expected = [
        (i, j)
        for (i, j), overlap in overlaps.items()
        if overlap >= threshold * int(sizes[i] + sizes[j] - overlap)
    ]
    assert sorted(actual) == expected


@given(
    st.lists(
        st.text("aAbÉé\0\u00a0 \t\n\r\x0b\x1f", max_size=40), min_size=1, max_size=6
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["sliced off", *texts]).slice(1))

    words = [word for text in texts for word in split_words(text, lower=True)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, node) for node in range(100, 400)),
        (1000, 1000),
    ]

    roots = connected_components(
        create_documents_df(session, edges, "a long, b long").repartition(5)
    )

    assert_rows_equal(
        roots,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 400), 900]],
    )
