import math
from itertools import combinations

import numpy as np
import pytest

from panelspark.llm import embedding_dedup
from panelspark.llm.embedding_dedup import StableHash, near_duplicate_vectors
from panelspark.llm.queries import embedding_duplicates
from panelspark.sources.tables import read_table
from tests.llm.support import clusters, create_documents_df, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def random_unit_vectors(rng, count, dimensions=32):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    orthogonal = random_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_dedup(rows):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else ()

    ids = [row[0] for row in rows]
    vectors = [normalize(row[1]) for row in rows]
    pairs = combinations(enumerate(vectors), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if len(a) == len(b) > 0 and a @ b >= 0.9
    ]
    return [
        (id_, degree, root, id_ == root)
        for id_, (degree, root) in zip(ids, clusters(ids, edges))
    ]


def test_matches_brute_force_with_skewed_buckets_and_edge_case_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SLICE_VECTORS", 32)
    rng = np.random.default_rng(1)
    base = random_unit_vectors(rng, 200)
    dense_cluster = vectors_at_cosine(rng, np.repeat(base[:1], 150, axis=0), 0.95)
    vectors = np.vstack(
        [base, dense_cluster, np.repeat(base[1:2], 40, axis=0), base[2:4] * 7]
    ).tolist()
    vectors += 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors += [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[10], (None, vectors[11]), (None, [5.0]), (rows[12][0], [-1.0, 0.0])]

    result = near_duplicate_vectors(
        with_clashing_columns(create_documents_df(spark, rows, SCHEMA)), recall=1 - 1e-7
    )

    assert_rows_equal(result, brute_force_dedup(rows))


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    above = random_unit_vectors(rng, 1000)
    below = random_unit_vectors(rng, 1000)
    vectors = np.vstack(
        [
            above,
            vectors_at_cosine(rng, above, 0.900001),
            below,
            vectors_at_cosine(rng, below, 0.899999),
        ]
    )

    result = near_duplicate_vectors(
        create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    ).where("n_links > 0")

    matched_ids = [row[0] for row in collect_rows(result)]
    assert len(matched_ids) >= 0.99 * 2000 and max(matched_ids) < 2000


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**8])
def test_recall_holds_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(3)
    hasher = StableHash.for_recall(n_vectors, 0.9, 0.95, seed=0)
    vectors = random_unit_vectors(rng, 1000, 64)

    buckets, sketches = zip(
        *map(
            hasher.buckets_and_sketches, (vectors, vectors_at_cosine(rng, vectors, 0.9))
        )
    )

    distances = np.bitwise_count(np.bitwise_xor(*sketches).view(np.uint64)).sum(axis=1)
    assert (
        np.equal(*buckets).any(axis=1) & (distances <= hasher.sketch_distance)
    ).mean() > 0.92


def test_matches_brute_force_on_sample_embeddings(spark, small_dir):
    rows = collect_rows(read_table(spark, small_dir, "embeddings"))

    assert_rows_equal(embedding_duplicates(spark, small_dir), brute_force_dedup(rows))


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_rows(near_duplicate_vectors(create_documents_df(spark, [], SCHEMA)))
        == []
    )
