"""Tests for the two tree traversal implementations that assign rows to leaves."""

import numpy as np
import pytest

from panelspark.ml import trees
from panelspark.ml.branches import grow_subtree


@pytest.mark.parametrize(("depth", "noise"), [(1, 1.0), (6, 100.0), (7, 0.0)])
def test_single_byte_traversal_of_small_tree_matches_general_traversal(
    monkeypatch, depth, noise
):
    rng = np.random.default_rng(0)
    bin_indices = rng.integers(0, 32, (5, 4000), np.uint8)
    tree, _ = grow_subtree(
        bin_indices,
        bin_indices.sum(axis=0) + noise * rng.normal(size=4000),
        np.ones(4000),
        32,
        depth,
        1,
    )

    leaves = tree.leaves(bin_indices)

    assert leaves.nbytes == 4000
    monkeypatch.setattr(trees, "FEW_NODES", 0)
    assert np.array_equal(leaves, tree.leaves(bin_indices))
