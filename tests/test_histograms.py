"""Test histogram aggregation against a per-feature NumPy reference."""

from unittest.mock import Mock

import numpy as np
import pytest

from panelspark.ml.trees import histograms, round_for_exact_sum


def make_binned_rows(
    n_rows: int, bins_per_feature: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    return np.uint8(
        [rng.integers(0, n_bins, n_rows) for n_bins in bins_per_feature]
    ), round_for_exact_sum(rng.normal(size=n_rows), n_rows)


@pytest.mark.parametrize(
    ("n_rows", "n_nodes"),
    [(0, 1), (1, 1), (300, 3), (70_000, 1), (70_000, 16), (70_000, 300)],
)
def test_grouped_feature_histograms_match_per_feature_reference(n_rows, n_nodes):
    bin_codes, sums = make_binned_rows(
        n_rows, [32, 32, 32, 1, 256, 2, 2, 5, 256, 256, 31]
    )
    node_ids = np.arange(n_rows) % n_nodes
    counts = np.arange(n_rows) % 7.0

    actual = histograms(bin_codes, node_ids, n_nodes, 256, sums, counts)

    expected = np.zeros((2, n_nodes, len(bin_codes), 256))
    for feature_idx, column in enumerate(bin_codes):
        np.add.at(expected, (0, node_ids, feature_idx, column), counts)
        np.add.at(expected, (1, node_ids, feature_idx, column), sums)
    assert np.array_equal(actual, expected)


def test_features_are_grouped_to_reduce_row_scans(monkeypatch):
    bin_codes, sums = make_binned_rows(70_000, [32] * 12 + [2] * 6)
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))

    histograms(bin_codes, 0, 1, 32, sums, None)

    assert bincount_spy.call_count == 2 * 5
