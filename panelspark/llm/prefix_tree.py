"""A trie of ordered, weighted sets that supports batched Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from panelspark.llm.arrays import get_parent_indices, concat_ranges

# Each traversal allocates two (atoms x probes) matrices. Probes are batched to keep each within this limit.
MAX_TABLE_CELLS = 1 << 22


@dataclass(frozen=True)
class OrderedSets:
    """Set ``i`` is ``atoms[bounds[i]:bounds[i + 1]]``, sorted ascending. Its size also counts unshared elements."""

    atoms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the given sets' atoms and, for each atom, the index of its set in ``rows``."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return concat_ranges(self.bounds[rows], lengths), get_parent_indices(lengths)


@dataclass
class _TrieNode:
    """Holds the incoming edge's atoms, the sets that end here, and the subtree's minimum size and maximum weight."""

    edge: np.ndarray
    least_size: int
    most_weight: int
    rows: list[int] = field(default_factory=list)
    children: dict = field(default_factory=dict)


class PrefixTree:
    """A radix tree over the selected sets: common prefixes share a path, and single-child chains form one edge."""

    def __init__(self, sets: OrderedSets, rows: np.ndarray):
        self._sets, self._top = sets, {}
        indices, _ = sets.places(rows)
        self._atoms, first_indices = np.unique(sets.atoms[indices], return_index=True)
        self._weights = sets.weights[indices[first_indices]]
        for row in rows.tolist():
            self._insert(row)

    def _insert(self, row: int) -> None:
        path = np.searchsorted(
            self._atoms,
            self._sets.atoms[self._sets.bounds[row] : self._sets.bounds[row + 1]],
        )
        size = int(self._sets.sizes[row])
        weight = int(self._weights[path].sum())
        children = self._top
        while len(path):
            node = children.setdefault(path[0], _TrieNode(path, size, weight))
            length = min(len(path), len(node.edge))
            mismatches = np.flatnonzero(path[:length] != node.edge[:length])
            n_common = mismatches[0] if len(mismatches) else length
            if n_common < len(node.edge):
                parent = _TrieNode(
                    node.edge[:n_common],
                    node.least_size,
                    node.most_weight,
                    [],
                    {node.edge[n_common]: node},
                )
                node.edge = node.edge[n_common:]
                node = children[path[0]] = parent
            node.least_size, node.most_weight = min(node.least_size, size), max(
                node.most_weight, weight
            )
            children, path = node.children, path[n_common:]
        node.rows.append(row)

    def similar(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose Jaccard similarity to it is at least the threshold."""
        batch_size = max(1, MAX_TABLE_CELLS // max(1, len(self._atoms)))
        for start in range(0, len(probes), batch_size):
            yield from self._walk(probes[start : start + batch_size], threshold)

    def _walk(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree, accumulating each probe's overlap so that an edge is compared once for its whole subtree.

        A probe is pruned from a subtree once its overlap upper bound cannot reach the threshold. The bound adds
        the remaining weight of the probe or of the subtree's heaviest set, whichever is smaller.
        """
        probe_weights = self._weights_held(probes)
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)
        sizes = self._sets.sizes[probes]
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        initial_state = np.arange(len(probes)), np.zeros(len(probes), np.int64), 0
        stack = [(node, *initial_state) for node in self._top.values()]
        while stack:
            node, active, overlap, path_weight = stack.pop()
            overlap = overlap + _sum_submatrix_columns(probe_weights, node.edge, active)
            path_weight += int(self._weights[node.edge].sum())
            max_overlap = overlap + np.minimum(
                suffix_weights[node.edge[-1]][active], node.most_weight - path_weight
            )
            is_candidate = max_overlap * denominator >= numerator * (
                sizes[active] + node.least_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for row in node.rows:
                    yield row, probes[
                        active[
                            overlap * denominator
                            >= numerator * (sizes[active] + self._sets.sizes[row])
                        ]
                    ]
                stack.extend(
                    (child, active, overlap, path_weight)
                    for child in node.children.values()
                )

    def _weights_held(self, probes: np.ndarray) -> np.ndarray:
        """Build an (atoms x probes) matrix with the atom's weight where the probe contains it, and 0 elsewhere."""
        indices, columns = self._sets.places(probes)
        atoms = self._sets.atoms[indices]
        weights = self._sets.weights[indices]
        rows = np.searchsorted(self._atoms[:-1], atoms)
        is_indexed = (self._atoms[rows] == atoms) & (self._weights[rows] == weights)
        probe_weights = np.zeros((len(self._atoms), len(probes)), np.int32)
        probe_weights[rows[is_indexed], columns[is_indexed]] = weights[is_indexed]
        return probe_weights


def _sum_submatrix_columns(
    matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum the given rows for each given column. Copying whole rows is faster unless few columns are selected."""
    if 8 * len(columns) < matrix.shape[1]:
        return matrix[rows[:, None], columns].sum(axis=0)
    return matrix[rows].sum(axis=0, dtype=np.int32)[columns]
