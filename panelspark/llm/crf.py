"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary features.

Each step of a sequence has a set of features and an incoming edge type, which selects the transition weights.
Sequences are processed in batches, vectorised across all sequences one step at a time.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelspark.llm.arrays import sizes_to_offsets, get_parent_indices


class FeatureSequence(NamedTuple):
    """The flattened ``features`` of all steps, the feature ``counts`` per step (never 0) and each step's edge type."""

    features: Sequence[int]
    counts: Sequence[int]
    edges: Sequence[int]


class SequenceBatch:
    """A batch of concatenated sequences. ``lengths`` gives the number of steps in each."""

    def __init__(self, concatenated: FeatureSequence, lengths: np.ndarray):
        self.features, self.counts, self.edges = (
            np.asarray(field, np.int64) for field in concatenated
        )
        starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = [starts[:count] + step for step, count in enumerate(active_counts)]

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each state at each step."""
        return np.add.reduceat(
            weights[self.features], sizes_to_offsets(self.counts)[:-1]
        )


@dataclass(frozen=True)
class Crf:
    """CRF parameters: ``weights[feature, state]`` and ``transitions[edge_type, previous_state, next_state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely states for each sequence, using the Viterbi algorithm."""
        best_scores = batch.emissions(self.weights)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for positions in batch.steps[1:]:
            path_scores = (
                best_scores[positions - 1, :, None]
                + self.transitions[batch.edges[positions]]
            )
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for positions in reversed(batch.steps[1:]):
            states[positions - 1] = backpointers[positions, states[positions]]
        return states

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return per-step state probabilities and expected transition counts, using the forward-backward algorithm."""
        scores = batch.emissions(self.weights)
        node_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        edge_potentials = np.exp(self.transitions)[batch.edges]
        forward = _normalise_probabilities(node_potentials)
        backward = np.ones_like(node_potentials)
        pair_marginals = np.zeros_like(edge_potentials)
        for positions in batch.steps[1:]:
            forward[positions] = _normalise_probabilities(
                np.einsum(
                    "ci,cij->cj", forward[positions - 1], edge_potentials[positions]
                )
                * node_potentials[positions]
            )
        for positions in reversed(batch.steps[1:]):
            backward_terms = (
                edge_potentials[positions]
                * (node_potentials[positions] * backward[positions])[:, None, :]
            )
            backward[positions - 1] = _normalise_probabilities(
                backward_terms.sum(axis=2)
            )
            pair_marginals[positions] = _normalise_probabilities(
                forward[positions - 1, :, None] * backward_terms
            )
        expected_counts = _sum_by_group(
            batch.edges,
            pair_marginals.reshape(len(pair_marginals), -1),
            len(self.transitions),
        )
        return _normalise_probabilities(forward * backward), expected_counts.reshape(
            self.transitions.shape
        )


def fit_crf(
    batch: SequenceBatch,
    states: np.ndarray,
    initial_model: Crf,
    l2_penalty: float = 1.0,
    n_iterations: int = 60,
    learning_rate: float = 0.2,
) -> Crf:
    """Maximise the L2-regularised log-likelihood of the given states with full-batch Adam (Kingma and Ba, 2015)."""
    batch = copy(batch)
    active_features, batch.features = np.unique(batch.features, return_inverse=True)
    model = Crf(
        initial_model.weights[active_features], initial_model.transitions.copy()
    )
    observed_counts = np.zeros_like(model.transitions)
    positions = np.concatenate([np.empty(0, np.int64), *batch.steps[1:]])
    np.add.at(
        observed_counts,
        (batch.edges[positions], states[positions - 1], states[positions]),
        1,
    )
    one_hot_states = np.eye(model.weights.shape[1])[states]
    feature_steps = get_parent_indices(batch.counts)

    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (model.weights, model.transitions)
    ]
    for iteration in range(1, n_iterations + 1):
        state_probs, expected_counts = model.marginals(batch)
        gradients = (
            _sum_by_group(
                batch.features,
                (one_hot_states - state_probs)[feature_steps],
                len(active_features),
            ),
            observed_counts - expected_counts,
        )
        for param, gradient, (first_moment, second_moment) in zip(
            (model.weights, model.transitions), gradients, moments
        ):
            gradient -= l2_penalty * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param += (
                learning_rate
                * (1 - iteration / (n_iterations + 1))
                * first_moment
                / (np.sqrt(second_moment * (1 - 0.9**iteration)) + 1e-8)
            )

    weights = initial_model.weights.copy()
    weights[active_features] = model.weights
    return Crf(weights, model.transitions)


def _normalise_probabilities(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    )
