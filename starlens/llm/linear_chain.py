"""A linear-chain conditional random field with two labels and named, binary features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starlens.llm.training import maximise_with_adam

_TRAINING_STEPS = 150
_L2_PENALTY = 0.3


class Item(NamedTuple):
    """One element of a sequence: its features and whether it is closely tied to the previous one."""

    features: list[str]
    tied: bool


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with feature `weights` for label 1 and `transitions[tied][previous][label]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls, items: Sequence[Item], positions: np.ndarray, labels: np.ndarray
    ) -> LinearChainCRF:
        """Maximise the likelihood of concatenated labelled sequences, each starting at position 0."""
        flat_features = [name for item in items for name in item.features]
        feature_names, feature_idx = np.unique(flat_features, return_inverse=True)
        item_idx = np.repeat(
            np.arange(len(items)), [len(item.features) for item in items]
        )
        tied = np.array([item.tied for item in items], int)
        indices_by_position = [
            np.flatnonzero(positions == pos) for pos in range(1, positions.max() + 1)
        ]
        non_start_idx = np.flatnonzero(positions)
        observed_counts = np.zeros((2, 2, 2))
        np.add.at(
            observed_counts,
            (tied[non_start_idx], labels[non_start_idx - 1], labels[non_start_idx]),
            1,
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            transitions, feature_weights = np.split(params, [observed_counts.size])
            edge_potentials = np.exp(transitions).reshape(observed_counts.shape)[tied]
            node_marginals, edge_marginals = _compute_marginals(
                np.bincount(item_idx, feature_weights[feature_idx]),
                edge_potentials,
                indices_by_position,
            )
            expected_counts = [
                edge_marginals[tied == is_tied].sum(axis=0) for is_tied in (0, 1)
            ]
            return np.append(
                observed_counts - expected_counts,
                np.bincount(feature_idx, (labels - node_marginals)[item_idx]),
            )

        fitted_params = maximise_with_adam(
            compute_gradient,
            observed_counts.size + len(feature_names),
            _TRAINING_STEPS,
            _L2_PENALTY,
        )
        transitions, feature_weights = np.split(fitted_params, [observed_counts.size])
        weights = dict(zip(feature_names.tolist(), feature_weights.tolist()))
        return cls(weights, transitions.reshape(observed_counts.shape).tolist())

    def decode(self, items: Sequence[Item]) -> list[int]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        best_scores, backpointers = (0.0, 0.0), []
        for features, tied in items:
            from_0, from_1 = (
                self.transitions[tied] if backpointers else ((0, 0), (0, 0))
            )
            to_0 = best_scores[0] + from_0[0], best_scores[1] + from_1[0]
            to_1 = best_scores[0] + from_0[1], best_scores[1] + from_1[1]
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_scores = max(to_0), max(to_1) + sum(
                [self.weights.get(name, 0.0) for name in features]
            )
        label = best_scores[1] > best_scores[0]
        labels = []
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[label]
        return labels[::-1]


def _compute_marginals(
    scores: np.ndarray,
    edge_potentials: np.ndarray,
    indices_by_position: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on all sequences at once.

    Returns each item's marginal probability of label 1 and its joint marginals over
    (previous label, label).
    """
    node_potentials = _normalise_rows(np.exp(np.outer(scores, [-0.5, 0.5])))
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    edge_marginals = np.zeros_like(edge_potentials)
    for idx in indices_by_position:
        incoming = (forward[idx - 1, :, None] * edge_potentials[idx]).sum(axis=1)
        forward[idx] = _normalise_rows(incoming * node_potentials[idx])
    for idx in reversed(indices_by_position):
        backward_terms = (
            edge_potentials[idx] * (node_potentials[idx] * backward[idx])[:, None]
        )
        edge_marginals[idx] = _normalise_rows(
            forward[idx - 1, :, None] * backward_terms
        )
        backward[idx - 1] = _normalise_rows(backward_terms.sum(axis=2))
    return _normalise_rows(forward * backward)[:, 1], edge_marginals


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=tuple(range(1, rows.ndim)), keepdims=True)
