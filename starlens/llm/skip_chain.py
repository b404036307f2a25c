"""Skip-chain conditional random field (CRF) over a cyclic graph with multiple edge types."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starlens.llm.training import maximise_with_adam

# Each iteration passes a message in both directions along every edge.
INFERENCE_ITERATIONS = 4

_TRAINING_STEPS = 120
_L2_PENALTY = 0.2


class Graph(NamedTuple):
    """Node feature ids (one row per template, 0 if absent) and endpoint arrays per edge type."""

    features: np.ndarray
    feature_count: int
    edges: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with a weight per label and feature, and a label agreement reward per edge type.

    Rewards are shared across labels, so repetition alone can't bias predictions towards any label.
    """

    weights: np.ndarray
    rewards: np.ndarray

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, label_count: int) -> SkipChainCRF:
        """Fit by maximum likelihood, approximating marginals with loopy belief propagation."""
        one_hot = np.eye(label_count)[:, labels]
        observed_agreements = np.array(
            [np.sum(labels[src] == labels[dst]) for src, dst in graph.edges]
        )
        active_features, reindexed = np.unique(graph.features, return_inverse=True)
        reindexed = Graph(reindexed, len(active_features), graph.edges)

        def unpack(params: np.ndarray) -> SkipChainCRF:
            rewards, weights = np.split(params.astype(np.float32), [len(graph.edges)])
            return cls(weights.reshape(label_count, -1), rewards)

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected_agreements = unpack(params).beliefs(reindexed)
            weight_gradients = [
                np.bincount(
                    reindexed.features.ravel(),
                    np.tile(residuals, len(reindexed.features)),
                )
                for residuals in one_hot - marginals
            ]
            return np.append(
                observed_agreements - expected_agreements,
                weight_gradients * (active_features > 0),
            )

        param_count = len(graph.edges) + label_count * len(active_features)
        fitted = unpack(
            maximise_with_adam(
                compute_gradient, param_count, _TRAINING_STEPS, _L2_PENALTY
            )
        )
        weights = np.zeros((label_count, graph.feature_count), np.float32)
        weights[:, active_features] = fitted.weights
        return cls(weights, fitted.rewards)

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Estimate label marginals (one column per node) by loopy sum-product belief propagation.

        Also returns the expected number of edges with matching labels for each edge type.
        """
        log_beliefs = sum(self.weights.take(row, axis=1) for row in graph.features)
        factors = np.exp(
            np.multiply.outer(self.rewards, np.eye(len(log_beliefs), dtype=np.float32))
        )
        messages = [
            np.zeros((2, len(log_beliefs), len(endpoints[0])), np.float32)
            for endpoints in graph.edges
        ]

        def compute_cavity_belief(edge_type: int, end: int) -> np.ndarray:
            return _softmax(
                log_beliefs.take(graph.edges[edge_type][end], axis=1)
                - messages[edge_type][end]
            )

        for _ in range(INFERENCE_ITERATIONS):
            for edge_type, endpoints in enumerate(graph.edges):
                for end in (0, 1):
                    message = np.log(
                        factors[edge_type] @ compute_cavity_belief(edge_type, 1 - end)
                    )
                    message -= message[0]
                    for row, delta in zip(
                        log_beliefs, message - messages[edge_type][end]
                    ):
                        np.add.at(row, endpoints[end], delta)
                    messages[edge_type][end] = message

        expected_agreements = []
        for edge_type, potential in enumerate(np.exp(self.rewards)):
            match_prob = (
                compute_cavity_belief(edge_type, 0)
                * compute_cavity_belief(edge_type, 1)
            ).sum(axis=0)
            expected_agreements.append(
                np.sum(
                    potential * match_prob / (potential * match_prob + 1 - match_prob)
                )
            )
        return _softmax(log_beliefs), np.array(expected_agreements)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
