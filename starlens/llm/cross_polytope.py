"""Cross-polytope LSH: a vector hashes to its nearest axis after a random rotation."""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from starlens.llm.vectors import unit_rows

# Each hash function selects one of this many axes, plus a sign.
NUM_AXES = 64
# Number of buckets probed per vector in each table, including its home bucket.
NUM_PROBES = 6

_BUCKETS_PER_VECTOR = 16
_TABLE_SHIFT = 49
_NUM_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH over several tables, where each bucket key concatenates several hashes."""

    width: int
    hashes: int
    tables: int

    @classmethod
    def tuned(
        cls, width: int, num_vectors: int, threshold: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose enough hashes to separate unrelated vectors and enough tables to reach `recall`.

        Tables are added until that fraction of simulated pairs at exactly the similarity threshold
        collides. More similar pairs collide with higher probability.
        """
        num_hashes = ceil(log(_BUCKETS_PER_VECTOR * max(num_vectors, 1), 2 * NUM_AXES))
        family = cls(width, num_hashes, tables=0)
        left, right = _sample_pairs_with_cosine(threshold, max(width, 2))
        while len(left) > (1 - recall) * _NUM_CALIBRATION_PAIRS:
            left_probes, right_probes = (
                family._probes(x, family.tables) for x in (left, right)
            )
            missed = ~probes_home_bucket(
                left_probes, right_probes
            ) & ~probes_home_bucket(right_probes, left_probes)
            left, right = left[missed], right[missed]
            family = replace(family, tables=family.tables + 1)
        return family

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return probe buckets per unit vector and table: the home bucket, then the nearest ones."""
        return np.stack(
            [self._probes(vectors, table) for table in range(self.tables)], axis=1
        )

    def _probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        codes, costs = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for hash_index in range(self.hashes):
            rotated = self._rotated(vectors, np.random.default_rng([table, hash_index]))
            axes = _top_axes(rotated)
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (top_coords < 0)
            losses = np.square(np.abs(top_coords[:, :1]) - np.abs(top_coords))
            codes = (codes[:, :, None] * 2 * NUM_AXES + vertices[:, None]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + losses[:, None]).reshape(len(vectors), -1)
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, :NUM_PROBES]
            codes, costs = (
                np.take_along_axis(arr, top_indices, axis=1) for arr in (codes, costs)
            )
        return codes | table << _TABLE_SHIFT

    def _rotated(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Apply a pseudo-random rotation and return the first `NUM_AXES` coordinates.

        The rotation is three rounds of random sign flips, each followed by a Hadamard transform.
        """
        padded_width = max(NUM_AXES, 1 << (self.width - 1).bit_length())
        columns = np.zeros((padded_width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        for signs in rng.choice(np.float32([-1, 1]), (3, padded_width, 1)):
            columns *= signs
            apply_hadamard_transform(columns)
        return np.ascontiguousarray(columns[:NUM_AXES].T)


def apply_hadamard_transform(columns: np.ndarray) -> None:
    """Apply the unscaled fast Walsh-Hadamard transform to each column, in place."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )


def get_table_index(bucket: int) -> int:
    return bucket >> _TABLE_SHIFT


def probes_home_bucket(
    query_probes: np.ndarray, candidate_probes: np.ndarray
) -> np.ndarray:
    """Check whether each query probes its paired candidate's home bucket in one table."""
    return (query_probes == candidate_probes[:, :1]).any(axis=1)


def _top_axes(rotated: np.ndarray) -> np.ndarray:
    """Return each row's top `NUM_PROBES` axes by descending magnitude, avoiding a full sort."""
    magnitudes, axes = np.abs(rotated), []
    for _ in range(NUM_PROBES):
        axes.append(magnitudes.argmax(axis=1))
        magnitudes[np.arange(len(magnitudes)), axes[-1]] = -1
    return np.column_stack(axes)


def _sample_pairs_with_cosine(
    cosine: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    left, noise = map(
        unit_rows,
        np.random.default_rng(0).normal(size=(2, _NUM_CALIBRATION_PAIRS, width)),
    )
    orthogonal = unit_rows(noise - left * (left * noise).sum(axis=1, keepdims=True))
    return left, cosine * left + np.sqrt(1 - cosine**2) * orthogonal
