"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011), split into hash-table keys."""

from dataclasses import dataclass
from math import asin, ceil, log, log1p, pi, sqrt

import numpy as np

_ROTATION_BITS = 64
_ITERATIONS = 30

# Maximum shift of the origin. Centring balances the bits but widens the angles between neighbours.
_MAX_SHIFT = 0.5

# Approximate cost of shuffling a vector to one more hash table, measured in code comparisons.
_COMPARISONS_PER_SHUFFLE = 100


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that its squares neither overflow nor underflow."""
    return np.ldexp(
        vectors.astype(np.float64), -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
    )


def to_unit_vectors(vectors: list[np.ndarray], dimension: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows of length ``dimension``.

    Shorter vectors are zero-padded. Longer ones are split into chunks and summed, which roughly preserves angles.
    """
    matrix = np.zeros((len(vectors), dimension))
    lengths = np.array([len(vector) for vector in vectors])
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        padded = np.pad(
            rescale_rows(np.stack([vectors[row] for row in indices])),
            [(0, 0), (0, -length % dimension)],
        )
        matrix[indices] = padded.reshape(len(indices), -1, dimension).sum(axis=1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def learn_rotation(centred: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Alternate between binarizing the rotated points and solving for the rotation that best fits those codes."""
    for _ in range(_ITERATIONS):
        codes = np.where(centred @ rotation > 0, 1.0, -1.0)
        # The regularization term preserves the axes that a small sample leaves unconstrained.
        u, _, vh = np.linalg.svd(
            centred.T @ codes + 1e-3 * rotation, full_matrices=False
        )
        rotation = u @ vh
    return rotation


def _learn_projection(centred: np.ndarray, num_bits: int, seed: int) -> np.ndarray:
    """Concatenate rotations learned from separate random starts, since each yields at most one bit per dimension."""
    rng = np.random.default_rng(seed)
    dimension = centred.shape[1]
    axes = np.empty((dimension, 0))
    while axes.shape[1] < num_bits:
        initial = np.linalg.qr(
            rng.normal(size=(dimension, min(dimension, _ROTATION_BITS)))
        )[0]
        learned = learn_rotation(centred, initial)
        # In low dimensions every start converges to the same axes, so the tables would all miss the same pairs.
        has_duplicate_axis = (np.abs(axes.T @ learned) > 0.9).any()
        axes = np.hstack([axes, initial if has_duplicate_axis else learned])
    return axes[:, :num_bits]


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes, one bit per axis, for multi-index hashing (Norouzi et al., 2012).

    Each substring of ``key_bits`` bits is the key for one hash table. Pairs whose Hamming distance exceeds
    ``radius`` are not worth comparing exactly.
    """

    centre: np.ndarray
    axes: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: list[np.ndarray],
        rows: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "Quantiser":
        """Fit the cheapest hash tables for ``rows`` vectors that achieve ``recall`` on pairs at the ``threshold``."""
        points = to_unit_vectors(
            sample, np.bincount([len(vector) for vector in sample]).argmax()
        )
        mean = points.mean(axis=0)
        centre = mean * _MAX_SHIFT / max(np.linalg.norm(mean), _MAX_SHIFT)
        centred = points - centre

        # The probability that a bit differs between two vectors is roughly their angle at the centre divided by pi.
        chord = sqrt(2 - 2 * threshold)
        min_norm = max(np.linalg.norm(centred, axis=1).min(), 1 - _MAX_SHIFT)
        flip_prob = min(max(2 * asin(min(chord / 2 / min_norm, 1)) / pi, 1e-3), 0.5)
        table_counts = {
            bits: ceil(log(1 - recall) / log1p(-((1 - flip_prob) ** bits)))
            for bits in range(1, 32)
        }
        key_bits = min(
            table_counts,
            key=lambda bits: table_counts[bits]
            * (_COMPARISONS_PER_SHUFFLE + rows / 2**bits),
        )
        code_bits = key_bits * table_counts[key_bits]
        radius = ceil(
            code_bits * flip_prob + 5 * sqrt(code_bits * flip_prob * (1 - flip_prob))
        )
        return cls(
            centre, _learn_projection(centred, code_bits, seed), key_bits, radius
        )

    def keys(self, vectors: list[np.ndarray]) -> np.ndarray:
        """Return each vector's code as one key per hash table."""
        bits = (
            to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.axes > 0
        return (
            bits.reshape(len(vectors), -1, self.key_bits)
            @ (1 << np.arange(self.key_bits))
        ).astype(np.int32)
