"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each vector is pseudo-randomly rotated, using three rounds of random sign flips and a fast Hadamard
transform, then hashed to the nearest signed axis (Andoni, Indyk, Laarhoven, Razenshteyn and
Schmidt, "Practical and optimal LSH for angular distance", 2015). Several such hashes combine into
a bucket id. Each vector also *probes* its next-nearest buckets (multi-probe LSH).
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from quireflow.llm.arrays import mix64

# Scale the bucket count with the corpus so that unrelated vectors rarely collide at any size.
BUCKETS_PER_VECTOR = 256
PROBES = 2
# Shorter vectors are zero-padded, since low-dimensional Hadamard rotations are far from random.
MIN_WIDTH = 64
CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class PolytopeHash:
    """Cross-polytope LSH with ``tables`` independent hash tables of ``2 ** bits`` buckets each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def calibrated(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> Self:
        """Create a hash with enough tables to achieve ``recall`` for pairs at the ``threshold``.

        Collision probability depends only on the angle, so it is estimated from random pairs.
        """
        single_table = cls(
            math.ceil(math.log2(BUCKETS_PER_VECTOR * max(n_vectors, 1))), 1, seed
        )
        shape = 2, CALIBRATION_PAIRS, max(dimensions, 2)
        first, ortho = np.random.default_rng(seed).standard_normal(shape)
        first = normalize_rows(first)
        ortho = normalize_rows(
            ortho - first * (ortho * first).sum(axis=1, keepdims=True)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * ortho
        left = single_table.buckets(first)[:, 0]
        right = single_table.buckets(second)[:, 0]
        collisions = ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1).sum()
        # Subtract two standard errors so that an overestimate does not reduce recall.
        prob = (collisions - 2 * math.sqrt(collisions)) / CALIBRATION_PAIRS
        if prob <= 0:
            raise ValueError(
                f"a cosine of {threshold} is too low to be found by hashing"
            )
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(1 - prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket, then the ``PROBES`` next nearest, per vector and table."""
        n_vectors, dimensions = vectors.shape
        width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        columns = np.zeros((width, n_vectors), np.float32)
        columns[:dimensions] = vectors.T
        return np.stack(
            [self._table(columns, dimensions, i) for i in range(self.tables)], axis=1
        )

    def _table(
        self, columns: np.ndarray, dimensions: int, table_index: int
    ) -> np.ndarray:
        """Compute one table's bucket ids as sums of vertex hashes; each probe swaps one vertex."""
        width, n_vectors = columns.shape
        rng = np.random.default_rng([self.seed, dimensions, table_index])
        bucket = np.zeros(n_vectors, np.int64)
        deltas = []
        gaps = []
        # The last polytope may use fewer axes so that the total number of bits is exact.
        for bits in range(self.bits, 0, -width.bit_length()):
            rotated = rotate(columns, rng)[: min(1 << (bits - 1), width)]
            vertices, projections = _nearest_vertices(rotated, PROBES + 1)
            hashes = mix64(vertices + rng.integers(2**62))
            bucket += hashes[0]
            deltas.append(hashes[1:] - hashes[0])
            gaps.append(projections[0] - projections[1:])
        closest = np.argsort(np.concatenate(gaps), axis=0, kind="stable")[:PROBES]
        probe_buckets = bucket + np.take_along_axis(
            np.concatenate(deltas), closest, axis=0
        )
        return np.vstack([bucket, probe_buckets]).T


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply the same pseudo-random rotation to all columns, whose length must be a power of two."""
    width, n_vectors = columns.shape
    for signs in rng.choice(np.float32([-1, 1]) / width**0.5, (3, width, 1)):
        columns = columns * signs
        for power in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, n_vectors << power)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
    return columns


def _nearest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's top ``k`` signed axes by projection, along with those projections."""
    scores = np.hstack([rotated.T, -rotated.T])
    rows = np.arange(len(scores))
    vertices = []
    projections = []
    for _ in range(k):
        vertices.append(scores.argmax(axis=1))
        projections.append(scores[rows, vertices[-1]])
        scores[rows, vertices[-1]] = -np.inf
    return np.array(vertices), np.array(projections)
