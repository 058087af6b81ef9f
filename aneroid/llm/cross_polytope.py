"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for cosine similarity.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). A vector is
randomly rotated by three fast Hadamard transforms with random signs, then hashed to the nearest
cross-polytope vertex: its largest-magnitude coordinate and that coordinate's sign. A table's bucket
key concatenates the vertices of several rotations. Each vector also probes its next-closest buckets.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Shorter vectors are padded to this width, at which three transforms mix well.
_MIN_WIDTH = 64

_NUM_TRANSFORMS = 3
_TRIAL_PAIRS = 4000
_MAX_TABLES = 256


def hadamard_transform(columns: np.ndarray) -> None:
    """Transform each column in place, in ``n log n`` additions. Norms scale by ``sqrt(n)``."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(-1, 2, columns.shape[1] << level)
        sums = halves[:, 0] + halves[:, 1]
        np.subtract(halves[:, 0], halves[:, 1], out=halves[:, 1])
        halves[:, 0] = sums


def padded_width(length: int) -> int:
    """Return the power-of-two padded width for vectors of up to ``length`` dimensions."""
    return 2 ** (max(length, _MIN_WIDTH) - 1).bit_length()


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be nonzero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH in which vectors at cosine similarity ``threshold`` collide with probability ``recall``.

    Closer vectors collide more often. Unrelated ones collide in a table with probability about
    ``probes ** 2 / 2 ** key_bits``, so the default suits a few hundred million vectors. For more,
    increase ``key_bits``: the number of tables adjusts to maintain the recall.
    """

    threshold: float = 0.9
    recall: float = 0.97
    key_bits: int = 35
    probes: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                f"the threshold and the recall must lie in (0, 1), unlike in {self}"
            )
        if not (1 <= self.key_bits <= 44 and 1 <= self.probes <= _MIN_WIDTH):
            raise ValueError(
                f"need 1 to 44 key bits and 1 to {_MIN_WIDTH} probes: {self}"
            )

    @lru_cache(maxsize=8)
    def tables(self, width: int) -> int:
        """Estimate the tables needed for ``recall`` by simulating one on pairs at the threshold."""
        rng = np.random.default_rng(self.seed)
        left, noise = (
            normalize_vectors(rng.normal(size=(_TRIAL_PAIRS, width))) for _ in range(2)
        )
        noise = normalize_vectors(noise - left * np.vecdot(left, noise)[:, None])
        right = self.threshold * left + math.sqrt(1 - self.threshold**2) * noise
        left_keys, right_keys = (self._probe(side, 0) for side in (left, right))
        collisions = (
            (left_keys[:, :, None] == right_keys[:, None, :]).any(axis=(1, 2)).sum()
        )
        miss_rate = 1 - max(collisions, 0.5) / (_TRIAL_PAIRS + 1)
        num_tables = math.ceil(math.log(1 - self.recall, miss_rate))
        if num_tables > _MAX_TABLES:
            raise ValueError(
                f"{self} would take {num_tables} tables; use fewer key bits"
            )
        return num_tables

    def keys(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the sorted bucket keys that each unit vector probes across all tables."""
        return np.sort(
            np.hstack([self._probe(vectors, table) for table in range(num_tables)])
        )

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a table's lowest-cost buckets; cost is the summed gap to the nearest vertices."""
        width = vectors.shape[1]
        rng = np.random.default_rng([self.seed, table])
        columns = np.array(vectors.T, np.float32, order="C")
        rows = np.arange(len(vectors))[:, None]
        ranks = np.arange(1, self.probes + 1)
        # Prune pairs: in two sorted lists, i * j - 1 other sums rank ahead of entries i and j.
        key_idx, vertex_idx = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        keys = np.full((len(vectors), self.probes), table)
        costs = np.tile(
            np.where(ranks == 1, 0, np.inf).astype(np.float32), (len(vectors), 1)
        )
        for _ in range(max(round(self.key_bits / width.bit_length()), 1)):
            rotated = columns.copy()
            for signs in rng.choice(np.float32([-1, 1]), (_NUM_TRANSFORMS, width, 1)):
                rotated *= signs
                hadamard_transform(rotated)
            magnitudes = np.abs(rotated.T, order="C")
            axes = np.argsort(-magnitudes)[:, : self.probes]
            vertices = 2 * axes + (rotated[axes, rows] < 0)
            magnitudes = magnitudes[rows, axes]
            candidate_costs = (
                costs[:, key_idx] + (magnitudes[:, :1] - magnitudes)[:, vertex_idx]
            )
            best = np.argsort(candidate_costs)[:, : self.probes]
            keys = (
                keys[rows, key_idx[best]] * 2 * width + vertices[rows, vertex_idx[best]]
            )
            costs = candidate_costs[rows, best]
        return keys
