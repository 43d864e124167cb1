"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim, num_vectors = matrix.shape
    for level in range(dim.bit_length() - 1):
        halves = matrix.reshape(dim >> level + 1, 2, num_vectors << level)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(dim, num_vectors) / np.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH tables with ``2 ** bits`` buckets each. Bucket ids are unique across tables.

    A vector is rotated by random sign flips and Hadamard transforms, then hashed to its nearest signed axis. Each
    table concatenates several such hashes; the last uses only as many axes as are needed to reach ``bits``.
    """

    signs: np.ndarray
    axes: tuple[int, ...]
    bits: int

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, bits: int, seed: int
    ) -> CrossPolytopeLsh:
        bits_per_hash = (max(dimensions, 8) - 1).bit_length() + 1
        axes = tuple(
            1 << min(bits - used_bits, bits_per_hash) - 1
            for used_bits in range(0, bits, bits_per_hash)
        )
        shape = (tables, len(axes), _ROTATION_STEPS, 1 << bits_per_hash - 1, 1)
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], shape), axes, bits)

    @property
    def width(self) -> int:
        """The vector dimension after zero-padding to a power of two."""
        return self.signs.shape[3]

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return one row per padded vector with its ``probes`` nearest buckets in each table, its own bucket first."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        columns = unit_vectors.T.copy()
        buckets_by_table = []
        for table_id, table_signs in enumerate(self.signs):
            buckets = np.full((len(unit_vectors), 1), table_id)
            scores = np.zeros((len(unit_vectors), 1))
            for num_axes, rotation in zip(self.axes, table_signs):
                rotated = columns
                for signs in rotation:
                    rotated = hadamard_transform(rotated * signs)
                projections = np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T
                vertices, projections = _top_k(
                    np.broadcast_to(np.arange(2 * num_axes), projections.shape),
                    projections,
                    probes,
                )
                buckets = (
                    buckets[:, :, None] * (2 * num_axes) + vertices[:, None, :]
                ).reshape(len(unit_vectors), -1)
                scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                    len(unit_vectors), -1
                )
                buckets, scores = _top_k(buckets, scores, probes)
            buckets_by_table.append(buckets)
        return np.hstack(buckets_by_table)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(ids, indices, axis=1), np.take_along_axis(
        scores, indices, axis=1
    )
