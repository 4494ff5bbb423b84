"""Pivot selection and inner product upper bounds derived from pivot distances."""

from __future__ import annotations

import math

import numpy as np

# Relative tolerance for distances, which are stored in single precision. It widens the bounds so that rounding
# error can never prune a true match.
TOLERANCE = 1e-6
# Singular value cutoff, relative to the largest. Directions below it would only amplify rounding error.
_MIN_SPREAD = 1e-2
_MIN_SCORE = float(np.iinfo(np.int64).min)


def single_pivot_bounds(
    squared_norm_sums: np.ndarray,
    distance_diffs: np.ndarray,
    max_distance_sum: np.ndarray | float,
) -> np.ndarray:
    """Return inner product upper bounds for pairs whose distances to a pivot differ by ``distance_diffs``.

    ``squared_norm_sums`` holds the sum of each pair's squared norms. ``max_distance_sum`` must be at least the sum
    of their distances to the pivot.
    """
    min_distances = np.maximum(
        distance_diffs.astype(float) - TOLERANCE * max_distance_sum, 0
    )
    return np.maximum(
        (squared_norm_sums * (1 + TOLERANCE) - min_distances**2) / 2, _MIN_SCORE
    )


def multi_pivot_bounds(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return an inner product upper bound for each query-candidate pair, given their ``Pivots.positions``."""
    # Swap the last two columns so each side's rounding error is multiplied by the other side's norm.
    swapped_queries = np.column_stack([queries[:, :-2], queries[:, -1], queries[:, -2]])
    bounds = swapped_queries @ candidates.T
    return np.maximum(bounds, _MIN_SCORE, out=bounds)


class Pivots:
    """A small, fixed set of reference vectors for distance computations."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._squared_lengths = (vectors**2).sum(axis=1)
        left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
        above_cutoff = singular_values > _MIN_SPREAD * singular_values.max(initial=0)
        self._to_axes = left_vectors[:, above_cutoff] / singular_values[above_cutoff]
        self._error_gain = (
            TOLERANCE
            * math.sqrt(len(vectors))
            / singular_values[above_cutoff].min(initial=math.inf)
        )

    @classmethod
    def far_apart(cls, sample: np.ndarray, max_pivots: int) -> Pivots:
        """Select up to ``max_pivots`` rows by farthest-first traversal, or the origin if the sample is empty."""
        if not len(sample):
            return cls(np.zeros((1, 0)))
        sample, pivots, min_distances = (
            sample.astype(float),
            [],
            np.full(len(sample), np.inf),
        )
        while len(pivots) < max_pivots and min_distances.max() > 0:
            pivots.append(sample[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
            )
        return cls(np.array(pivots))

    def __len__(self) -> int:
        return len(self._vectors)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each row to each pivot, zero-padding if their dimensions differ."""
        dim = max(vectors.shape[1], self._vectors.shape[1])
        vectors, pivots = (
            np.pad(matrix, ((0, 0), (0, dim - matrix.shape[1])))
            for matrix in (vectors, self._vectors)
        )
        return np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
        ).astype(np.float32)

    def positions(self, distances: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
        """Compute each vector's coordinates from its pivot distances (Connor, Vadicamo and Rabitti, 2017).

        Returns the projection onto the span of the pivots and the norm of the orthogonal residual, whose direction
        remains unknown. The last two columns bound the vector's norm and the projection's rounding error.
        """
        inner_products = (
            squared_norms[:, None]
            + self._squared_lengths
            - distances.astype(float) ** 2
        ) / 2
        projections = inner_products @ self._to_axes
        norms = np.sqrt(squared_norms)
        errors = (
            self._error_gain * (norms + math.sqrt(self._squared_lengths.max())) ** 2
        )
        min_projection_norms = np.maximum(
            np.linalg.norm(projections, axis=1) - errors, 0
        )
        residual_norms = np.sqrt(
            np.maximum(squared_norms * (1 + TOLERANCE) - min_projection_norms**2, 0)
        )
        return np.column_stack([projections, residual_norms, norms + errors, errors])
