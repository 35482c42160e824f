"""Locality-sensitive hashing with the E8 lattice, decoded as in Conway and Sloane, "Fast Quantizing and Decoding
Algorithms for Lattice Quantizers and Codes" (1982). Its Voronoi cells are more spherical than hypercubes, so they
separate near and distant pairs more sharply."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from math import comb, expm1

import numpy as np

# The 240 shortest vectors of E8, each of which points to a neighbouring cell.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Each additional lattice multiplies the number of tables needed for the same recall by this factor.
_TABLE_GROWTH = 1.9
_MAX_EXTRA_LATTICES = 7
_TRIAL_LATTICES = 64
_CHUNK_POINTS = 8192


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer points with an even sum, fixing odd sums at the largest rounding error."""
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - nearest[odd_rows]).argmax(axis=1)
    nearest[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= nearest[odd_rows, worst_dims], 1, -1
    )
    return nearest


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row. E8 is the union of D8 (even-sum points) and D8 + 1/2."""
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    is_integer_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer, half_integer)


def _closest_roots(offsets: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` roots closest to each point's offset in its cell, shaped (rank, point)."""
    scores = offsets @ E8_ROOTS.T
    closest = np.empty((count, len(offsets)), int)
    for rank in range(count):
        closest[rank] = scores.argmax(axis=1)
        scores[np.arange(len(offsets)), closest[rank]] = -np.inf
    return closest


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits. Products and sums are then exact, so every task maps a vector to the same cell."""
    return np.rint(values * 2.0**20) / 2.0**20


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` independent hashes, each a random projection onto ``lattices`` copies of E8.

    In each copy, the ``probes`` nearest neighbouring cells are also probed, closest first. ``width`` is the lattice
    scale as a multiple of the maximum search distance. With the defaults, a pair at that distance collides in 30% of
    tables, giving 98% recall, and two unrelated vectors collide in about two tables per million. That false positive
    rate is too high for a very large corpus, or one whose vectors share a direction; use ``sized_for`` in those cases.
    """

    tables: int = 12
    lattices: int = 3
    probes: int = 1
    width: float = 7.0
    seed: int = 0

    @property
    def cells_per_table(self) -> int:
        """Number of cells per vector in each table: its own cell plus the probed cells."""
        return 1 + self.lattices * self.probes

    def cells(
        self, unit_vectors: np.ndarray, dimensions: np.ndarray, distance: float
    ) -> np.ndarray:
        """Return cell keys shaped (vector, table, probe), own cell first. Vectors may be right-padded with zeros."""
        shape = (self.tables, self.lattices, 8)
        rng = np.random.default_rng(self.seed)
        shift = _quantize(rng.uniform(0, 2, np.prod(shape)))
        multipliers, salts = (
            rng.integers(-(2**63), 2**63, size) | 1 for size in (shape, self.tables)
        )
        projection = _quantize(
            rng.standard_normal((unit_vectors.shape[1], len(shift)))
            / (self.width * distance)
        )

        def hash_points(points: np.ndarray) -> np.ndarray:
            return (
                (2 * points).astype(np.int64).reshape(-1, *shape) * multipliers
            ).sum(axis=3)

        projected = (_quantize(unit_vectors) @ projection + shift).reshape(-1, 8)
        nearest = nearest_e8_point(projected)
        keys = [
            (hash_points(nearest).sum(axis=2) + dimensions[:, None] * salts)[:, :, None]
        ]
        offset_chunks = np.array_split(
            projected - nearest, 1 + len(nearest) // _CHUNK_POINTS
        )
        closest = np.concatenate(
            [_closest_roots(chunk, self.probes) for chunk in offset_chunks], axis=1
        )
        keys += [keys[0] + hash_points(E8_ROOTS[roots]) for roots in closest]
        return np.concatenate(keys, axis=2)

    def sized_for(
        self, sample: np.ndarray, n_vectors: int, distance: float, block_rows: int
    ) -> LatticeHash:
        """Return this hash or a finer one with the same recall, whichever has the lowest estimated cost for the corpus.

        A finer hash has more index entries per vector but fewer false positives, which require shuffling full vectors.
        The multi-lattice collision rate is estimated from how often distant pairs of the unit vectors in ``sample``
        collide in single lattices. The cost per vector then grows as a small power of the corpus size, not linearly.
        """
        trial_keys = replace(self, tables=_TRIAL_LATTICES, lattices=1).cells(
            sample, np.zeros(len(sample), int), distance
        )
        left_idx, right_idx = np.nonzero(
            np.triu(2 - 2 * sample @ sample.T > distance**2)
        )
        collisions = (trial_keys[:, None, :, 0] == trial_keys[None, :, :, 0]).sum(
            axis=2
        )[left_idx, right_idx]
        collision_pmf = np.bincount(collisions, minlength=1) / max(len(collisions), 1)
        # Cost of shuffling one vector to a tile and comparing it there, measured in index entries.
        shuffle_cost = 4 + sample.shape[1] / 10

        def estimate_cost(lsh: LatticeHash) -> float:
            colliding_subsets = sum(
                prob * comb(count, lsh.lattices)
                for count, prob in enumerate(collision_pmf)
            )
            # Probing roughly doubles the number of false positives in a cell.
            false_positives = (
                2 * n_vectors * colliding_subsets / comb(_TRIAL_LATTICES, lsh.lattices)
            )
            return (
                lsh.tables
                * lsh.cells_per_table
                * (
                    1
                    + shuffle_cost
                    * (false_positives / block_rows - expm1(-false_positives))
                )
            )

        steps = range(_MAX_EXTRA_LATTICES + 1)
        candidates = (
            replace(
                self,
                lattices=self.lattices + n,
                tables=round(self.tables * _TABLE_GROWTH**n),
            )
            for n in steps
        )
        return min(candidates, key=estimate_cost)
