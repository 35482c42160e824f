"""Multiset signatures, based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are discretized into unit levels. Each level of each element is a rate-one Poisson process whose points are
assigned to random signature components. A component's value is its earliest point among the levels covered by the
bag's weights, so two bags match in a component with probability exactly equal to their weighted Jaccard similarity.

Levels are not enumerated individually. Each octave of levels is one process that is recursively split in half, and a
half is pruned once its first point is too late to affect the signature, so the cost is roughly logarithmic in the weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feltwork.llm.arrays import (
    GOLDEN_GAMMA,
    MAX_CHUNK_ROWS,
    get_lengths,
    lengths_to_offsets,
    mix64,
)

_OWNER_BITS = np.uint64(MAX_CHUNK_ROWS.bit_length())
_ELEMENT_BITS = np.uint64(64) - _OWNER_BITS
_COMPONENT_BITS = 24


class Bags(NamedTuple):
    """A batch of multisets as parallel arrays: the bag at index ``owner`` contains ``element`` ``weight`` times."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


class _PoissonProcesses(NamedTuple):
    """Processes over equal-sized level ranges, with their first points. The bag covers the lowest ``reach`` levels."""

    owner: np.ndarray
    reach: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def relevant(self, horizon: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero((self.reach > 0) & (self.time <= horizon[self.owner]))
        return _PoissonProcesses(*(column[indices] for column in self))


def build_shingle_bags(word_hashes: pa.Array, width: int) -> Bags:
    """Count ``width``-word shingles in up to ``MAX_CHUNK_ROWS`` lists. A shorter, non-empty list is one shingle."""
    lengths = get_lengths(word_hashes)
    hashes = np.concatenate(
        [word_hashes.flatten().to_numpy().view(np.uint64), np.zeros(width, np.uint64)]
    )
    owner = np.repeat(np.arange(len(lengths)), lengths)
    remaining = lengths_to_offsets(lengths)[1:][owner] - np.arange(len(owner))
    shingles = np.zeros(len(owner), np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(owner)] * (
            remaining > offset
        )
    keys = (owner.astype(np.uint64) << _ELEMENT_BITS) | (mix64(shingles) >> _OWNER_BITS)
    keys, weight = np.unique(
        keys[remaining >= np.minimum(lengths, width)[owner]], return_counts=True
    )
    return Bags((keys >> _ELEMENT_BITS).astype(np.int64), keys << _OWNER_BITS, weight)


def occurrences(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Expand the bags into sets with a distinct token per occurrence of each element, and return ``(owners, tokens)``.

    The intersection of two such sets corresponds to the intersection of the two multisets.
    """
    entry_index = np.repeat(np.arange(len(bags.weight)), bags.weight)
    occurrence_index = (
        np.arange(len(entry_index)) - lengths_to_offsets(bags.weight)[entry_index]
    )
    return bags.owner[entry_index], (
        bags.element[entry_index] + occurrence_index.astype(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)


def _random_bits(seed: np.ndarray, counter: int | np.ndarray) -> np.ndarray:
    return mix64(seed + np.atleast_1d(counter).astype(np.uint64) * GOLDEN_GAMMA)


def _to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(
        ((bits >> np.uint64(_COMPONENT_BITS)).view(np.int64) + 0.5)
        * 2.0 ** (_COMPONENT_BITS - 64)
    )


def _to_component_index(bits: np.ndarray, n_components: int) -> np.ndarray:
    return (
        (bits.view(np.int64) & ((1 << _COMPONENT_BITS) - 1)) * n_components
    ) >> _COMPONENT_BITS


def _init_octave_processes(
    bags: Bags, base_level: int, n_levels: int
) -> _PoissonProcesses:
    """Create the processes that span the ``n_levels`` levels above ``base_level``."""
    owner, element, weight = (column[bags.weight > base_level] for column in bags)
    seed = _random_bits(element, base_level + 1)
    return _PoissonProcesses(
        owner, weight - base_level, seed, _to_exponential(seed) / n_levels
    )


def _split_processes(
    parents: _PoissonProcesses, half: int, n_levels: int
) -> _PoissonProcesses:
    """Return each process's lower (0) or upper (1) half, which inherits the parent's first point or draws a later one."""
    seed = _random_bits(parents.seed, half + 1)
    inherits_point = (parents.seed & np.uint64(1)) == half
    time = np.where(
        inherits_point, parents.time, parents.time + _to_exponential(seed) / n_levels
    )
    return _PoissonProcesses(parents.owner, parents.reach - half * n_levels, seed, time)


def _descend_to_leaves(bags: Bags, horizon: np.ndarray) -> _PoissonProcesses:
    """Split processes down to single levels, keeping those whose first point is within their bag's time horizon."""
    n_levels, processes = 1 << max(0, int(bags.weight.max() - 1).bit_length() - 1), None
    while n_levels:
        parts = [_init_octave_processes(bags, n_levels, n_levels)]
        parts += [
            _split_processes(processes, half, n_levels) for half in (0, 1) if processes
        ]
        parts += [_init_octave_processes(bags, 0, 1)] if n_levels == 1 else []
        processes = _PoissonProcesses(*map(np.concatenate, zip(*parts))).relevant(
            horizon
        )
        n_levels //= 2
    return processes


def _update_signatures(
    leaves: _PoissonProcesses, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the minima in ``signatures`` in place with all points up to the horizon, drawn in growing batches."""
    n_components = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    np.minimum.at(
        flat_signatures,
        leaves.owner * n_components + _to_component_index(leaves.seed, n_components),
        leaves.time,
    )
    n_drawn = 1
    while len(leaves.owner):
        counters = np.arange(n_drawn, n_drawn + max(1, n_drawn // 4))
        bits = _random_bits(leaves.seed, counters[:, None])
        times = _to_exponential(bits)
        for row, previous_row in zip(times, [leaves.time, *times]):
            row += previous_row
        np.minimum.at(
            flat_signatures,
            (
                leaves.owner * n_components + _to_component_index(bits, n_components)
            ).reshape(-1),
            times.reshape(-1),
        )
        leaves = leaves._replace(time=times[-1]).relevant(horizon)
        n_drawn = n_drawn + len(counters)


def bag_minhash(bags: Bags, n_bags: int, n_components: int) -> np.ndarray:
    """Compute a signature of ``n_components`` values per bag. All components of an empty bag are infinite.

    Points are drawn up to a time horizon by which most bags have filled every component. The remaining bags are
    retried with double the horizon, so the result does not depend on the initial estimate.
    """
    signatures = np.full((n_bags, n_components), np.inf)
    horizon = (
        n_components
        * (np.log(n_components) + 3)
        / np.maximum(np.bincount(bags.owner, bags.weight, n_bags), 1)
    )
    while len(bags.owner):
        _update_signatures(_descend_to_leaves(bags, horizon), horizon, signatures)
        unfinished = (signatures.max(axis=1) > horizon)[bags.owner]
        bags, horizon = Bags(*(column[unfinished] for column in bags)), 2 * horizon
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a 64-bit key."""
    banded = signatures.view(np.uint64).reshape(
        len(signatures), signatures.shape[1] // n_bands, n_bands
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(banded.shape[1]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, row])
    return keys.view(np.int64)
