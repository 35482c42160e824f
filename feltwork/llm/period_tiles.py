"""Find periodic fragments within one tile of a text, for periods from ``scale`` up to twice that.

A word *matches* at period ``q`` if it equals the word ``q`` positions later. A run is a contiguous range of matches at
least as long as the spacing between the tile's boundaries, so it must cross one of them. A forward and a backward
Z-function at that boundary give the extent of the matches for all periods at once (Main and Lorentz, 1984). Running
time is linear in the tile size, however repetitive the text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feltwork.llm.arrays import lengths_to_offsets

# A boundary is only searched if this many consecutive matches cross it, or fewer if a run requires fewer.
_PREFILTER_MATCHES = 8


def z_function(symbols: list[int], stop: int) -> dict[int, int]:
    """Map each shift in ``[1, stop)`` to the common prefix length of that suffix and ``symbols``, omitting zeros."""
    z_values = {}
    size = len(symbols)
    shift = 0
    left = 0
    right = 0
    for _ in range(symbols[1:stop].count(symbols[0])):
        shift = symbols.index(symbols[0], shift + 1)
        if shift < right and shift + z_values[shift - left] < right:
            z_values[shift] = z_values[shift - left]
            continue
        left, right = shift, max(right, shift + 1)
        while right < size and symbols[right] == symbols[right - shift]:
            right += 1
        z_values[shift] = right - shift
    return z_values


def find_matches_at(
    symbols: list[int], boundary: int, scale: int, spacing: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, end)`` for match ranges crossing ``boundary``, for periods in ``[scale, 2 * scale)``.

    Ranges are extended for up to at least ``spacing`` words in each direction. A period whose words are a repetition
    of a shorter period cannot be the smallest period of a run here, so it is skipped.
    """
    forward_z = z_function(
        symbols[boundary : boundary + 2 * scale + spacing], 2 * scale
    )
    left_context = symbols[max(boundary - spacing, 0) : boundary][::-1]
    window_end = min(boundary + 2 * scale, len(symbols))
    shifted_context = symbols[max(boundary + scale - spacing, 0) : window_end][::-1]
    backward_z = z_function(
        [*left_context, -1, *shifted_context],
        len(left_context) + 2 + window_end - boundary - scale,
    )
    shifts = iter(forward_z)
    smallest_period = next(shifts, None)
    for period in (shift for shift in forward_z if shift >= scale):
        while smallest_period + forward_z[smallest_period] < period:
            smallest_period = next(shifts)
        backward_length = backward_z.get(
            len(left_context) + 1 + window_end - boundary - period, 0
        )
        if (
            smallest_period == period or period % smallest_period
        ) and backward_length + forward_z[period] >= spacing:
            yield period, boundary - backward_length, boundary + forward_z[period]


def find_tile_fragments(
    symbols: list[int], boundaries: Iterable[int], scale: int, spacing: int
) -> Iterator[tuple[int, int, int]]:
    """Apply ``find_matches_at`` to ascending ``boundaries``, merging overlapping or adjacent ranges per period."""
    open_ranges = {}
    for boundary in boundaries:
        for period, start, end in find_matches_at(symbols, boundary, scale, spacing):
            range_start, range_end = open_ranges.get(period, (start, end))
            if start > range_end:
                yield period, range_start, range_end
                range_start = start
            open_ranges[period] = range_start, max(range_end, end)
    yield from ((period, *span) for period, span in open_ranges.items())


def find_candidate_boundaries(
    symbols: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    ends: np.ndarray,
    scale: int,
    spacing: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile index and position of every boundary that a run may cross. Ordinary prose has very few.

    The tiles are concatenated in ``symbols``. Each tile's boundaries lie between its start and its stop, and its words
    continue to its end.
    """
    counts = -((starts - stops) // spacing)
    tile_ids = np.repeat(np.arange(len(starts)), counts)
    positions = (
        starts[tile_ids]
        + (np.arange(len(tile_ids)) - lengths_to_offsets(counts)[tile_ids]) * spacing
    )
    period_fits = positions + scale < ends[tile_ids]
    tile_ids = tile_ids[period_fits]
    positions = positions[period_fits]
    window_starts = np.minimum(positions + scale, len(symbols) - scale)
    hits = np.flatnonzero(
        sliding_window_view(symbols, scale)[window_starts] == symbols[positions, None]
    )
    candidates = hits // scale
    match_positions = window_starts[hits // scale] + hits % scale
    in_bounds = (match_positions >= positions[candidates] + scale) & (
        match_positions < ends[tile_ids[candidates]]
    )
    candidates, periods = (
        candidates[in_bounds],
        (match_positions - positions[candidates])[in_bounds],
    )

    def matches_at(indices: np.ndarray) -> np.ndarray:
        return symbols.take(indices, mode="clip") == symbols.take(
            indices + periods, mode="clip"
        )

    range_starts = positions[candidates]
    for length in range(1, min(spacing, _PREFILTER_MATCHES)):
        extends_left = matches_at(range_starts - 1)
        extends = extends_left | matches_at(range_starts + length)
        candidates, periods, range_starts = (
            candidates[extends],
            periods[extends],
            (range_starts - extends_left)[extends],
        )
    candidates = np.unique(candidates)
    return tile_ids[candidates], positions[candidates]
