"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of the number of
guesses), so they are additive across segments and dynamic programming finds the minimum. There is no length limit on
passwords or segments.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby, starmap
from math import inf, log2
from operator import eq
from typing import NamedTuple

from feltwork.llm.period_tiles import find_tile_fragments

# Fixed cost per segment, for guessing its kind and position.
SEGMENT_PENALTY_BITS = 2.0
# Periods below this are found with one shifted self-comparison each; longer ones use Z-functions.
_FIRST_OCTAVE = 16

# Maps leetspeak substitutions back to letters.
_UNLEET = str.maketrans("013457@$!", "oieastasi")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNSHIFT = str.maketrans('~!@#$%^&*()_+{}|:"<>?', r"`1234567890-=[]\;',./") | _LOWER
# Rows of keys, each with its offset from the left edge: the US keyboard, the number pad and the alphabet.
_KEYBOARD_LAYOUTS = (
    (
        ("`1234567890-=", 0),
        ("qwertyuiop[]\\", 1.5),
        ("asdfghjkl;'", 2),
        ("zxcvbnm,./", 2.5),
    ),
    (("789", 0), ("456", 0), ("123", 0), ("0", 0.5)),
    ((string.ascii_lowercase, 0),),
)
_KEY_POSITIONS = [
    {
        key: (left + column, row)
        for row, (keys, left) in enumerate(layout)
        for column, key in enumerate(keys)
    }
    for layout in _KEYBOARD_LAYOUTS
]
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
# Date formats, each with its number of possible values.
_DATE_PATTERNS = (
    (re.compile("(?:19|20)[0-9]{2}"), 200),
    (re.compile("|".join("".join(order) for order in _DATE_ORDERS)), 3 * 366 * 100),
    (
        re.compile("|".join("[-./_]".join(order) for order in _DATE_ORDERS)),
        4 * 3 * 366 * 100,
    ),
)


class Segment(NamedTuple):
    """A password span (end exclusive) of kind ``word``, ``date``, ``repeat``, ``walk`` or ``brute`` (brute force)."""

    kind: str
    start: int
    end: int
    bits: float


class Lexicon:
    """A dictionary of lowercase words, ranked in the order an attacker would try them."""

    def __init__(self, words: Iterable[str]) -> None:
        self.ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self.prefixes = {
            word[:length] for word in self.ranks for length in range(1, len(word) + 1)
        }

    def occurrences(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, rank)`` for every dictionary word in ``text``."""
        for start in range(len(text)):
            end = start + 1
            while end <= len(text) and (substring := text[start:end]) in self.prefixes:
                if substring in self.ranks:
                    yield start, end, self.ranks[substring]
                end += 1


def character_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing one character of this character class."""
    return log2(
        10
        if character in string.digits
        else 26 if character in string.ascii_lowercase else 52
    )


def total_bits(segments: Sequence[Segment]) -> float:
    """Return the total cost of ``segments`` in bits, including the per-segment penalty."""
    return sum(segment.bits + SEGMENT_PENALTY_BITS for segment in segments)


@dataclass
class _PatternRun:
    """All spans of a repeat or keyboard walk between ``first`` and ``stop`` with at least ``shortest`` characters.

    A span costs ``opening(start) + closing(end) + log2(end - start + period)``. Because the logarithm is concave, once
    a start is cheaper than a later one it stays cheaper for every later end, so ``starts`` keeps only a few candidates.
    """

    kind: str
    first: int
    stop: int
    shortest: int
    period: int
    opening: Callable[[int], float]
    closing: Callable[[int], float]
    starts: list[tuple[float, int]] = field(default_factory=list)

    def cheapest_to(self, end: int, prefix_costs: Sequence[float]) -> Segment:
        """Return the cheapest span ending at ``end``, counting its prefix cost. Must be called for each end in order."""
        latest_start = end - self.shortest
        base_cost = prefix_costs[latest_start] + self.opening(latest_start)
        while self.starts and self.starts[-1][0] >= base_cost:
            self.starts.pop()
        self.starts.append((base_cost, latest_start))
        costs = [
            base_cost + log2(end - start + self.period)
            for base_cost, start in self.starts
        ]
        del self.starts[costs.index(min(costs)) + 1 :]
        start = self.starts[-1][1]
        return Segment(
            self.kind,
            start,
            end,
            self.opening(start) + self.closing(end) + log2(end - start + self.period),
        )


def find_min_cost_segments(password: str, lexicon: Lexicon) -> list[Segment]:
    """Return the segmentation of ``password`` into patterns and brute-force spans that minimises ``total_bits``.

    A repeat segment copies the text just before it one or more times, and its cost depends only on the repeat count.
    """
    segments_by_end = defaultdict(list)
    runs_by_min_end = defaultdict(list)
    for segment in (
        *_match_dictionary_words(password, lexicon),
        *_match_dates(password),
    ):
        segments_by_end[segment.end].append(segment)
    for run in (*_match_repeats(password), *_match_keyboard_walks(password)):
        runs_by_min_end[run.first + run.shortest].append(run)
    cumulative_bits = list(accumulate(map(character_bits, password), initial=0.0))
    min_costs = [0.0] + [inf] * len(password)
    last_segment = {}
    brute_start, active_runs = 0, []
    for end in range(1, len(password) + 1):
        # Brute-force costs are additive per character, so the best start so far is the same for every later end.
        brute_start = min(
            brute_start,
            end - 1,
            key=lambda start: min_costs[start] - cumulative_bits[start],
        )
        brute = Segment(
            "brute",
            brute_start,
            end,
            cumulative_bits[end] - cumulative_bits[brute_start],
        )
        active_runs = [
            run
            for run in (*active_runs, *runs_by_min_end.get(end, ()))
            if run.stop >= end
        ]
        for segment in (
            brute,
            *segments_by_end.get(end, ()),
            *(run.cheapest_to(end, min_costs) for run in active_runs),
        ):
            cost = min_costs[segment.start] + segment.bits + SEGMENT_PENALTY_BITS
            if cost < min_costs[end]:
                min_costs[end], last_segment[end] = cost, segment
    segments, end = [], len(password)
    while end:
        segments.append(last_segment[end])
        end = last_segment[end].start
    return segments[::-1]


def _match_dictionary_words(password: str, lexicon: Lexicon) -> Iterator[Segment]:
    lowered = password.translate(_LOWER)
    length = len(password)
    variants = (
        (lowered, 0, False),
        (lowered[::-1], 1, True),
        (lowered.translate(_UNLEET), 2, False),
    )
    for variant, variant_bits, is_reversed in variants:
        for match_start, match_end, rank in lexicon.occurrences(variant):
            start, end = (
                (length - match_end, length - match_start)
                if is_reversed
                else (match_start, match_end)
            )
            yield Segment(
                "word",
                start,
                end,
                log2(rank) + variant_bits + _capitalization_bits(password[start:end]),
            )


def _capitalization_bits(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    return 1 if word.isupper() or word.istitle() else min(2 * n_uppercase, len(word))


def _match_dates(password: str) -> Iterator[Segment]:
    for start in (
        index for index, character in enumerate(password) if character in string.digits
    ):
        for end in range(start + 4, min(start + 10, len(password)) + 1, 2):
            for pattern, n_values in _DATE_PATTERNS:
                if pattern.fullmatch(password, start, end):
                    yield Segment("date", start, end, log2(n_values))


def _find_true_runs(
    flags: Iterable[bool], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for every run of at least ``min_length`` consecutive true values in ``flags``."""
    start = 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        if flag and end - start >= min_length:
            yield start, end
        start = end


def _find_periodic_runs(password: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, end)`` for spans of at least one minimal period that repeat at offset ``period``."""
    for period in range(1, min(_FIRST_OCTAVE, len(password) // 2 + 1)):
        for start, end in _find_true_runs(map(eq, password, password[period:]), period):
            unit = password[start : start + period]
            if unit not in (unit + unit)[1:-1]:
                yield period, start, end
    code_points = list(map(ord, password))
    scale = _FIRST_OCTAVE
    while 2 * scale <= len(code_points):
        yield from find_tile_fragments(
            code_points, range(0, len(code_points) - scale, scale), scale, scale
        )
        scale *= 2


def _match_repeats(password: str) -> Iterator[_PatternRun]:
    def make_run(period: int, start: int, end: int) -> _PatternRun:
        bounds = start + period, end + period, max(period, 2)
        return _PatternRun(
            "repeat", *bounds, period, lambda _: 0.0, lambda _: -log2(period)
        )

    return starmap(make_run, _find_periodic_runs(password))


def _match_keyboard_walks(password: str) -> Iterator[_PatternRun]:
    keys = password.translate(_UNSHIFT)
    unshifted = [key if key == typed else None for key, typed in zip(keys, password)]
    for positions in _KEY_POSITIONS:
        yield from _match_layout_walks(
            [positions.get(key) for key in unshifted], log2(len(positions))
        )
        if keys != password:
            yield from _match_layout_walks(
                [positions.get(key) for key in keys], log2(len(positions)) + 1
            )


def _match_layout_walks(
    points: Sequence[tuple[float, int] | None], first_key_bits: float
) -> Iterator[_PatternRun]:
    """Yield runs of three or more adjacent keys. Each new direction is costed as one of six choices."""
    steps = [
        (dst[0] - src[0], dst[1] - src[1]) if src and dst else (0, 0)
        for src, dst in zip(points, points[1:])
    ]
    turn_bits = list(
        accumulate(
            (log2(6) * (prev != curr) for prev, curr in zip(steps, steps[1:])),
            initial=0.0,
        )
    )

    def end_cost(end: int) -> float:
        return first_key_bits + log2(6) + turn_bits[end - 2]

    for first, last in _find_true_runs(
        (0 < max(abs(dx), abs(dy)) <= 1 for dx, dy in steps), 2
    ):
        yield _PatternRun(
            "walk", first, last + 1, 3, 0, lambda start: -turn_bits[start], end_cost
        )
