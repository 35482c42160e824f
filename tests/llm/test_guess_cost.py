"""Test password guess costs against a brute-force search over all segmentations. All passwords are synthetic."""

import random
import re
import string
from functools import cache
from itertools import groupby
from math import inf, log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feltwork.llm.guess_cost import Lexicon, find_min_cost_segments, total_bits

WORDS = ["password", "dragon", "pass", "word", "monkey"]
KEYBOARDS = [
    {
        key: (x_offset + column, row)
        for row, (keys, x_offset) in enumerate(rows)
        for column, key in enumerate(keys)
    }
    for rows in (
        [
            ("`1234567890-=", 0),
            ("qwertyuiop[]\\", 1.5),
            ("asdfghjkl;'", 2),
            ("zxcvbnm,./", 2.5),
        ],
        [("789", 0), ("456", 0), ("123", 0), ("0", 0.5)],
        [(string.ascii_lowercase, 0)],
    )
]
PASSWORD_FRAGMENTS = [
    "pass",
    "w0rd",
    "Dragon",
    "19",
    "87",
    "01",
    "asd",
    "f",
    "aa",
    "Z",
    "é",
    "qwqwqwqwqwqwqwqwqwqwqwqwqwqwqwe",
]


def dictionary_word_bits(segment: str) -> float:
    case_bits = (
        1
        if segment.isupper() or segment.istitle()
        else min(2 * sum(map(str.isupper, segment)), len(segment))
    )
    variants = (
        segment.lower(),
        segment.lower()[::-1],
        segment.lower().translate(str.maketrans("013457@$!", "oieastasi")),
    )
    match_bits = (
        log2(WORDS.index(word) + 1) + variant_bits
        for variant_bits, word in enumerate(variants)
        if word in WORDS
    )
    return min(match_bits, default=inf) + case_bits


def date_bits(segment: str) -> float:
    day = "(0[1-9]|[12].|3[01])"
    month = "(0[1-9]|1[0-2])"
    year = "(19|20)?.."
    if not segment.isdigit():
        return inf
    if re.fullmatch("(19|20)..", segment):
        return log2(200)
    return (
        log2(109_800)
        if re.fullmatch(
            f"{day}{month}{year}|{month}{day}{year}|{year}{month}{day}", segment
        )
        else inf
    )


def keyboard_walk_bits(segment: str, keyboard: dict) -> float:
    if len(segment) < 3 or not set(segment.lower()) <= set(keyboard):
        return inf
    points = [keyboard[key] for key in segment.lower()]
    steps = [
        (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in zip(points, points[1:])
    ]
    if not all(0 < max(map(abs, step)) <= 1 for step in steps):
        return inf
    return (
        log2(len(keyboard) * len(segment))
        + len(list(groupby(steps))) * log2(6)
        + (segment != segment.lower())
    )


def repeat_bits(prefix: str, segment: str) -> float:
    units = (
        prefix[-period:]
        for period in range(1, min(len(prefix), len(segment)) + 1)
        if len(segment) > 1
    )
    matching_units = (
        unit
        for unit in units
        if (unit + segment).startswith(segment) and unit not in (unit * 2)[1:-1]
    )
    return min(
        (log2(1 + len(segment) / len(unit)) for unit in matching_units), default=inf
    )


def brute_force_min_bits(password: str) -> float:
    def segment_bits(start: int, end: int) -> float:
        segment = password[start:end]
        brute_force_bits = sum(
            log2(10 if char.isdigit() else 26 if char in string.ascii_lowercase else 52)
            for char in segment
        )
        walk_bits = (keyboard_walk_bits(segment, keyboard) for keyboard in KEYBOARDS)
        return min(
            brute_force_bits,
            dictionary_word_bits(segment),
            date_bits(segment),
            repeat_bits(password[:start], segment),
            *walk_bits,
        )

    @cache
    def min_suffix_bits(start: int) -> float:
        return min(
            (
                segment_bits(start, end) + 2 + min_suffix_bits(end)
                for end in range(start + 1, len(password) + 1)
            ),
            default=0,
        )

    return min_suffix_bits(0)


def describe_segments(password: str) -> list[str]:
    return [
        f"{segment.kind} {password[segment.start : segment.end]}"
        for segment in find_min_cost_segments(password, Lexicon(WORDS))
    ]


def test_recognises_each_segment_kind():
    assert describe_segments("P@ssw0rd1987") == ["word P@ssw0rd", "date 1987"]
    assert describe_segments("nogardzxcvbn24.12.1999") == [
        "word nogard",
        "walk zxcvbn",
        "date 24.12.1999",
    ]
    assert describe_segments("k7k7k7k7k7Jµ!q") == [
        "brute k7",
        "repeat k7k7k7k7",
        "brute Jµ!q",
    ]
    assert describe_segments("dragon" * 50) == [
        "word dragon",
        "repeat " + "dragon" * 49,
    ]
    assert describe_segments("") == []


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=6).map("".join),
    st.integers(0, 50),
)
def test_segmentation_cost_matches_brute_force_minimum(unit, repeat_length):
    password = unit + (unit * repeat_length)[:repeat_length]
    segments = find_min_cost_segments(password, Lexicon(WORDS))
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )
    assert total_bits(segments) == pytest.approx(brute_force_min_bits(password))


@pytest.mark.parametrize("period", [13, 16, 31, 1000, 5003])
def test_repeat_cost_is_independent_of_unit_length(period):
    unit = "".join(random.Random(period).choices(string.ascii_letters, k=period))
    unit_bits, repeated_bits = (
        total_bits(find_min_cost_segments(unit * count, Lexicon(WORDS)))
        for count in (1, 8)
    )
    assert repeated_bits == pytest.approx(unit_bits + 2 + 3)
