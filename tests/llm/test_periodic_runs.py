"""Test periodic run detection against a brute-force search over every period and word position."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feltwork.llm.period_tiles import z_function
from feltwork.llm.periodic_runs import TilingConfig, collapse_runs, find_runs
from tests.compare import assert_rows_equal
from tests.llm.by_definition import find_periodic_runs, split_words, remove_repeats
from tests.llm.corpora import documents, with_extra_columns


def generate_repetitive_texts() -> list[str]:
    rng, fibonacci = random.Random(3), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def generate_nested_repeats(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 5))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_nested_repeats(depth - 1)
        ]
        return (unit * 4)[
            : rng.randint(len(unit), 4 * len(unit))
        ] + generate_nested_repeats(0)

    sequences = [
        *fibonacci,
        *(generate_nested_repeats(rng.randint(1, 4)) for _ in range(250)),
    ]
    return [
        " ".join(words)
        for words in (
            *sequences,
            *("a" * n for n in (11, 12, 13)),
            ("a" * 40 + "b") * 5,
        )
    ]


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_returns_common_prefix_lengths(symbols):
    def common_prefix_length(shift: int) -> int:
        return max(
            n
            for n in range(len(symbols) - shift + 1)
            if symbols[:n] == symbols[shift : shift + n]
        )

    assert z_function(symbols, len(symbols)) == {
        i: common_prefix_length(i)
        for i in range(1, len(symbols))
        if common_prefix_length(i)
    }


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(12, 1, 100),
        TilingConfig(2, 1, 10**6),
        TilingConfig(31, 50, 0),
    ],
    ids=repr,
)
def test_finds_all_runs_regardless_of_tiling(spark, tiling):
    texts = generate_repetitive_texts()
    result = (
        collapse_runs(documents(spark, enumerate(texts)), tiling)
        .orderBy("doc_id")
        .collect()
    )
    assert len(result) == len(texts) and sum(len(row.runs) for row in result) > 400
    for row in result:
        runs = find_periodic_runs(row.text.split(), tiling.min_length)
        assert (row.runs, row.collapsed) == (
            runs,
            remove_repeats(row.text.split(), runs),
        )


def test_run_is_collapsed_to_first_period(spark):
    docs = documents(spark, [(1, "Well,\n" + "buy  it\tnow " * 4 + "buy it. Bye")])
    assert find_runs(docs).collect() == [(1, 1, 13, 3)]
    assert collapse_runs(docs).first().collapsed == "Well, buy it now it. Bye"


def test_splits_words_only_on_ascii_whitespace(spark):
    texts = [
        separator.join(["", *["é"] * 12, ""])
        for separator in " \t\n\v\f\r\x1c\x1f\x85\xa0\N{EM SPACE}\0"
    ]
    for row in collapse_runs(
        documents(spark, enumerate([*texts, " a\r\n b\x85 \v"]))
    ).collect():
        words = split_words(row.text)
        assert (row.runs, row.collapsed) == (
            find_periodic_runs(words),
            remove_repeats(words, find_periodic_runs(words)),
        )


def test_edge_case_rows(spark):
    repeated_word = "x " * 12
    repeated_pair = "y z " * 6
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, repeated_word),
        (None, repeated_word),
        (None, repeated_pair),
        (4, repeated_word),
        (4, "x"),
    ]
    docs = with_extra_columns(documents(spark, rows), "runs", "doc", "period", "tail")
    distinct_rows = [
        (None, [(0, 1, 12)], "x"),
        (None, [(0, 2, 12)], "y z"),
        (4, [(0, 1, 12)], "x"),
        (4, [], "x"),
    ]
    expected = [(1, [], ""), (2, [], ""), (3, [], ""), distinct_rows[0], *distinct_rows]
    assert_rows_equal(
        collapse_runs(docs).select("doc_id", "runs", "collapsed", "tail"),
        [(*row, "tail") for row in expected],
    )
    assert_rows_equal(
        find_runs(docs), [(None, 0, 12, 1), (None, 0, 12, 2), (4, 0, 12, 1)]
    )
    assert collapse_runs(docs.limit(0)).collect() == []


def test_very_long_texts_and_periods(spark):
    unit = " ".join(map(str, range(70_001)))
    result = collapse_runs(
        documents(spark, [(1, "la " * 300_000), (2, f"start {unit} {unit} 0 1 end")])
    )
    expected = [
        (1, [(0, 1, 300_000)], "la"),
        (2, [(1, 70_001, 140_004)], f"start {unit} end"),
    ]
    assert_rows_equal(result.select("doc_id", "runs", "collapsed"), expected)
