"""Test the prefix-filtered join against a brute-force sliding-window comparison."""

import random
import re
from math import ceil

import pytest

from feltwork.llm import queries, queries_sql
from feltwork.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import benchmark, documents, generate_text, with_extra_columns


def split(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], rule: ContaminationRule
) -> tuple:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        window_size = min(len(item), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1):
            for start in range(len(words) - window_size + 1):
                match_count = sum(
                    words[start + n : start + n + shingle_size]
                    == item[item_start + n : item_start + n + shingle_size]
                    for n in offsets
                )
                if match_count >= ceil(rule.containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(9, 2, containment=0.75)]
)
def test_matches_brute_force_on_small_vocabulary(spark, rule):
    rng = random.Random(3)

    def random_text(count: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "É"]) + rng.choice([" ", ",\n", "_"])
            for _ in range(count)
        )

    items = [
        (n + 7, random_text(count))
        for n, count in enumerate([4, 5, 6, 12, 13, 14, 30, 30])
    ] + [(1, "é"), (2, "é a")]
    texts = [
        random_text(rng.randint(0, 60))
        + rng.choice(items)[1][rng.randint(0, 9) :]
        + random_text(9)
        for _ in range(60)
    ]
    texts += [item for _, item in items]
    result = detect_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), rule
    )
    expected = [
        (n, *brute_force_contamination(text, items, rule))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, small_dir),
        queries_sql.BENCHMARK_CONTAMINATION,
        small_dir,
    )


def test_edge_case_rows_and_five_percent_threshold_boundary(spark):
    items = [
        (1, "needle"),
        (1, "needle"),
        (10, "Needle!"),
        (9, "needle"),
        (2, None),
        (3, " ?"),
        (None, "pin"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "needle" + " x" * 19),
        (4, "needle" + " x" * 20),
        (5, "pin"),
        (5, "pin"),
    ]
    rows += [
        (None, "pin"),
        (None, "clean"),
        (6, generate_text(random.Random(4), 200_000) + " needle"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "words", "doc", "n_hit", "item_id"
    )
    result = detect_contamination(
        docs, with_extra_columns(benchmark(spark, items), "doc_id", "window")
    )
    needle_ids = ["1", "10", "9"]
    assert_rows_equal(
        result.select(
            "doc_id", "n_words", "n_hit", "item_ids", "spans.start", "contaminated"
        ),
        [
            (1, 0, 0, [], [], False),
            (2, 0, 0, [], [], False),
            (3, 20, 1, needle_ids, [0], True),
            (4, 21, 1, needle_ids, [0], False),
            (5, 1, 1, [], [0], True),
            (None, 1, 1, [], [0], True),
            (None, 1, 0, [], [], False),
            (6, 200_001, 1, needle_ids, [200_000], False),
        ],
    )


@pytest.mark.parametrize(
    "items, kept",
    [([(1, "pin")], ["clean", "clean", None]), ([], ["clean", "clean", None, "pin"])],
)
def test_drops_only_contaminated_rows(spark, items, kept):
    docs = with_extra_columns(
        documents(spark, [(None, "pin"), (None, "clean"), (None, "clean"), (1, None)]),
        "doc",
    )
    result = drop_contaminated(docs, benchmark(spark, items))
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result.select("text", "doc"), [(text, "doc") for text in kept])
