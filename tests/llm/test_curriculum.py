"""Test mixing targets against hand-computed values, and training order against the schedule integrals."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from feltwork.llm import queries
from feltwork.llm.curriculum import (
    MixConfig,
    assign_schedules_round_robin,
    mix_documents,
    schedule_documents,
    sort_into_training_order,
    with_stored_positions,
)
from feltwork.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, with_extra_columns


def corpus(spark, counts: dict, words: int = 10):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "w " * words, None, source) for n, source in enumerate(sources)]
    )


def test_schedules_are_assigned_round_robin_in_code_point_order_with_nulls_last(
    spark, many_slices
):
    docs = corpus(spark, dict.fromkeys(["b", None, "a", "Z", "é", "a10", "a2"], 2))
    assigned = assign_schedules_round_robin(docs, [[1], [2], [3]]).selectExpr(
        "source", "schedule[0]"
    )
    assert_rows_equal(
        assigned, zip(["Z", "a", "a10", "a2", "b", "é", None], [1.0, 2.0, 3.0] * 3)
    )


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    docs = corpus(spark, {"a": 100, "b": 30, "c": 2, None: 68})
    scheduled = schedule_documents(
        docs, assign_schedules_round_robin(docs, queries.SCHEDULES)
    )
    word_counts = scheduled.selectExpr(
        "source", "target", "size * size(positions) AS taken"
    )
    source_totals = word_counts.groupBy("source", "target").sum("taken")
    # Of 2,000 words, c would get 857 but is capped at 60. Then b would get 970 but is capped at 900.
    assert_rows_equal(
        source_totals,
        [("a", 520.0, 520), ("b", 900.0, 900), ("c", 60.0, 60), (None, 520.0, 520)],
    )


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs = corpus(spark, {"fading": 300, "late": 300, "steady": 300}, words=1)
    schedules = assign_schedules_round_robin(docs, [[2, 0], [0, 0, 4], [1]])
    ordered = sort_into_training_order(
        schedule_documents(docs, schedules, MixConfig(budget=2))
    ).collect()
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    for progress in (0.25, 0.5, 0.8, 1.0):
        expected_shares = {
            "fading": 1 - (1 - progress) ** 2,
            "late": max(2 * progress - 1, 0) ** 2,
            "steady": progress,
        }
        seen = Counter(row.source for row in ordered if row.position <= progress)
        assert all(
            abs(seen[source] - 600 * share) <= 1
            for source, share in expected_shares.items()
        )
    repartitioned = sort_into_training_order(
        schedule_documents(
            docs.repartition(5), schedules, MixConfig(budget=2, queue_bits=1)
        )
    )
    assert repartitioned.collect() == ordered


def test_positions_match_numerically_integrated_schedules(spark):
    rng = random.Random(3)
    schedules = {"a": [1, 5], "b": [4, 0.5, 2], "c": [1, 1]}
    rows = [
        (n, "w " * rng.randint(1, 40), None, rng.choice("abbbbcccccccc"))
        for n in range(200)
    ]
    docs = documents(spark, rows).withColumn(
        "ticket", xxhash64("doc_id", "text", lit(0))
    )
    scheduled = (
        schedule_documents(
            docs, assign_schedules_round_robin(docs, list(schedules.values()))
        )
        .orderBy("ticket")
        .collect()
    )
    sizes = {
        name: sum(len(text.split()) for _, text, _, source in rows if source == name)
        for name in schedules
    }
    grid = np.linspace(0, 1, 200_001)
    curves = {
        name: np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    weights = {name: curve.mean() for name, curve in curves.items()}
    targets = Counter()
    for _ in range(sum(sizes.values())):
        below_cap = (name for name in schedules if targets[name] < 3 * sizes[name])
        targets[
            min(below_cap, key=lambda name: (targets[name] + 0.5) / weights[name])
        ] += 1
    for name, curve in curves.items():
        queue = [row for row in scheduled if row.source == name]
        cumulative_target, consumed, positions = (
            curve.cumsum() / curve.sum() * queue[0].target,
            0,
            defaultdict(list),
        )
        assert abs(queue[0].target - targets[name]) <= 1
        for row in queue * 3:
            if consumed + row.size / 2 < row.target:
                positions[row.doc_id].append(
                    grid[np.searchsorted(cumulative_target, consumed + row.size / 2)]
                )
            consumed += row.size
        assert all(
            row.positions == pytest.approx(positions[row.doc_id], abs=1e-4)
            for row in queue
        )


@pytest.mark.parametrize("stored", [True, False])
def test_stored_positions_match_sort_order(spark, many_slices, stored):
    rows = [(n, "w" * n or None) for n in range(300)]
    docs = with_extra_columns(documents(spark, rows), "file", "Position").orderBy(
        "doc_id"
    )
    numbered = with_stored_positions(
        materialize(docs, file_rows=25) if stored else docs
    )
    assert_rows_equal(
        numbered.select("doc_id", "file", "position"),
        [(n, "file", n) for n in range(300)],
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \t\n", None, "a"),
        (None, "x\xa0y z", None, "a"),
        (None, "x\xa0y z", None, "a"),
    ]
    rows += [
        (3, "w " * 300_000, None, "a"),
        (4, "", None, "empty"),
        (5, "unlisted", None, "other"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "Size", "origin", "position", "weight"
    )
    schedules = assign_schedules_round_robin(docs.where("source != 'other'"), [[1]])
    scheduled = schedule_documents(docs, schedules, MixConfig(budget=10))
    assert_rows_equal(
        scheduled.selectExpr("doc_id", "size", "size(positions)", "origin"),
        [
            (*row, "origin")
            for row in [
                (1, 0, 0),
                (2, 0, 0),
                (None, 2, 3),
                (None, 2, 3),
                (3, 300_000, 3),
                (4, 0, 0),
                (5, 1, 0),
            ]
        ],
    )
    mixed = mix_documents(docs, schedules, MixConfig(budget=10))
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(
        mixed.select("doc_id", "Size", "position"),
        [(n, "Size", "position") for n in (None, None, 3) * 3],
    )


def test_each_source_is_within_half_a_document_of_target_on_real_table(
    spark, small_dir
):
    mix = queries.curriculum_mix(spark, small_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "max", "target": "first", "taken": "sum"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (mix.taken <= 3 * mix["size"]).all() and mix.doc_id.is_unique
