"""Tests for conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from feltwork.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from feltwork.llm.edit_lattice import Edge, find_shortest_path
from feltwork.schemas import LONG, STRING, build_schema
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.by_definition import build_conversation_report
from tests.llm.corpora import get_executed_plan, with_extra_columns

TURNS_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def generate_turns() -> list[tuple]:
    rng = random.Random(12)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "usher", "", None]
    texts = [
        *(f"Line {n}." for n in range(14)),
        "Why?\n",
        "cut of",
        "and",
        "",
        " \t",
        "\xa0",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(size * 2)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in zip(
            [None, *range(600)], rng.choices([1, 2, 3, 4, 5, 6, 9, 30], k=601)
        )
        for _ in range(size)
    ]


@pytest.mark.parametrize("piece_rows", [1024, 4, 1])
def test_repair_matches_brute_force_for_any_chunk_size(spark, many_slices, piece_rows):
    rows = generate_turns()
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    reports = {
        conv_id: build_conversation_report(conv_rows)
        for conv_id, conv_rows in rows_by_conv.items()
    }
    turns = with_extra_columns(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "piece",
        "audit",
        "conversation",
        "border",
    )
    chunks = materialize(repair_conversations(turns, piece_rows))
    assert_rows_equal(
        build_repair_report(chunks),
        [(conv_id, *report[:-1]) for conv_id, report in reports.items()],
    )
    expected_turns = [
        (conv_id, n, *message)
        for conv_id, report in reports.items()
        for n, message in enumerate(report[-1])
    ]
    assert_rows_equal(explode_repaired_turns(chunks), expected_turns)


def test_repairs_known_cases_with_one_shuffle(spark):
    cases = {
        (("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")): (0, "KKK"),
        (("user", "Hi!"),): (3, "KI"),
        (("assistant", "Hello."),): (3, "IK"),
        (("system", "Be brief."),): (4, "D"),
        (("user", "Hi!"), ("user", "Hello.")): (3, "KR"),
        (("user", "Hi!"), ("user", "Hi!")): (7, "KDI"),
        (("user", "Hi!"), ("assistant", "Hel")): (3, "KK"),
        (("user", "H"),): (4, "D"),
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, case in enumerate(cases)
        for turn, message in enumerate(case)
    ]
    chunks = repair_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    assert get_executed_plan(chunks).count("Exchange") == 1
    assert build_repair_report(chunks).orderBy("conv_id").select(
        "cost", "audit"
    ).collect() == list(cases.values())


def test_large_conversation_is_split_across_partitions(spark, many_slices):
    role = when((col("id") % 2 == 0) | (col("id") == 7001), "user").otherwise(
        "assistant"
    )
    text = concat(
        repeat(lit("long "), when(col("id") == 5, 10**6).otherwise(1)), "id", lit(".")
    )
    turns = (
        spark.range(12_000).select(lit(1), "id", role, text).toDF(*TURNS_SCHEMA.names)
    )
    chunks = materialize(
        repair_conversations(turns, 500).withColumn("task", spark_partition_id())
    )
    assert chunks.agg(
        F.max(F.size("repaired")), count_distinct("task") > 4
    ).first() == (500, True)
    assert build_repair_report(chunks).collect() == [
        (1, 0, 0, 0, 0, 2, 3, "K" * 7001 + "R" + "K" * 4998)
    ]


def test_empty_input_returns_empty_output(spark):
    chunks = repair_conversations(create_local_df(spark, [], TURNS_SCHEMA))
    assert (
        build_repair_report(chunks).collect()
        == explode_repaired_turns(chunks).collect()
        == []
    )


def test_shortest_path_is_none_when_target_is_unreachable():
    assert (
        find_shortest_path([[Edge("a", 0, 1, 1)], [Edge("b", 0, 2, 1)]], 0, 2) is None
    )
