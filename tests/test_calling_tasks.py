"""Tests that each inference task reads exactly one partition. All images and replies are synthetic."""

from unittest import mock

import pytest

from feltwork import schemas
from feltwork.models.chat import DigestModel
from feltwork.operators.inference import Assistant
from feltwork.plans import answers, coaching, profiles
from tests.builders import action, at, table

ASSISTANT = Assistant(DigestModel(), tasks=3)


@pytest.fixture
def screenshots(spark):
    common_fields = {"hero": "ash", "taken_at": at(0), "content": b"picture"}
    return table(
        spark,
        [{"snapshot_id": n, "path": f"{n}.png", **common_fields} for n in (1, 2, 2, 3)],
        schemas.SCREENSHOTS,
    )


@pytest.fixture
def called():
    with mock.patch.object(answers, "call_model", wraps=answers.call_model) as spy:
        yield spy


def assert_one_partition_per_task(calls_df) -> None:
    plan = calls_df._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and calls_df.rdd.getNumPartitions() == ASSISTANT.tasks


def test_coaching_does_not_coalesce_sorted_partitions(spark, screenshots, called, out):
    actions_df = table(spark, [action(1, "birch", action="folds")], schemas.ACTION_LOG)
    profiles.build_stages_reached(actions_df, out)
    profiles.build_by_stage(actions_df, out)
    coaching.coach_from_screenshots(screenshots, ASSISTANT, ASSISTANT, out, out)
    assert_one_partition_per_task(called.mock_calls[0].args[0])


def test_describe_tables_deduplicates_calls_and_uses_one_partition_per_task(
    screenshots, called, out
):
    descriptions_df = coaching.describe_tables(
        screenshots, ASSISTANT, out, list_players=False
    )
    calls_df = called.call_args.args[0]
    assert_one_partition_per_task(calls_df)
    assert sorted(row.snapshot_id for row in calls_df.collect()) == [1, 2, 3]
    assert sorted(
        row.snapshot_id for row in descriptions_df.collect() if row.situation
    ) == [1, 2, 2, 3]
