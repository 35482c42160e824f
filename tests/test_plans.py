"""Test physical plans and skew handling: a hot key with a third of all rows must be split across tasks."""

import re
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from feltwork.models.detectors import ColourDetector
from feltwork.operators import closed_loop, frames, tracking
from feltwork.operators.joins import lookup_join, skew_join
from feltwork.operators.ordered import SLICE_COLUMN, OrderedSequences
from feltwork.queries import coaching, hands, players, profiles
from feltwork.session import setting
from feltwork.sources.catalog import CAPTURE_STREAMS, FRAME_DETECTIONS, SCREEN_FRAMES
from feltwork.sources.folders import list_log_files
from feltwork.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.jobs import counting_jobs


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    return spark.range(0, 30_000, numPartitions=8).select(
        key, "id", (xxhash64("id") % 100).alias("value")
    )


def test_parsing_uses_one_scan_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(hands.build_action_log(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query", [hands.split_hands, hands.parse_hand_headers, hands.parse_rosters]
)
def test_header_and_roster_parsing_does_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, small_dir))


def test_replies_are_decoded_once_without_python_udfs(spark, small_dir):
    plan = get_executed_plan(coaching.select_opponents(spark, small_dir))
    assert plan.count('{"items": [') == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(profiles.hand_winnings(spark, small_dir))
    assert "EqualTo(stage,showdown)" in plan
    assert (
        "struct<hand_id:string,player:string,stage:string,winner:string,chips_won:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        players.stakes_leaderboard,
        players.sample_hands_for_review,
        hands.true_net_results,
    ],
)
def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(query(spark, small_dir))
    )


def test_file_listing_is_materialized_as_parquet(spark, raw):
    (raw / "a").touch()
    assert "FileScan parquet" in get_executed_plan(list_log_files(spark, raw))


def test_tracking_is_lazy_and_scans_frames_once(spark, small_dir):
    detections_df = FRAME_DETECTIONS.read(spark, small_dir)
    streams_df = CAPTURE_STREAMS.read(spark, small_dir)
    with counting_jobs(spark) as job_ids:
        regions_df = tracking.track_region(detections_df, streams_df, slice_frames=16)
    regions_df.collect()
    final_plan = get_executed_plan(regions_df).partition("== Initial Plan ==")[0]
    assert (
        not job_ids
        and len(re.findall("FileScan.*frame_no", final_plan))
        == final_plan.count("ReusedExchange")
        == 1
    )


def test_tracking_shuffles_frames_once_with_broadcast_disabled(spark, small_dir):
    detections_df = FRAME_DETECTIONS.read(spark, small_dir)
    streams_df = CAPTURE_STREAMS.read(spark, small_dir)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan_above_scan, _, scan = get_executed_plan(
            tracking.track_region(detections_df, streams_df)
        ).partition("FileScan")
    assert plan_above_scan.count("Exchange") == 1 and "frame_no" in scan.splitlines()[0]


def test_describe_tables_counts_model_calls_during_write(spark, small_dir):
    coaching.describe_tables(spark, small_dir)
    with counting_jobs(spark) as job_ids:
        coaching.describe_tables(spark, small_dir)
    assert 0 < len(job_ids) <= 10


def test_full_frames_are_shuffled_once_and_only_in_closed_loop_tracking(
    spark, small_dir
):
    frames_df = SCREEN_FRAMES.read(spark, small_dir)
    detection_plan = get_executed_plan(
        frames.detect_objects(frames.crop_frames(frames_df), ColourDetector())
    )
    assert "Exchange" not in detection_plan[detection_plan.index("MapInArrow") :]
    preparation_plan = get_executed_plan(frames.prepare_frames(frames_df))
    assert "Exchange" not in preparation_plan[: preparation_plan.index("FileScan")]
    with mock.patch.object(
        closed_loop, "materialize", wraps=materialize
    ) as materialize_spy:
        closed_loop.track_table_in_frames(frames_df, ColourDetector())
    assert (
        get_executed_plan(materialize_spy.mock_calls[0].args[0]).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, lopsided, max_bytes, join
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = lookup_join(
            lopsided, spark.range(1, 500).toDF("key"), ["key"], "left_anti", max_bytes
        )
        assert (
            join in get_executed_plan(joined_df)
            and joined_df.count() == lopsided.where("key = 0").count()
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, lopsided):
    skew_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as exit_stack:
        for name, value in skew_config.items():
            exit_stack.enter_context(setting(spark, name, value))
        key_counts_df = lopsided.groupBy("key").count()
        joined_dfs = skew_join(lopsided, key_counts_df, ["key"]), lopsided.join(
            key_counts_df, "key"
        )
        actual_df, expected_df = (
            df.groupBy("key").sum("value", "count") for df in joined_dfs
        )
        assert_rows_equal(actual_df, expected_df)
        assert "skew=true" in get_executed_plan(actual_df)


def test_hot_key_is_sliced_and_running_aggregates_stay_exact(lopsided, many_slices):
    sequences = OrderedSequences(["key"], ["id"])
    sliced_df = sequences.cut(lopsided)
    assert (
        sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 30_000 / 5
    )
    running_sum_df = sequences.running_sum(
        sliced_df, {"total": col("value")}, restart=col("id").isin(3, 21_000, 77)
    )
    running_max_df = sequences.running_max(running_sum_df, {"peak": col("total")})
    state_by_key, expected = {}, []
    for key, row_id, value in sorted(lopsided.collect()):
        total, peak = state_by_key.get(key, (0, value))
        total = value + (0 if row_id in (3, 21_000, 77) else total)
        state_by_key[key] = total, max(peak, total)
        expected.append((row_id, *state_by_key[key]))
    assert_rows_equal(running_max_df.select("id", "total", "peak"), expected)
