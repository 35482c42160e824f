"""Tests for region tracking over logged detections, with expected values computed manually for a sample stream."""

import pytest

from feltwork import schemas
from feltwork.operators.tracking import (
    FRAMES_PER_SLICE,
    Rules,
    first_target_box,
    miss_streak,
    track_region,
    tracking_episodes,
)
from feltwork.queries import screens_sql
from feltwork.sources.catalog import CAPTURE_STREAMS, FRAME_DETECTIONS
from tests.builders import box, make_detection, table
from tests.compare import assert_matches_sql, assert_rows_equal

OTHER_CLASS_BOX = box(0)
BOX_CASES = [
    [],
    [OTHER_CLASS_BOX, box(13, 100, 50, 900, 650), box(13, 0, 0, 10, 10)],
    [box(13, 1, 1, 801, 601, conf=1.0)],
    [OTHER_CLASS_BOX] * 3,
    [OTHER_CLASS_BOX] * 2,
    None,
    [*[OTHER_CLASS_BOX] * 5, box(13, 1, 0, 101, 60)],
]


@pytest.fixture
def detections(spark):
    return table(
        spark,
        [make_detection(1, n, boxes) for n, boxes in enumerate(BOX_CASES, 1)] * 2,
        schemas.FRAME_DETECTIONS,
    )


@pytest.mark.parametrize("slice_frames", [1, 3, 1000])
def test_region_follows_target_resets_and_allows_negative_coordinates(
    spark, detections, many_slices, slice_frames
):
    assert_rows_equal(
        track_region(
            detections, table(spark, [], schemas.CAPTURE_STREAMS), Rules(), slice_frames
        ).drop("stream_id"),
        [
            (1, False, 1, 0, 0, 1920, 1080),
            (2, True, 0, 98, 48, 901, 653),
            (3, True, 0, 97, 47, 900, 652),
            (4, False, 3, 97, 47, 900, 652),
            (5, False, 5, 0, 0, 1920, 1080),
            (6, False, 6, 0, 0, 1920, 1080),
            (7, True, 0, -1, -2, 102, 63),
        ],
    )


def test_target_class_and_max_misses_are_configurable(spark, detections):
    streams_df = table(
        spark,
        [{"stream_id": 1, "screen_width": 64, "screen_height": 48}],
        schemas.CAPTURE_STREAMS,
    )
    regions_df = track_region(
        detections, streams_df, Rules(target_class=0, max_misses=1)
    ).filter("frame_no BETWEEN 2 AND 3")
    assert_rows_equal(
        regions_df, [(1, 2, True, 0, -2, -2, 2, 4), (1, 3, False, 1, 0, 0, 64, 48)]
    )
    with pytest.raises(ValueError, match="max_misses"):
        Rules(max_misses=0)


def test_tracking_episodes(detections, many_slices):
    expected = [
        (1, 1, 2, 5, 4, 2, True, 3.0, 0.75),
        (1, 2, 7, 7, 1, 1, False, 0.0, 0.5),
    ]
    assert_rows_equal(tracking_episodes(detections), expected)


def test_first_target_box_and_miss_streak(detections):
    targets_df = (
        first_target_box(detections)
        .dropna(subset="target")
        .select("frame_no", "target.x1")
        .distinct()
    )
    assert_rows_equal(targets_df, [(2, 100.0), (3, 1.0), (7, 1.0)])
    expected_streaks = [
        (1, n, misses == 0, misses) for n, misses in enumerate([1, 0, 0, 3, 5, 6, 0], 1)
    ]
    assert_rows_equal(miss_streak(detections, slice_frames=2), expected_streaks)


@pytest.mark.parametrize("slice_frames", [1, 2, 7, 40])
@pytest.mark.parametrize("tables", ["small_dir", "scrambled_dir"])
def test_regions_match_single_pass_sql_for_any_slice_size(
    spark, request, tables, slice_frames
):
    data_dir = request.getfixturevalue(tables)
    detections_df = FRAME_DETECTIONS.read(spark, data_dir)
    streams_df = CAPTURE_STREAMS.read(spark, data_dir)
    assert_matches_sql(
        track_region(detections_df, streams_df, Rules(), slice_frames),
        screens_sql.REGIONS,
        data_dir,
    )


def test_long_stream_is_tracked_across_default_slice_boundaries(spark):
    """Each hit shifts the region one pixel right. The last five of every 100,000 frames miss, resetting the region."""
    hit_expr = "array(named_struct('cls', 13, 'conf', 1D, 'x1', 3D, 'y1', 2D, 'x2', 9D, 'y2', 9D))"
    frames_df = spark.range(250_000).selectExpr(
        "7L AS stream_id",
        "id AS frame_no",
        f"if(id % 100000 < 99995, {hit_expr}, NULL)",
    )
    duplicates_df = spark.range(125_000).selectExpr(
        "7L", f"{FRAMES_PER_SLICE}L", hit_expr
    )
    detections_df = frames_df.union(duplicates_df).toDF(
        "stream_id", "frame_no", "boxes"
    )
    regions_df = track_region(detections_df, table(spark, [], schemas.CAPTURE_STREAMS))
    is_correct = "x1 = least((frame_no + 1) % 100000, 99995) AND misses = greatest(frame_no % 100000 - 99994, 0)"
    assert_rows_equal(
        regions_df.selectExpr("count(*)", f"count_if({is_correct})"),
        [(250_000, 250_000)],
    )
