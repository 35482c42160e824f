"""Tests for frame preprocessing, detection and closed-loop tracking against per-pixel reference implementations."""

import hashlib
import sys
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from feltwork import schemas
from feltwork.models.detectors import Box, ColourDetector, OnnxDetector
from feltwork.operators.closed_loop import track_table_in_frames
from feltwork.operators.frames import invalid_frames
from feltwork.operators.tracking import Rules
from feltwork.plans.vision import store_frame_boxes
from feltwork.queries import screens
from feltwork.sources.scratch import materialize
from tests import brute_force
from tests.builders import make_frame, table
from tests.compare import assert_rows_equal


@pytest.fixture(params=["small_dir", "scrambled_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def recorded(folder):
    return brute_force.deduplicate_and_sort_frames(
        pq.read_table(f"{folder}/screen_frames.parquet").to_pylist()
    )


def test_prepared_frames_match_reference(spark, folder, recorded):
    def summarize_frame(rows):
        if isinstance(rows, str):
            return (*[None] * 6, rows)
        content = bytes(value for row in rows for pixel in row for value in pixel)
        return (
            len(rows),
            len(rows[0]),
            hashlib.md5(content).hexdigest(),
            *(sum(content[n::3]) for n in range(3)),
            None,
        )

    expected = [
        (
            frame["stream_id"],
            frame["frame_no"],
            *summarize_frame(brute_force.preprocess_frame(frame)),
        )
        for frame in recorded
    ]
    assert_rows_equal(screens.prepare_frames(spark, folder), expected)


def test_detected_boxes_match_reference(spark, folder, recorded):
    expected = [
        (frame["stream_id"], frame["frame_no"], box_no, cls, *corners)
        for frame in recorded
        if not isinstance(rows := brute_force.preprocess_frame(frame), str)
        for box_no, (cls, corners) in enumerate(
            brute_force.find_colour_boxes(rows).items()
        )
    ]
    assert_rows_equal(screens.detect_objects(spark, folder), expected)


def test_closed_loop_tracking_matches_reference_with_single_slice(
    spark, folder, recorded
):
    assert_rows_equal(
        screens.track_table_in_frames(spark, folder), brute_force.closed_loop(recorded)
    )


def test_closed_loop_tracking_matches_reference_with_multiple_slices(
    spark, folder, recorded, many_slices
):
    assert_rows_equal(
        screens.track_table_in_frames(spark, folder), brute_force.closed_loop(recorded)
    )


def test_tracking_is_consistent_across_slices_when_state_depends_on_first_frame(
    spark, many_slices
):
    one_table_image = np.zeros((20, 40, 3), np.uint8)
    one_table_image[4:9, 3:9, 1] = 200
    two_table_image = one_table_image + one_table_image[:, ::-1]
    frames = [
        make_frame(1, n, two_table_image if n else one_table_image) for n in range(24)
    ]
    frames_df = table(spark, frames * 2, schemas.SCREEN_FRAMES)
    with mock.patch(
        "feltwork.operators.closed_loop.materialize", wraps=materialize
    ) as materialize_spy:
        tracked_df = track_table_in_frames(
            frames_df, ColourDetector(), Rules(max_misses=2)
        )
    assert_rows_equal(tracked_df, [(1, n, True, 0, 1, 2, 10, 12) for n in range(24)])
    assert materialize_spy.call_count <= 3


def test_stores_empty_box_lists_and_rejects_invalid_frames(spark, out):
    grey_image = np.full((2, 2, 3), 90, np.uint8)
    oversized_dims = {"height": 2**31 - 1, "width": 2**31 - 1, "channels": 4}
    rows = [
        make_frame(1, 1, grey_image),
        make_frame(1, 2, grey_image, channels=1),
        make_frame(1, 3, grey_image, **oversized_dims),
    ]
    frames_df = table(spark, rows, schemas.SCREEN_FRAMES)
    assert_rows_equal(store_frame_boxes(frames_df, ColourDetector(), out), [(1, 1, [])])
    assert_rows_equal(
        invalid_frames(frames_df).select("frame_no", "n_bytes"), [(2, 12), (3, 12)]
    )


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode a protobuf message. Supports only single-byte varints and byte strings shorter than 16 kB."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
                + value
            )
    return encoded


def test_onnx_model_runs_in_spark_tasks(spark, tmp_path, out):
    pytest.importorskip("onnxruntime")
    # Build a single-node ONNX model that always returns the same box.
    box_tensor = message(
        (1, 1),
        (1, 1),
        (1, 6),
        (2, 1),
        (8, b"box"),
        (9, np.float32([0, 2, 4, 8, 0.5, 13]).tobytes()),
    )
    float_type = message((1, message((1, 1))))
    io_fields = [
        (field_number, message((1, name), (2, float_type)))
        for field_number, name in [(11, b"images"), (12, b"boxes")]
    ]
    graph = message(
        (1, message((1, b"box"), (2, b"boxes"), (4, b"Identity"))),
        (2, b"one box"),
        (5, box_tensor),
        *io_fields,
    )
    (tmp_path / "network.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    frames_df = table(
        spark, [make_frame(1, 1, np.zeros((4, 4, 3), np.uint8))], schemas.SCREEN_FRAMES
    )
    boxes_df = store_frame_boxes(
        frames_df, OnnxDetector(str(tmp_path / "network.onnx"), size=8), out
    )
    assert_rows_equal(boxes_df.first().boxes, [(13, 0.5, 0, 1, 2, 4)])


def test_onnx_detector_letterboxes_input_and_rescales_boxes():
    mock_runtime = mock.Mock()
    session = mock_runtime.InferenceSession.return_value
    session.get_inputs.return_value = [
        SimpleNamespace(name="images", shape=[1, 3, 8, 8])
    ]
    session.run.return_value = [
        np.array([[[2, 2, 10, 4, 0.5, 13], [0, 0, 1, 1, 0.125, 0]]], np.float32)
    ]
    with mock.patch.dict(sys.modules, onnxruntime=mock_runtime):
        detect = OnnxDetector("network.onnx", size=8)()
    assert detect(np.full((2, 4, 3), 255, np.uint8)) == [
        Box(13, 0.5, 1.0, 1.0, 4.0, 2.0)
    ]
    model_input = session.run.call_args.args[1]["images"]
    assert (
        model_input.shape == (1, 3, 8, 8)
        and (model_input[:, :, :4] == 1).all()
        and (model_input[:, :, 4:] < 0.5).all()
    )
