"""Tests for batched model inference. All models, networks and replies are synthetic."""

import io
import json
import sys
import uuid
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from feltwork import schemas
from feltwork.models.batches import BatchModel, predict_all
from feltwork.models.chat import HostedModel
from feltwork.models.detectors import Box, ColourDetector, OnnxDetector
from feltwork.operators.closed_loop import follow_runs, track_table_in_frames
from feltwork.operators.frames import crop_frames, detect_objects
from feltwork.operators.inference import Assistant, complete_requests
from feltwork.operators.tracking import Rules
from feltwork.plans.coaching import answer_requests
from tests import brute_force
from tests.builders import make_frame, table
from tests.compare import assert_rows_equal


def test_detect_objects_batches_frames_and_preserves_box_order(spark):
    def predict_batch(images):
        return [
            [Box(cls, len(images), 0, 0, int(image.max()), 1) for cls in (7, 2, 5)]
            for image in images
        ]

    frames = [
        make_frame(1, n, np.full((1 + n % 3, 2, 3), n, np.uint8)) for n in range(70)
    ]
    frames_df = table(spark, frames, schemas.SCREEN_FRAMES).coalesce(1)
    detections_df = detect_objects(
        crop_frames(frames_df), lambda: BatchModel(predict_batch), batch_frames=32
    )
    expected = [(n, [7, 2, 5], n, 32 if n < 64 else 6) for n in range(70)]
    assert_rows_equal(
        detections_df.selectExpr(
            "frame_no", "boxes.cls", "boxes[0].x2", "boxes[0].conf"
        ),
        expected,
    )


def generate_recordings(
    n_streams: int, n_frames: int, change_probability: float
) -> list[dict]:
    """Generate frames of a green table that moves or is hidden with ``change_probability`` at each frame."""
    rng, frames = np.random.default_rng(n_streams), []
    for stream_id in range(n_streams):
        for frame_no in range(n_frames):
            if frame_no == 0 or rng.random() < change_probability:
                screen, (top, left) = np.zeros((20, 30, 3), np.uint8), rng.integers(
                    0, 12, 2
                )
                screen[top : top + 7, left : left + 9, 1] = 200 * (
                    frame_no == 0 or rng.random() < 0.7
                )
            frames.append(make_frame(stream_id, frame_no, screen))
    return frames


@pytest.mark.parametrize(
    "n_streams, n_frames, restless, most_calls",
    [
        (1, 600, 0, 45),
        (1, 600, 0.1, 350),
        (1, 600, 1, 600),
        (60, 10, 0.3, 60),
        (7, 90, 0.05, 200),
    ],
)
def test_batched_closed_loop_matches_sequential_reference(
    n_streams, n_frames, restless, most_calls
):
    frames = generate_recordings(n_streams, n_frames, restless)
    colour_detector = ColourDetector()()
    batch_sizes = []

    def predict_batch(images):
        batch_sizes.append(len(images))
        return predict_all(colour_detector, images)

    def run_tracking(detector) -> list[tuple]:
        duplicated_frames = (
            {**frame, "run": 0, "is_seed": False} for frame in frames for _ in range(2)
        )
        rows = follow_runs(lambda: detector, Rules(), 16, duplicated_frames)
        return [
            (row["stream_id"], row["frame_no"], row["hit"], *row["after"][:4])
            for row in rows
        ]

    expected = sorted((*row[:3], *row[4:]) for row in brute_force.closed_loop(frames))
    assert run_tracking(BatchModel(predict_batch)) == expected
    assert (
        len(batch_sizes) <= most_calls
        and max(batch_sizes) <= 16
        and sum(batch_sizes) <= 2 * len(frames)
    )
    batch_sizes.clear()
    assert run_tracking(lambda image: predict_batch([image])[0]) == expected and len(
        batch_sizes
    ) == len(frames)


@pytest.mark.parametrize("batch_frames", [1, 5])
def test_tracked_regions_match_reference_with_batching_and_slicing(
    spark, many_slices, batch_frames
):
    frames = generate_recordings(3, 150, 0.2)
    frames_df = table(spark, frames, schemas.SCREEN_FRAMES)
    tracked_df = track_table_in_frames(
        frames_df, ColourDetector(), batch_frames=batch_frames
    )
    assert_rows_equal(tracked_df, brute_force.closed_loop(frames))
    with pytest.raises(ValueError, match="batch_frames"):
        track_table_in_frames(frames_df, ColourDetector(), batch_frames=0)


def test_colour_detector_matches_reference_on_mixed_image_sizes():
    rng = np.random.default_rng(0)
    images = [
        rng.integers(60, 150, (*rng.integers(0, 5, 2), 3), np.uint8) for _ in range(300)
    ]
    for image, boxes in zip(images, predict_all(ColourDetector()(), images)):
        assert boxes == brute_force.detect_confident_boxes(image.tolist())


@pytest.mark.parametrize(
    "declared, tensors", [("batch", [5]), (None, [5]), (2, [2, 2, 2]), (1, [1] * 5)]
)
def test_onnx_detector_respects_declared_batch_dimension(declared, tensors):
    def fake_run(_, inputs):
        return [
            np.array(
                [[[0, 0, 8, 8, image[0, 0, 0], 13]] for image in inputs["images"]],
                np.float32,
            )
        ]

    runtime = mock.Mock()
    session = runtime.InferenceSession.return_value
    session.get_inputs.return_value = [
        SimpleNamespace(name="images", shape=[declared, 3, 8, 8])
    ]
    session.run.side_effect = fake_run
    with mock.patch.dict(sys.modules, onnxruntime=runtime):
        detector = OnnxDetector("network.onnx", size=8, min_confidence=0)()
    detections = predict_all(
        detector, [np.full((side, side, 3), 51 * side, np.uint8) for side in range(6)]
    )
    assert detections[0] == []
    assert np.allclose(
        detections[1:], [[(13, side / 5, 0, 0, side, side)] for side in range(1, 6)]
    )
    assert [len(call.args[1]["images"]) for call in session.run.mock_calls] == tensors


@pytest.mark.parametrize("threads", [1, 3])
def test_requests_are_batched_and_failures_are_isolated_per_row(spark, threads):
    def predict_batch(calls):
        requests = [call["request"] for call in calls]
        if "13" in requests:
            raise OSError("one request has brought down the whole batch")
        overrides = {"21": ValueError("refused"), "22": None}
        return [
            overrides.get(request, f"{request} of {len(calls)}")
            for request in requests
            if request != "35"
        ]

    requests_df = spark.range(0, 50, numPartitions=1).withColumn(
        "request", col("id").cast("string")
    )
    config = Assistant(
        lambda: BatchModel(predict_batch), tasks=1, threads=threads, batch_calls=10
    )
    rows = complete_requests(requests_df, config).collect()
    errors = {
        row.id: (row.error, (row.error_detail or "").partition(":")[0])
        for row in rows
        if row.error
    }
    expected_failures = {13: "OSError", 21: "ValueError", 35: "ValueError"}
    assert errors == {
        22: ("no_reply", ""),
        **{n: ("model_failed", exc_type) for n, exc_type in expected_failures.items()},
    }
    assert all(row.reply.startswith(f"{row.id} of ") for row in rows if not row.error)
    assert len(rows) == 50 and sum(row.reply == f"{row.id} of 10" for row in rows) == 28


def test_retried_request_reuses_idempotency_key(spark, tmp_path, out):
    def predict_batch(calls):
        (tmp_path / f"{uuid.uuid4()}.keys").write_text(
            " ".join(sorted(call["request_sha256"] for call in calls))
        )
        return [TimeoutError()] * len(calls)

    requests_df = table(
        spark,
        [{"request_id": n, "play": f"play {n}"} for n in range(5)],
        schemas.ADVICE_REQUESTS,
    )
    for _ in range(2):
        answer_requests(
            requests_df,
            Assistant(lambda: BatchModel(predict_batch), tasks=1),
            out,
            "{play}",
        )
    first_keys, second_keys = (
        key_file.read_text().split() for key_file in tmp_path.glob("*.keys")
    )
    assert first_keys == second_keys and len(set(first_keys)) == 5


def test_hosted_model_sends_idempotency_key():
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "Fold."}}]}).encode()
    )
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        HostedModel("https://model.invalid")()(
            {"request": "{}", "request_sha256": "abc"}
        )
    assert mock_urlopen.call_args.args[0].get_header("Idempotency-key") == "abc"
