"""Tests for detector metrics against an exact-arithmetic reference and manually computed examples."""

import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq

from feltwork import schemas
from feltwork.models.detectors import Box
from feltwork.operators.detection_scores import score_detector
from feltwork.queries import screens
from tests import brute_force
from tests.builders import make_frame, table
from tests.compare import assert_rows_equal


def compute_curve_metrics(
    boxes: list[tuple[float, bool]], n_ground_truth: int
) -> tuple:
    """Return the counts, precision, recall and average precision for ``(confidence, is_correct)`` boxes."""
    pr_curve = []
    for threshold in sorted({conf for conf, _ in boxes}, reverse=True):
        selected = [is_correct for conf, is_correct in boxes if conf >= threshold]
        pr_curve.append(
            (
                Fraction(sum(selected), len(selected)),
                Fraction(sum(selected), n_ground_truth),
            )
        )
    recall_deltas = (
        curr[1] - prev[1] for prev, curr in zip([(0, 0), *pr_curve], pr_curve)
    )
    average_precision = sum(
        delta * max(pr_curve[i:])[0] for i, delta in enumerate(recall_deltas)
    )
    n_correct = sum(is_correct for _, is_correct in boxes)
    return (
        n_ground_truth,
        len(boxes),
        n_correct,
        n_correct / len(boxes) if boxes else None,
        n_correct / n_ground_truth,
        float(average_precision),
    )


def test_colour_detector_scores_match_reference(spark, small_dir, many_slices):
    annotations = brute_force.get_valid_annotation_boxes(
        pq.read_table(f"{small_dir}/table_boxes.parquet").to_pylist()
    )
    detections, n_ground_truth = [], 0
    for frame in brute_force.deduplicate_and_sort_frames(
        pq.read_table(f"{small_dir}/screen_frames.parquet").to_pylist()
    ):
        true_box = annotations.get((frame["stream_id"], frame["frame_no"]))
        if brute_force.is_valid(frame) and (true_box or frame["has_table"] == 0):
            n_ground_truth += bool(true_box)
            boxes = brute_force.detect_confident_boxes(
                brute_force.crop_frame(frame, (0, 0, frame["width"], frame["height"]))
            )
            detections += [
                (
                    cls,
                    conf,
                    brute_force.compute_iou(corners, true_box) if true_box else 0,
                )
                for cls, conf, *corners in boxes
            ]
    expected = [
        (
            cls,
            iou_pct,
            *compute_curve_metrics(
                [
                    (conf, 100 * iou >= iou_pct)
                    for box_cls, conf, iou in detections
                    if box_cls == cls
                ],
                n_ground_truth,
            ),
        )
        for cls in (0, 13, 62)
        for iou_pct in range(50, 100, 5)
    ]
    assert_rows_equal(screens.score_table_detector(spark, small_dir), expected)
    assert max(row[-1] for row in expected) > 0.2


def test_only_most_confident_matching_box_per_frame_is_true_positive(spark):
    boxes_by_pixel_value = {
        1: [
            Box(13, 0.9, 0, 0, 10, 5),
            Box(13, 0.6, 0, 0, 10, 10),
            Box(13, 0.6, 0, 0, 10, 10),
        ],
        2: [Box(13, 0.8, 0, 0, 10, 10), Box(7, math.nan, 0, 0, math.inf, 10)],
        3: [Box(13, 1.0, 0, 0, 10, 10)],
        4: [],
    }
    labels = {1: 1, 2: 0, 3: 1, 4: None}
    frames = [
        make_frame(1, n, np.full((2, 2, 3), n, np.uint8), has_table=label)
        for n, label in labels.items()
    ] * 2
    annotations = [
        (1, (5, 5, 6, 6)),
        (1, (0, 0, 10, 10)),
        (3, (0, 0, 10, 10)),
        (3, None),
        (4, (0, 0, 1, 1)),
    ]
    annotations = [
        {"label_id": n, "stream_id": 1, "frame_no": frame_no, "box": box}
        for n, (frame_no, box) in enumerate(annotations)
    ]
    scores_df = score_detector(
        table(spark, frames, schemas.SCREEN_FRAMES),
        table(spark, annotations, schemas.TABLE_BOXES),
        lambda: lambda image: boxes_by_pixel_value[image.max()],
        classes=[0],
        percents=[50, 55],
    )
    other_class_rows = [
        (cls, iou_pct, 2, n, 0, precision, 0.0, 0.0)
        for cls, n, precision in [(0, 0, None), (7, 1, 0.0)]
        for iou_pct in (50, 55)
    ]
    assert_rows_equal(
        scores_df,
        [
            (13, 50, 2, 4, 1, 0.25, 0.5, 0.5),
            (13, 55, 2, 4, 1, 0.25, 0.5, 0.125),
            *other_class_rows,
        ],
    )
