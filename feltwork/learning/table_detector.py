"""Adapt a general object detector to card tables, using labelled frames and ground-truth boxes for some of them.

The base detector is frozen and only proposes boxes. A trained classification head scores each proposal to decide
which is the table, regardless of the class the detector assigned. In a frame with a ground-truth box, the proposal
with the highest IoU is the positive example. All proposals from other frames labelled as having no table are
negative examples.

A nearby object of the same colour can stretch a box, so each proposal also gets a *core*: the region densely filled
by its dominant colour. The ground-truth boxes are used to fit how far each corner should shift towards that core.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from feltwork import schemas
from feltwork.functions.pixels import as_rgb, cut
from feltwork.learning.logistic import LogisticModel, fit_logistic
from feltwork.learning.table_frames import find_dominant_surface, extract_image_features
from feltwork.models.batches import BatchModel, predict_all
from feltwork.models.detectors import TABLE_CLASS, Box, DetectFn, Detector
from feltwork.operators.detection_scores import box_iou
from feltwork.operators.frames import (
    CORNER_COLUMNS,
    FRAME_KEY_COLUMNS,
    is_valid_frame,
    detect_in_batches,
)
from feltwork.operators.ranking import first_per_key
from feltwork.operators.workers import Record, map_records
from feltwork.sources.scratch import materialize

FEATURES = ("box_width", "box_height", "fill", "felt", "cards")
CORE_COLUMNS = [f"core_{corner}" for corner in CORNER_COLUMNS]
CORNER_WEIGHTS_SCHEMA = schemas.build_schema(
    **dict.fromkeys(CORNER_COLUMNS, schemas.DOUBLE)
)


def extract_box_features(image: np.ndarray, box: Box) -> dict[str, float]:
    """Return a box's relative size, dominant-colour fill, the size of that surface, and its card coverage."""
    crop = cut(image, *map(round, box[2:]))
    if not crop.size:
        return dict.fromkeys(FEATURES, 0.0)
    crop_features = extract_image_features(crop)
    width = crop.shape[1] / image.shape[1]
    height = crop.shape[0] / image.shape[0]
    fill = max(crop_features["red"], crop_features["green"], crop_features["blue"])
    return dict(
        zip(
            FEATURES,
            (
                width,
                height,
                fill,
                fill * (width * height) ** 0.5,
                crop_features["cards"],
            ),
        )
    )


def _find_densest_span(counts: np.ndarray) -> slice:
    """Return the contiguous span with the largest sum in which every count is at least a third of the maximum."""
    spans = groupby(range(len(counts)), lambda i: 3 * counts[i] >= counts.max())
    best_span = max(
        (list(indices) for is_dense, indices in spans if is_dense),
        key=lambda indices: counts[indices].sum(),
    )
    return slice(best_span[0], best_span[-1] + 1)


def find_box_core(image: np.ndarray, box: Box) -> tuple[float, ...]:
    """Return the corners of the region inside ``box`` that is densely filled by its dominant colour."""
    left, top, right, bottom = map(round, box[2:])
    if left >= right or top >= bottom:
        return box[2:]
    surface_mask = find_dominant_surface(cut(image, left, top, right, bottom))[1]
    rows = _find_densest_span(surface_mask.sum(axis=1))
    columns = _find_densest_span(surface_mask[rows].sum(axis=0))
    return tuple(
        map(
            float,
            (
                left + columns.start,
                top + rows.start,
                left + columns.stop,
                top + rows.stop,
            ),
        )
    )


def _filter_finite_boxes(boxes: Iterable[Box]) -> list[Box]:
    return [box for box in boxes if all(map(math.isfinite, box[2:]))]


def propose_boxes(frames: DataFrame, detector: Detector) -> DataFrame:
    """Return each box that ``detector`` finds in each distinct valid frame, with its core, features and frame label.

    A frame with no detections produces one row with a null ``box_no``.
    """

    def generate_proposals(records: Iterator[Record]) -> Iterator[Record]:
        for frame, image, boxes in detect_in_batches(records, detector, as_rgb):
            box_records = [
                {
                    "box_no": n,
                    **box._asdict(),
                    **dict(zip(CORE_COLUMNS, find_box_core(image, box))),
                    **extract_box_features(image, box),
                }
                for n, box in enumerate(_filter_finite_boxes(boxes))
            ]
            yield from ({**frame, "pixels": None, **box} for box in box_records or [{}])

    numeric_fields = dict.fromkeys(
        [*CORNER_COLUMNS, *CORE_COLUMNS, *FEATURES], schemas.DOUBLE
    )
    valid_frames = frames.filter(is_valid_frame()).select(
        *FRAME_KEY_COLUMNS, "has_table", "height", "width", "pixels"
    )
    schema = schemas.build_schema(
        valid_frames.drop("pixels").schema, box_no=schemas.INT, **numeric_fields
    )
    boxes = map_records(valid_frames, generate_proposals, schema)
    return boxes.dropDuplicates([*FRAME_KEY_COLUMNS, "box_no"])


def _select_best_boxes(proposals: DataFrame, score: Column) -> DataFrame:
    return first_per_key(proposals, FRAME_KEY_COLUMNS, [score.desc(), "box_no"])


def _to_box_struct(corners: Sequence[str]) -> Column:
    return struct(
        *(col(name).alias(corner) for name, corner in zip(corners, CORNER_COLUMNS))
    )


def _match_ground_truth(proposals: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return each annotated frame's proposal with the highest IoU (of its box or core), if that is at least 0.5."""
    iou = greatest(
        *(
            box_iou(_to_box_struct(corners), col("drawn"))
            for corners in (CORNER_COLUMNS, CORE_COLUMNS)
        )
    )
    return _select_best_boxes(
        proposals.join(ground_truth, FRAME_KEY_COLUMNS).withColumn("fit", iou),
        col("fit"),
    ).filter(col("fit") >= 0.5)


def fit(proposals: DataFrame, ground_truth: DataFrame) -> LogisticModel:
    """Train the head on proposals from frames that have a ground-truth box or are labelled as having no table."""
    negatives = (
        proposals.dropna(subset="box_no")
        .filter(col("has_table") == 0)
        .join(ground_truth, FRAME_KEY_COLUMNS, "left_anti")
    )
    positives = (
        _match_ground_truth(proposals, ground_truth)
        .withColumn("has_table", lit(1))
        .select(*proposals.columns)
    )
    return fit_logistic(
        materialize(positives.unionByName(negatives)),
        FEATURES,
        "has_table",
        penalty=0.01,
    )


def _select_most_likely_boxes(proposals: DataFrame, head: LogisticModel) -> DataFrame:
    probability = when(col("box_no").isNotNull(), head.probability()).otherwise(0.0)
    return _select_best_boxes(
        proposals.withColumn("p_table", probability), col("p_table")
    )


def fit_corner_weights(proposals: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row of corner weights: where the ground truth lies between box (0) and core (1), or 0 without data.

    Each weight is a median, so it is robust to a few misplaced annotations.
    """

    def estimate_weight(corner: str) -> Column:
        fraction = try_divide(
            col("drawn")[corner] - col(corner), col(f"core_{corner}") - col(corner)
        )
        return coalesce(percentile_approx(fraction, 0.5), lit(0.0)).alias(corner)

    return _match_ground_truth(proposals, ground_truth).agg(
        *map(estimate_weight, CORNER_COLUMNS)
    )


def locate_tables(
    proposals: DataFrame, head: LogisticModel, corner_weights: Sequence[float]
) -> DataFrame:
    """Return ``p_table`` and the adjusted corners of each frame's most likely box, clipped to the frame.

    Falls back to the whole frame when there is no valid box.
    """
    frame_size = [col(name).cast("double") for name in ("width", "height")]
    adjusted_corners = {
        corner: least(
            greatest(col(corner) + weight * (col(core) - col(corner)), lit(0.0)), limit
        )
        for corner, core, weight, limit in zip(
            CORNER_COLUMNS, CORE_COLUMNS, corner_weights, frame_size * 2
        )
    }
    is_valid_box = (col("x1") < col("x2")) & (col("y1") < col("y2"))
    frame_bounds = zip(CORNER_COLUMNS, [lit(0.0), lit(0.0), *frame_size])
    corners = (
        when(is_valid_box, col(corner)).otherwise(bound).alias(corner)
        for corner, bound in frame_bounds
    )
    return (
        _select_most_likely_boxes(proposals, head)
        .withColumns(adjusted_corners)
        .select(*FRAME_KEY_COLUMNS, "has_table", "p_table", *corners)
    )


def evaluate_detections(detections: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row of recall (``found_share``), IoU (``mean_overlap``) and false positive rate (``false_alarm_share``).

    A table counts as found if both its IoU and ``p_table`` are at least 0.5. A metric with no applicable frames is null.
    """
    is_positive = col("drawn").isNotNull()
    is_detected = col("p_table") >= 0.5
    is_negative = ~is_positive & (col("has_table") == 0)
    iou = box_iou(_to_box_struct(CORNER_COLUMNS), col("drawn"))
    return detections.join(ground_truth, FRAME_KEY_COLUMNS, "left").agg(
        count_if(is_positive).alias("n_positives"),
        count_if(is_negative).alias("n_negatives"),
        avg(when(is_positive, is_detected & (iou >= 0.5)).cast("int")).alias(
            "found_share"
        ),
        avg(when(is_positive, iou)).alias("mean_overlap"),
        avg(when(is_negative, is_detected).cast("int")).alias("false_alarm_share"),
    )


@dataclass(frozen=True)
class TunedDetector:
    """Wraps ``base`` with a trained head for the trackers. The table box comes first and no other box has its class."""

    base: Detector
    intercept: float
    weights: Mapping[str, float]
    pulls: Sequence[float]

    def __call__(self) -> DetectFn:
        detect = self.base()

        def detect_and_rank(images: Sequence[np.ndarray]) -> list[list[Box]]:
            detections = (
                _filter_finite_boxes(Box(*box) for box in boxes)
                for boxes in predict_all(detect, images)
            )
            return list(map(self._rank, images, detections))

        return BatchModel(detect_and_rank)

    def _odds(self, image: np.ndarray, box: Box) -> float:
        features = extract_box_features(image, box)
        return self.intercept + sum(
            features[name] * weight for name, weight in self.weights.items()
        )

    def _rank(self, image: np.ndarray, boxes: Sequence[Box]) -> list[Box]:
        logit, best_box = max(
            ((self._odds(image, box), box) for box in boxes), default=(0.0, None)
        )
        if logit <= 0:
            return [box for box in boxes if box.cls != TABLE_CLASS]
        corners = (
            corner + weight * (core - corner)
            for corner, core, weight in zip(
                best_box[2:], find_box_core(image, best_box), self.pulls
            )
        )
        table_box = Box(TABLE_CLASS, 1 / (1 + math.exp(-logit)), *corners)
        return [
            table_box,
            *(box for box in boxes if box is not best_box and box.cls != TABLE_CLASS),
        ]
