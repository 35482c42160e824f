"""Jobs that process screen recordings and logged detections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltwork.models.detectors import Detector
from feltwork.operators.closed_loop import track_table_in_frames
from feltwork.operators.detection_scores import score_detector
from feltwork.operators.frames import (
    crop_frames,
    detect_objects,
    invalid_frames,
    prepare_frames,
)
from feltwork.operators.tracking import Rules, track_region
from feltwork.sources.paths import join
from feltwork.sources.scratch import scratch_scope
from feltwork.sources.tables import write_table


def store_prepared_frames(frames: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite and return ``prepared_frames``, which holds each frame's cropped pixels or its error."""
    return write_table(prepare_frames(frames), join(table_dir, "prepared_frames"))


def store_frame_boxes(
    frames: DataFrame, detector: Detector, table_dir: str
) -> DataFrame:
    """Overwrite and return ``frame_boxes``, the ordered, possibly empty list of bounding boxes per prepared frame."""
    return write_table(
        detect_objects(crop_frames(frames), detector), join(table_dir, "frame_boxes")
    )


def store_regions(
    detections: DataFrame, screens: DataFrame, table_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Run the tracker on logged detections, then overwrite and return ``regions``."""
    with scratch_scope(detections.sparkSession):
        return write_table(
            track_region(detections, screens, rules), join(table_dir, "regions")
        )


def store_frame_regions(
    frames: DataFrame, detector: Detector, table_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Run closed-loop tracking, then overwrite and return ``frame_regions``. Invalid frames go to ``invalid_frames``."""
    write_table(invalid_frames(frames), join(table_dir, "invalid_frames"))
    with scratch_scope(frames.sparkSession):
        return write_table(
            track_table_in_frames(frames, detector, rules),
            join(table_dir, "frame_regions"),
        )


def store_detector_scores(
    frames: DataFrame,
    box_annotations: DataFrame,
    detector: Detector,
    table_dir: str,
    classes: Sequence[int] = (),
) -> DataFrame:
    """Evaluate each detector class against the annotated tables, then overwrite and return ``detector_scores``."""
    with scratch_scope(frames.sparkSession):
        return write_table(
            score_detector(frames, box_annotations, detector, classes),
            join(table_dir, "detector_scores"),
        )
