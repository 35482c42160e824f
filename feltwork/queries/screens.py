"""Queries over screen captures and logged detections. Detection on raw frames uses the colour detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.models.detectors import ColourDetector
from feltwork.operators import frames, tracking
from feltwork.plans import vision
from feltwork.sources.catalog import (
    CAPTURE_STREAMS,
    FRAME_DETECTIONS,
    SCREEN_FRAMES,
    TABLE_BOXES,
)
from feltwork.sources.scratch import new_temp_path


def prepare_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each frame, convert it to RGB and write it, then return its size, hash and channel sums."""
    prepared_df = vision.store_prepared_frames(
        SCREEN_FRAMES.read(spark, data_dir), new_temp_path(spark, "frames")
    )
    return frames.summarize_frames(prepared_df)


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bounding boxes detected in each preprocessed frame and return one row per box."""
    frames_df = SCREEN_FRAMES.read(spark, data_dir)
    return frames.explode_boxes(
        vision.store_frame_boxes(
            frames_df, ColourDetector(), new_temp_path(spark, "frames")
        )
    )


def first_target_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracker's target box for each distinct logged frame, with null box fields if there is none."""
    targets_df = tracking.first_target_box(FRAME_DETECTIONS.read(spark, data_dir))
    return targets_df.select(*frames.FRAME_KEY_COLUMNS, "target.*").distinct()


def miss_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of misses since the last hit for each logged frame."""
    return tracking.miss_streak(FRAME_DETECTIONS.read(spark, data_dir))


def track_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked region of the poker table after each logged frame."""
    return tracking.track_region(
        FRAME_DETECTIONS.read(spark, data_dir), CAPTURE_STREAMS.read(spark, data_dir)
    )


def tracking_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous tracking episode with its duration."""
    return tracking.tracking_episodes(FRAME_DETECTIONS.read(spark, data_dir))


def track_table_in_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run closed-loop tracking, then write and return the tracked region after each valid frame."""
    frames_df = SCREEN_FRAMES.read(spark, data_dir)
    return vision.store_frame_regions(
        frames_df, ColourDetector(), new_temp_path(spark, "frames")
    )


def score_table_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each colour class against the annotated table boxes at ten IoU thresholds."""
    frames_df = SCREEN_FRAMES.read(spark, data_dir)
    annotations_df = TABLE_BOXES.at(spark, data_dir).read_or_empty()
    detector = ColourDetector()
    output_dir = new_temp_path(spark, "frames")
    return vision.store_detector_scores(
        frames_df, annotations_df, detector, output_dir, detector.classes
    )
