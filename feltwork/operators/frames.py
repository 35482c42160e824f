"""Preprocess recorded frames and run object detection. Frames are independent, so any partitioning works."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    rint,
    try_multiply,
    when,
    xxhash64,
)

from feltwork import schemas
from feltwork.functions.pixels import as_array, as_rgb, cut
from feltwork.models.batches import predict_all
from feltwork.models.detectors import Box, Detector
from feltwork.operators.joins import flag_possible_members
from feltwork.operators.workers import Record, batch_records, map_records
from feltwork.schemas import BINARY, INT, LONG, STRING, build_schema

FRAME_KEY_COLUMNS = schemas.FRAME_KEY.names
CORNER_COLUMNS = schemas.CORNERS.names
CHANNEL_SUMS_SCHEMA = build_schema(sum_red=LONG, sum_green=LONG, sum_blue=LONG)
PREPARED_FRAMES_SCHEMA = build_schema(
    schemas.FRAME_KEY,
    build_schema(height=INT, width=INT, pixels=BINARY),
    CHANNEL_SUMS_SCHEMA,
    error=STRING,
)

MAX_CROP_SIDE = 8192
DEFAULT_BATCH_FRAMES = 32


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Null input yields null."""
    return F.abs(value) < float("inf")


def has_corners(box: Column) -> Column:
    """Check that all four corner coordinates of a bounding box are non-null and finite."""
    return least(
        *(coalesce(is_finite(box[corner]), lit(False)) for corner in CORNER_COLUMNS)
    )


def is_valid_frame() -> Column:
    """Check that a frame has positive dimensions, three or four channels, and a matching byte length."""
    height = col("height")
    width = col("width")
    channels = col("channels")
    has_expected_length = octet_length("pixels") == try_multiply(
        height.cast("bigint") * width, channels
    )
    return coalesce(
        (height > 0) & (width > 0) & channels.isin(3, 4) & has_expected_length,
        lit(False),
    )


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Return one row per frame key. Pixel data is shuffled only for likely duplicates."""
    duplicate_keys = frames.groupBy(*FRAME_KEY_COLUMNS).count().filter(col("count") > 1)
    flagged = flag_possible_members(
        frames, duplicate_keys, xxhash64(*FRAME_KEY_COLUMNS), "maybe_resent"
    )
    unique_frames = flagged.filter(~col("maybe_resent"))
    possible_duplicates = flagged.filter("maybe_resent")
    return unique_frames.unionByName(
        possible_duplicates.dropDuplicates(FRAME_KEY_COLUMNS)
    ).drop("maybe_resent")


def invalid_frames(frames: DataFrame) -> DataFrame:
    """Return the distinct invalid frames with their declared dimensions and actual byte length."""
    n_bytes = octet_length("pixels").alias("n_bytes")
    return (
        frames.filter(~is_valid_frame())
        .select(*FRAME_KEY_COLUMNS, "height", "width", "channels", n_bytes)
        .distinct()
    )


def _crop_partition(frames: Iterator[Record]) -> Iterator[Record]:
    for frame in frames:
        prepared = {
            "stream_id": frame["stream_id"],
            "frame_no": frame["frame_no"],
            "error": frame["error"],
        }
        if frame["error"] is None:
            image = cut(as_rgb(frame), *map(int, frame["area"]))
            channel_sums = image.sum(axis=0, dtype=np.int64).sum(axis=0).tolist()
            prepared.update(
                zip(CHANNEL_SUMS_SCHEMA.names, channel_sums),
                height=image.shape[0],
                width=image.shape[1],
            )
            prepared["pixels"] = image.tobytes()
        yield prepared


def crop_frames(frames: DataFrame) -> DataFrame:
    """Crop each frame to its ``crop`` box as RGB bytes, using the full frame if a corner is null or not finite.

    Coordinates are rounded half to even, and out-of-bounds regions are padded with black. ``error`` is bad_frame
    or bad_crop when no image can be produced.
    """
    crop, area = col("crop"), col("area")
    crop_area = array(*(rint(crop[corner]) for corner in CORNER_COLUMNS))
    full_area = array(lit(0), lit(0), "width", "height").cast("array<double>")
    is_valid_size = (area[2] - area[0]).between(1, MAX_CROP_SIDE) & (
        area[3] - area[1]
    ).between(1, MAX_CROP_SIDE)
    error = when(~is_valid_frame(), "bad_frame").when(~is_valid_size, "bad_crop")
    with_area = frames.withColumn(
        "area", when(has_corners(crop), crop_area).otherwise(full_area)
    )
    validated = with_area.select(
        *FRAME_KEY_COLUMNS, "height", "width", "pixels", "area", error.alias("error")
    )
    return map_records(validated, _crop_partition, PREPARED_FRAMES_SCHEMA)


def prepare_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames and crop them with ``crop_frames``."""
    return crop_frames(deduplicate_frames(frames))


def summarize_frames(prepared: DataFrame) -> DataFrame:
    """Replace the pixel data of prepared frames with its MD5 digest."""
    return prepared.withColumn("pixels", md5("pixels")).withColumnRenamed(
        "pixels", "pixels_md5"
    )


def detect_in_batches(
    frames: Iterator[Record],
    detector: Detector,
    decode: Callable[[Record], np.ndarray],
    batch_frames: int = DEFAULT_BATCH_FRAMES,
) -> Iterator[tuple[Record, np.ndarray, list[Box]]]:
    """Run batched detection within a task, yielding ``(frame, image, boxes)``. The detector is loaded once."""
    detect = detector()
    for batch in batch_records(frames, batch_frames):
        images = [np.ascontiguousarray(decode(frame)) for frame in batch]
        detections = (
            [Box(*box) for box in boxes] for boxes in predict_all(detect, images)
        )
        yield from zip(batch, images, detections)


def _run_detector(
    images: DataFrame,
    detector: Detector,
    decode: Callable[[Record], np.ndarray],
    batch_frames: int,
    *extra_columns: str,
) -> DataFrame:
    """Run detection before deduplicating frames, so that only boxes are shuffled rather than pixel data."""

    def detect_partition(frames: Iterator[Record]) -> Iterator[Record]:
        for frame, _, boxes in detect_in_batches(
            frames, detector, decode, batch_frames
        ):
            yield {**frame, "pixels": None, "boxes": [box._asdict() for box in boxes]}

    schema = build_schema(
        images.select(*FRAME_KEY_COLUMNS, *extra_columns).schema, boxes=schemas.BOXES
    )
    return map_records(
        images.select(*FRAME_KEY_COLUMNS, *extra_columns, "height", "width", "pixels"),
        detect_partition,
        schema,
    ).dropDuplicates(FRAME_KEY_COLUMNS)


def detect_objects(
    prepared: DataFrame, detector: Detector, batch_frames: int = DEFAULT_BATCH_FRAMES
) -> DataFrame:
    """Return ``boxes`` for each distinct cropped frame, in detector output order. Frames with an error are skipped.

    Detectors that support batching receive up to ``batch_frames`` images per call.
    """
    return _run_detector(
        prepared.filter(col("error").isNull()), detector, as_array, batch_frames
    )


def detect_in_whole_frames(
    frames: DataFrame, detector: Detector, *extra_columns: str
) -> DataFrame:
    """Return ``extra_columns`` and the detected ``boxes`` for each distinct valid frame, ignoring its crop."""
    return _run_detector(
        frames.filter(is_valid_frame()),
        detector,
        as_rgb,
        DEFAULT_BATCH_FRAMES,
        *extra_columns,
    )


def explode_boxes(detections: DataFrame) -> DataFrame:
    """Explode detections into one row per box, with ``box_no`` as the zero-based index within the frame."""
    boxes = detections.select(
        *FRAME_KEY_COLUMNS, posexplode("boxes").alias("box_no", "box")
    )
    return boxes.select(*FRAME_KEY_COLUMNS, "box_no", "box.*").drop("conf")
