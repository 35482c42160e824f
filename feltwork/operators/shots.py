"""Crop poker table screenshots from tracked frames and keep those where the image changes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when

from feltwork import schemas
from feltwork.functions.pixels import as_rgb, cut
from feltwork.functions.png import encode_png
from feltwork.operators.frames import CORNER_COLUMNS, FRAME_KEY_COLUMNS, is_valid_frame
from feltwork.operators.joins import lookup_join
from feltwork.operators.ordered import OrderedSequences
from feltwork.operators.tracking import EXTRA_HEIGHT, EXTRA_WIDTH, LEAD
from feltwork.operators.workers import Record, map_records
from feltwork.schemas import BINARY, STRING, build_schema

CROP_DIGEST_SCHEMA = build_schema(schemas.FRAME_KEY, picture_sha256=STRING)
CROP_SCHEMA = build_schema(CROP_DIGEST_SCHEMA, schemas.PIXEL_CORNERS, content=BINARY)


def _crop_frames(frames: Iterator[Record]) -> Iterator[Record]:
    for frame in frames:
        crop = cut(as_rgb(frame), *(frame[corner] for corner in CORNER_COLUMNS))
        digest = hashlib.sha256(str(crop.shape).encode() + crop.tobytes()).hexdigest()
        yield {
            **frame,
            "pixels": None,
            "picture_sha256": digest,
            "content": encode_png(crop),
        }


def extract_table_crops(frames: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the table's bounding box and PNG crop for each frame with a hit in the materialized ``regions``."""
    margins = dict(zip(CORNER_COLUMNS, (0, 0, EXTRA_WIDTH, EXTRA_HEIGHT)))
    corners = (
        (col(corner) + LEAD - margin).alias(corner)
        for corner, margin in margins.items()
    )
    boxes = regions.filter("hit").select(*FRAME_KEY_COLUMNS, *corners)
    valid_frames = frames.filter(is_valid_frame()).select(
        *FRAME_KEY_COLUMNS, "height", "width", "pixels"
    )
    return map_records(
        lookup_join(valid_frames, boxes, FRAME_KEY_COLUMNS), _crop_frames, CROP_SCHEMA
    )


def filter_changed_crops(crops: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return the deduplicated ``crops`` that differ from the previous crop in their stream.

    ``crops`` should be materialized. The previous crop may come from ``last_seen``.
    """
    digests = crops.select(*CROP_DIGEST_SCHEMA.names).unionByName(last_seen).distinct()
    # Emulate lag(): each frame's lookup row sorts before its digest row, so its running max is the previous frame.
    timeline = OrderedSequences(["stream_id"], ["frame_no", "shown"])
    events = timeline.cut(digests.withColumn("shown", explode(lit([False, True]))))
    with_latest = timeline.running_max(
        events, {"latest": when(col("shown"), struct("frame_no", "picture_sha256"))}
    )
    changed = with_latest.filter(
        ~col("shown") & ~col("latest.picture_sha256").eqNullSafe(col("picture_sha256"))
    )
    return crops.join(
        changed.select(*FRAME_KEY_COLUMNS), FRAME_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(FRAME_KEY_COLUMNS)
