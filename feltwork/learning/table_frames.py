"""Classify frames by whether they show a card table, using pixel features.

A table is a large, uniform, saturated surface of any colour, often with bright cards on it. The features are
invariant to the frame size and the position of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feltwork import schemas
from feltwork.functions.pixels import as_rgb
from feltwork.learning.logistic import LogisticModel, fit_logistic
from feltwork.operators.frames import FRAME_KEY_COLUMNS, is_valid_frame
from feltwork.operators.workers import Record, map_records

FEATURES = (
    "red",
    "green",
    "blue",
    "surface_width",
    "surface_height",
    "cards",
    "brightness",
    "contrast",
)

_MIN_VIVID_CHROMA = 40
_BRIGHTNESS_THRESHOLD = 215


def find_dominant_surface(image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of vivid red, green and blue pixels in a non-empty image, and the dominant colour's mask."""
    channels = np.ascontiguousarray(image.transpose(2, 0, 1))
    channel_max = channels.max(axis=0)
    channel_min = channels.min(axis=0)
    colour_masks = (channels == channel_max) & (
        channel_max - channel_min > _MIN_VIVID_CHROMA
    )
    fractions = colour_masks.sum(axis=(1, 2)) / channel_max.size
    return fractions, colour_masks[fractions.argmax()]


def extract_image_features(image: np.ndarray) -> dict[str, float]:
    """Compute the ``FEATURES`` of a non-empty image, each between 0 and 1."""
    (fractions, surface_mask), channel_max, channel_min = (
        find_dominant_surface(image),
        image.max(axis=2),
        image.min(axis=2),
    )
    row_counts = surface_mask.sum(axis=1)
    column_counts = surface_mask.sum(axis=0)
    card_fraction = (
        np.count_nonzero(
            (channel_min > _BRIGHTNESS_THRESHOLD)[row_counts > 0][:, column_counts > 0]
        )
        / channel_max.size
    )
    extent = row_counts.max() / len(column_counts), column_counts.max() / len(
        row_counts
    )
    values = (
        *np.sqrt(fractions),
        *extent,
        card_fraction**0.5,
        channel_max.mean() / 255,
        channel_min.std() / 255,
    )
    return dict(zip(FEATURES, map(float, values)))


def _featurize_frames(frames: Iterator[Record]) -> Iterator[Record]:
    for frame in frames:
        yield {**frame, **extract_image_features(as_rgb(frame)), "pixels": None}


def extract_frame_features(frames: DataFrame) -> DataFrame:
    """Return the label and features of each distinct valid frame. Deduplicates last to avoid shuffling pixels."""
    schema = schemas.build_schema(
        schemas.FRAME_KEY,
        has_table=schemas.INT,
        **dict.fromkeys(FEATURES, schemas.DOUBLE),
    )
    valid_frames = frames.filter(is_valid_frame()).select(
        *FRAME_KEY_COLUMNS, "has_table", "height", "width", "pixels"
    )
    return map_records(valid_frames, _featurize_frames, schema).dropDuplicates(
        FRAME_KEY_COLUMNS
    )


def fit(features: DataFrame) -> LogisticModel:
    """Train the classifier on frames manually labelled 0 or 1."""
    return fit_logistic(
        features.filter(col("has_table").isin(0, 1)),
        FEATURES,
        "has_table",
        penalty=0.01,
    )


def predict(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``p_table`` and drop the label and feature columns."""
    return features.withColumn("p_table", model.probability()).drop(
        "has_table", *FEATURES
    )
