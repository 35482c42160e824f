"""Conversion of raw frames to NumPy images with shape (height, width, channels), a top-left origin and RGB order."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np


def as_array(frame: Mapping[str, Any]) -> np.ndarray:
    """Return a view of a frame's ``pixels`` reshaped to its ``height`` and ``width``, in stored channel order."""
    return np.frombuffer(frame["pixels"], np.uint8).reshape(
        frame["height"], frame["width"], -1
    )


def as_rgb(frame: Mapping[str, Any]) -> np.ndarray:
    """Return an RGB view of a recorded BGR or BGRA frame."""
    return as_array(frame)[:, :, 2::-1]


def cut(image: np.ndarray, x1: int, y1: int, x2: int, y2: int) -> np.ndarray:
    """Return a cropped copy with ``x2`` and ``y2`` exclusive, padded with black outside the image bounds."""
    crop = np.zeros((max(y2 - y1, 0), max(x2 - x1, 0), image.shape[2]), np.uint8)
    top, left = max(y1, 0), max(x1, 0)
    bottom = min(y2, image.shape[0])
    right = min(x2, image.shape[1])
    if top < bottom and left < right:
        crop[top - y1 : bottom - y1, left - x1 : right - x1] = image[
            top:bottom, left:right
        ]
    return crop
