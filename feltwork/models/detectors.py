"""Object detectors.

A detector is a picklable, zero-argument callable that loads a model; each task calls it once. The loaded model takes
an RGB byte array of shape (height, width, 3) and returns bounding boxes in order of preference. A ``BatchModel``
instead receives a list of such images, which may differ in size, wherever frames can be processed independently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from feltwork.models.batches import BatchModel

# Class ID for a card table.
TABLE_CLASS = 13


class Box(NamedTuple):
    """A detected object: class, confidence, and top-left and bottom-right corners in image coordinates."""

    cls: int
    conf: float
    x1: float
    y1: float
    x2: float
    y2: float


DetectFn = Callable[[np.ndarray], Sequence[Box]]
Detector = Callable[[], DetectFn]


@dataclass(frozen=True)
class ColourDetector:
    """Colour-threshold detector that needs no weights and returns one box each for the red, green and blue pixels.

    A pixel matches a colour if that channel exceeds both others by more than ``margin``. Green maps to the table class.
    A box's confidence is the fraction of its pixels that match its colour.
    """

    classes: tuple[int, int, int] = (0, TABLE_CLASS, 62)
    margin: int = 40

    def __call__(self) -> DetectFn:
        return BatchModel(self._detect)

    def _detect(self, images: Sequence[np.ndarray]) -> list[list[Box]]:
        indices_by_shape = defaultdict(list)
        detections = [[] for _ in images]
        for index, image in enumerate(images):
            if image.size:
                indices_by_shape[image.shape].append(index)
        for indices in indices_by_shape.values():
            batch = np.array(
                [images[index].transpose(2, 0, 1) for index in indices], np.int16
            )
            for index, boxes in zip(indices, self._boxes(batch)):
                detections[index] = boxes
        return detections

    def _boxes(self, batch: np.ndarray) -> list[list[Box]]:
        """Return the boxes for each image in a tensor of shape (batch, channels, height, width)."""
        mask = (
            batch
            - np.maximum(batch.take((1, 2, 0), axis=1), batch.take((2, 0, 1), axis=1))
            > self.margin
        )
        row_counts, column_mask, (height, width) = (
            mask.sum(axis=3),
            mask.any(axis=2),
            batch.shape[2:],
        )
        row_mask = row_counts > 0
        margins = (
            side.argmax(axis=2)
            for side in (
                column_mask,
                row_mask,
                column_mask[:, :, ::-1],
                row_mask[:, :, ::-1],
            )
        )

        def make_box(
            cls: int, count: float, left: float, top: float, right: float, bottom: float
        ) -> Box:
            area = (width - left - right) * (height - top - bottom)
            return Box(cls, count / area, left, top, width - right, height - bottom)

        batch_stats = (
            np.array([row_counts.sum(axis=2), *margins], float)
            .transpose(1, 2, 0)
            .tolist()
        )
        return [
            [
                make_box(cls, *stats)
                for cls, stats in zip(self.classes, image_stats)
                if stats[0]
            ]
            for image_stats in batch_stats
        ]


@dataclass(frozen=True)
class OnnxDetector:
    """An end-to-end ONNX detection model, loaded from a ``path`` that must be readable on every executor.

    The model takes a tensor of shape (batch, 3, ``size``, ``size``), scaled to [0, 1], and returns rows of x1, y1, x2,
    y2, confidence and class for each image. Images are letterboxed into the top-left corner of a grey square,
    preserving aspect ratio. If the model has a dynamic batch axis, a batch is sent as one tensor; otherwise it is split
    and padded to the declared batch size, which defaults to 1 if none is declared.
    """

    path: str
    size: int = 640
    min_confidence: float = 0.25

    def __call__(self) -> DetectFn:
        try:
            import onnxruntime
        except ImportError as exc:
            raise ImportError(
                "OnnxDetector needs the onnxruntime package on every executor"
            ) from exc
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.path, options)
        model_input = session.get_inputs()[0]
        batch_dim = (model_input.shape or [1])[0]
        fixed_batch_size = batch_dim if isinstance(batch_dim, int) else None
        return BatchModel(
            partial(
                self._detect,
                lambda batch: session.run(None, {model_input.name: batch})[0],
                fixed_batch_size,
            )
        )

    def _detect(
        self,
        predict: Callable[[np.ndarray], np.ndarray],
        fixed_batch_size: int | None,
        images: Sequence[np.ndarray],
    ) -> list[list[Box]]:
        detections = [[] for _ in images]
        indices = [index for index, image in enumerate(images) if image.size]
        batch_size = fixed_batch_size or max(len(indices), 1)
        for batch_indices in (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ):
            batch = np.full(
                (batch_size, 3, self.size, self.size), 114 / 255, np.float32
            )
            for canvas, index in zip(batch, batch_indices):
                self._fit(images[index], canvas)
            for index, predictions in zip(
                batch_indices, predict(batch)[: len(batch_indices)], strict=True
            ):
                detections[index] = self._boxes(images[index], predictions)
        return detections

    def _fit(self, image: np.ndarray, canvas: np.ndarray) -> None:
        scale = self.size / max(image.shape[:2])
        rows, columns = (
            (np.arange(max(int(side * scale), 1)) / scale).astype(int)
            for side in image.shape[:2]
        )
        canvas[:, : len(rows), : len(columns)] = (
            image[rows][:, columns].transpose(2, 0, 1) / 255
        )

    def _boxes(self, image: np.ndarray, predictions: np.ndarray) -> list[Box]:
        height, width = image.shape[:2]
        confident = predictions[predictions[:, 4] >= self.min_confidence]
        corners = np.clip(
            confident[:, :4] / (self.size / max(height, width)), 0, [width, height] * 2
        ).tolist()
        return [
            Box(int(cls), conf, *box)
            for (conf, cls), box in zip(confident[:, 4:].tolist(), corners)
        ]
