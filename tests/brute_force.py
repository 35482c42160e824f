"""Brute-force reference implementations of the screen jobs, processing one pixel and one frame at a time."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import groupby

BLACK = (0, 0, 0)


def is_valid(frame: dict) -> bool:
    expected_size = frame["height"] * frame["width"] * frame["channels"]
    has_valid_shape = min(frame["height"], frame["width"]) > 0 and frame[
        "channels"
    ] in (3, 4)
    return has_valid_shape and len(frame["pixels"] or b"") == expected_size


def deduplicate_and_sort_frames(frames: list[dict]) -> list[dict]:
    frames_by_key = {(frame["stream_id"], frame["frame_no"]): frame for frame in frames}
    return [frames_by_key[key] for key in sorted(frames_by_key)]


def crop_frame(frame: dict, region: tuple[int, ...]) -> list[list[tuple]]:
    def get_pixel(x: int, y: int) -> tuple:
        if not (0 <= x < frame["width"] and 0 <= y < frame["height"]):
            return BLACK
        offset = (y * frame["width"] + x) * frame["channels"]
        return tuple(reversed(frame["pixels"][offset : offset + 3]))

    return [
        [get_pixel(x, y) for x in range(region[0], region[2])]
        for y in range(region[1], region[3])
    ]


def preprocess_frame(frame: dict) -> list[list[tuple]] | str:
    """Return the cropped image, or an error code if the frame or its crop is invalid."""
    if not is_valid(frame):
        return "bad_frame"
    coords = list((frame["crop"] or {"none": None}).values())
    has_finite_coords = all(
        coord is not None and math.isfinite(coord) for coord in coords
    )
    region = (
        tuple(map(round, coords))
        if has_finite_coords
        else (0, 0, frame["width"], frame["height"])
    )
    has_valid_size = all(
        1 <= region[axis + 2] - region[axis] <= 8192 for axis in (0, 1)
    )
    return crop_frame(frame, region) if has_valid_size else "bad_crop"


def find_colour_boxes(image: list[list[tuple]]) -> dict[int, tuple]:
    points_by_class = {0: [], 13: [], 62: []}
    for y, row in enumerate(image):
        for x, pixel in enumerate(row):
            _, second_highest, highest = sorted(pixel)
            if highest - second_highest > 40:
                points_by_class[(0, 13, 62)[pixel.index(highest)]].append((x, y))
    coords_by_class = {
        cls: list(zip(*points)) for cls, points in points_by_class.items() if points
    }
    return {
        cls: (min(xs), min(ys), max(xs) + 1, max(ys) + 1)
        for cls, (xs, ys) in coords_by_class.items()
    }


def detect_confident_boxes(image: list[list[tuple]]) -> list[tuple]:
    """Return ``(class, confidence, *corners)`` per box; confidence is the fraction of pixels in the class's colour."""
    boxes = []
    for cls, (x1, y1, x2, y2) in find_colour_boxes(image).items():
        mask = [
            cls in find_colour_boxes([[pixel]])
            for row in image[y1:y2]
            for pixel in row[x1:x2]
        ]
        boxes.append((cls, sum(mask) / len(mask), x1, y1, x2, y2))
    return boxes


def get_valid_annotation_boxes(annotations: list[dict]) -> dict[tuple, tuple]:
    ordered = sorted(annotations, key=lambda annotation: annotation["label_id"])
    latest_boxes = {
        (row["stream_id"], row["frame_no"]): tuple((row["box"] or {0: None}).values())
        for row in ordered
    }
    finite_boxes = {
        key: box
        for key, box in latest_boxes.items()
        if None not in box and all(map(math.isfinite, box))
    }
    return {
        key: box
        for key, box in finite_boxes.items()
        if box[0] < box[2] and box[1] < box[3]
    }


def compute_iou(box_a: tuple, box_b: tuple) -> Fraction:
    box_a, box_b = ([Fraction(coord) for coord in box] for box in (box_a, box_b))
    intersection = math.prod(
        max(min(box_a[axis + 2], box_b[axis + 2]) - max(box_a[axis], box_b[axis]), 0)
        for axis in (0, 1)
    )
    return intersection / (
        sum((box[2] - box[0]) * (box[3] - box[1]) for box in (box_a, box_b))
        - intersection
    )


def closed_loop(frames: list[dict], max_misses: int = 5) -> list[tuple]:
    states = []
    for stream_id, stream in groupby(
        filter(is_valid, deduplicate_and_sort_frames(frames)),
        lambda frame: frame["stream_id"],
    ):
        region, misses = None, 0
        for frame in stream:
            full_frame = (0, 0, frame["width"], frame["height"])
            region = region or full_frame
            boxes = find_colour_boxes(crop_frame(frame, region))
            misses = 0 if 13 in boxes else misses + (len(boxes) or 1)
            if 13 in boxes:
                region = tuple(map(sum, zip(region[:2] * 2, boxes[13], (-2, -2, 1, 3))))
            region = full_frame if misses >= max_misses else region
            states.append((stream_id, frame["frame_no"], 13 in boxes, misses, *region))
    return states


def live_advice(frames: list[dict], prompt: str) -> list[tuple]:
    frames_by_key = {(frame["stream_id"], frame["frame_no"]): frame for frame in frames}
    last_crops = {}
    advice = []
    for stream_id, frame_no, hit, _, x1, y1, x2, y2 in closed_loop(frames):
        box = (x1 + 2, y1 + 2, x2 - 1, y2 - 3)
        if hit and (
            crop := crop_frame(frames_by_key[stream_id, frame_no], box)
        ) != last_crops.get(stream_id):
            last_crops[stream_id], content = crop, bytes(
                value for row in crop for pixel in row for value in pixel
            )
            advice.append(
                (
                    stream_id,
                    frame_no,
                    *box,
                    hashlib.md5(f"{prompt}\n".encode() + content).hexdigest(),
                )
            )
    return advice
