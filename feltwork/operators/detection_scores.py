"""Evaluate a detector against hand-annotated ground-truth boxes for the card table.

Each class is scored as if it were the table class, at several IoU thresholds. The precision-recall curves are exact
over every distinct confidence, and are computed without moving all of a class's boxes into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
)

from feltwork.models.detectors import Detector
from feltwork.operators.frames import (
    FRAME_KEY_COLUMNS,
    detect_in_whole_frames,
    has_corners,
)
from feltwork.operators.joins import flag_possible_members
from feltwork.operators.ordered import OrderedSequences
from feltwork.operators.ranking import first_per_key
from feltwork.schemas import INT, build_schema
from feltwork.sources.scratch import materialize, materialize_with_count
from feltwork.sources.tables import create_local_df

IOU_THRESHOLD_PERCENTS = tuple(range(50, 100, 5))

_CURVE_KEY = ["cls", "iou_pct"]


def validate_annotations(annotations: DataFrame) -> DataFrame:
    """Return each frame's latest annotation with a ``fault``: withdrawn, missing_corner, no_area, or null if valid."""
    box = col("box")
    fault = (
        when(box.isNull(), "withdrawn")
        .when(~has_corners(box), "missing_corner")
        .when((box["x1"] >= box["x2"]) | (box["y1"] >= box["y2"]), "no_area")
    )
    return first_per_key(annotations, FRAME_KEY_COLUMNS, [desc("label_id")]).withColumn(
        "fault", fault
    )


def get_ground_truth_boxes(annotations: DataFrame) -> DataFrame:
    """Return each frame's latest annotated box as ``drawn``, omitting frames whose latest annotation is invalid."""
    return (
        validate_annotations(annotations)
        .filter(col("fault").isNull())
        .select(*FRAME_KEY_COLUMNS, col("box").alias("drawn"))
    )


def intersection_and_union_areas(box_a: Column, box_b: Column) -> tuple[Column, Column]:
    """Return the intersection and union areas of two boxes. The intersection is 0 unless all coordinates are finite."""

    def overlap(low: str, high: str) -> Column:
        return greatest(
            least(box_a[high], box_b[high]) - greatest(box_a[low], box_b[low]), lit(0.0)
        )

    def area(box: Column) -> Column:
        return (box["x2"] - box["x1"]) * (box["y2"] - box["y1"])

    intersection = when(
        has_corners(box_a) & has_corners(box_b),
        overlap("x1", "x2") * overlap("y1", "y2"),
    ).otherwise(0.0)
    return intersection, area(box_a) + area(box_b) - intersection


def box_iou(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two boxes."""
    intersection, union = intersection_and_union_areas(box_a, box_b)
    return when(intersection > 0, intersection / union).otherwise(0.0)


def score_detector(
    frames: DataFrame,
    annotations: DataFrame,
    detector: Detector,
    classes: Sequence[int] = (),
    percents: Sequence[int] = IOU_THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision, recall and average precision per ``cls`` and ``iou_pct``, for ``classes`` and any others found.

    The detector runs, without cropping, on every distinct valid frame that has a ground-truth box or is labelled as
    having no table. A box is a true positive if its IoU with the ground truth is at least ``iou_pct`` percent and no
    more confident or earlier box of its class in that frame also matches. Average precision is interpolated: each
    increase in recall is weighted by the maximum precision at that confidence or lower.
    """
    ground_truth = materialize(get_ground_truth_boxes(annotations))
    is_negative = col("has_table").eqNullSafe(0)
    candidates = flag_possible_members(
        frames, ground_truth, xxhash64(*FRAME_KEY_COLUMNS), "likely"
    ).filter(col("likely") | is_negative)
    detections = detect_in_whole_frames(candidates, detector, "has_table").join(
        ground_truth, FRAME_KEY_COLUMNS, "left"
    )
    labelled_detections, n_truth = materialize_with_count(
        detections.filter(col("drawn").isNotNull() | is_negative), "drawn"
    )
    confidence_counts = materialize(_count_by_confidence(labelled_detections, percents))

    requested_classes = create_local_df(
        frames.sparkSession, [(cls,) for cls in classes], build_schema(cls=INT)
    )
    grid = requested_classes.withColumn("iou_pct", explode(lit(list(percents))))
    totals = confidence_counts.unionByName(grid, allowMissingColumns=True).groupBy(
        *_CURVE_KEY
    )
    totals = totals.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_boxes", "n_correct")
        )
    )
    n_truth_col = lit(n_truth).cast("long")
    return totals.join(
        _sum_interpolated_precision(confidence_counts), _CURVE_KEY, "left"
    ).select(
        *_CURVE_KEY,
        n_truth_col.alias("n_truth"),
        "n_boxes",
        "n_correct",
        try_divide("n_correct", "n_boxes").alias("precision"),
        try_divide("n_correct", n_truth_col).alias("recall"),
        try_divide(coalesce("area", lit(0.0)), n_truth_col).alias("average_precision"),
    )


def _count_by_confidence(
    labelled_detections: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Count predicted boxes and true positives per curve and distinct confidence."""
    boxes = labelled_detections.select(
        *FRAME_KEY_COLUMNS, "drawn", explode("boxes").alias("box")
    ).dropna(subset="box.cls")
    conf = coalesce(nanvl("box.conf", lit(None).cast("double")), lit(float("-inf")))
    boxes = boxes.withColumns({"cls": col("box.cls"), "conf": conf})
    iou_threshold, (intersection, union) = explode(
        lit(list(percents))
    ), intersection_and_union_areas(col("box"), col("drawn"))
    matches = (
        boxes.filter(intersection > 0)
        .withColumn("iou_pct", iou_threshold)
        .filter(100 * intersection >= col("iou_pct") * union)
    )
    true_positives = matches.groupBy(*FRAME_KEY_COLUMNS, *_CURVE_KEY).agg(
        F.max("conf").alias("conf"), lit(1).alias("n_correct")
    )
    box_counts = (
        boxes.groupBy("cls", "conf")
        .agg(count("*").alias("n_boxes"))
        .withColumn("iou_pct", iou_threshold)
    )
    grouped = box_counts.unionByName(true_positives, allowMissingColumns=True).groupBy(
        *_CURVE_KEY, "conf"
    )
    return grouped.agg(
        F.sum("n_boxes").alias("n_boxes"), count("n_correct").alias("n_correct")
    )


def _sum_interpolated_precision(confidence_counts: DataFrame) -> DataFrame:
    """For each curve, sum over its true positives the maximum precision at their confidence or lower."""
    by_conf_desc = OrderedSequences(_CURVE_KEY, ["doubt"])
    by_conf_asc = OrderedSequences(_CURVE_KEY, ["conf"])
    cumulative_cols = {
        "boxes_so_far": col("n_boxes"),
        "correct_so_far": col("n_correct"),
    }
    cumulative_counts = by_conf_desc.running_sum(
        by_conf_desc.cut(confidence_counts.withColumn("doubt", -col("conf"))),
        cumulative_cols,
    )
    recall_steps = by_conf_asc.cut(
        cumulative_counts.filter(col("n_correct") > 0).select(
            *confidence_counts.columns, *cumulative_cols
        )
    )
    interpolated = by_conf_asc.running_max(
        recall_steps, {"best": col("correct_so_far") / col("boxes_so_far")}
    )
    return interpolated.groupBy(*_CURVE_KEY).agg(
        F.sum(col("n_correct") * col("best")).alias("area")
    )
