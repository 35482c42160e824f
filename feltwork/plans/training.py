"""Training jobs that fit a model, save it to ``model_dir``, and return the saved model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feltwork.learning import (
    hand_win,
    next_action,
    styles,
    table_detector,
    table_frames,
)
from feltwork.learning.logistic import LogisticModel
from feltwork.learning.splits import is_held_out_hand, is_held_out_stream
from feltwork.models.detectors import ColourDetector, Detector
from feltwork.operators.detection_scores import (
    get_ground_truth_boxes,
    validate_annotations,
)
from feltwork.operators.frames import invalid_frames
from feltwork.operators.tendencies import player_style_vectors
from feltwork.schemas import DOUBLE, LONG, build_schema
from feltwork.sources.catalog import TableSpec
from feltwork.sources.paths import join
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import read_table, write_table

DETECTOR_REPORT = TableSpec(
    "table_detector_report",
    build_schema(
        n_positives=LONG,
        n_negatives=LONG,
        found_share=DOUBLE,
        mean_overlap=DOUBLE,
        false_alarm_share=DOUBLE,
    ),
)


def cluster_player_styles(actions: DataFrame, model_dir: str, k: int = 4) -> DataFrame:
    """Write ``style_centres`` and return each regular player's style features and ``cluster``."""
    spark = actions.sparkSession
    path = join(model_dir, "style_centres")
    style_vectors = materialize(player_style_vectors(actions))
    styles.save(spark, styles.fit(style_vectors, k), path)
    return styles.assign_clusters(style_vectors, styles.load(spark, path))


def predict_next_action(actions: DataFrame, model_dir: str) -> DataFrame:
    """Write ``next_action_counts`` and return each held-out decision with the probability of each action type."""
    contexts = materialize(next_action.build_decision_contexts(actions))
    counts = write_table(
        next_action.fit(contexts.filter(~is_held_out_hand())),
        join(model_dir, "next_action_counts"),
    )
    return next_action.predict(contexts.filter(is_held_out_hand()), counts)


def predict_hand_win(actions: DataFrame, model_dir: str) -> DataFrame:
    """Write ``hand_win_weights`` and return each held-out contender's ``won`` label and predicted ``p_win``."""
    spark = actions.sparkSession
    path = join(model_dir, "hand_win_weights")
    contenders = materialize(hand_win.label_contenders(actions))
    hand_win.fit(contenders.filter(~is_held_out_hand())).save(spark, path)
    predictions = hand_win.predict(
        contenders.filter(is_held_out_hand()), LogisticModel.load(spark, path)
    )
    return predictions.select("hand_id", "player", "won", "p_win")


def classify_table_frames(frames: DataFrame, model_dir: str) -> DataFrame:
    """Write ``table_frame_weights`` and return ``p_table`` for each valid frame, flagging ``held_out`` streams."""
    spark = frames.sparkSession
    path = join(model_dir, "table_frame_weights")
    features = materialize(table_frames.extract_frame_features(frames)).withColumn(
        "held_out", is_held_out_stream()
    )
    table_frames.fit(features.filter(~col("held_out"))).save(spark, path)
    return table_frames.predict(features, LogisticModel.load(spark, path))


def _load_tuning_params(
    spark: SparkSession, model_dir: str
) -> tuple[LogisticModel, tuple[float, ...]]:
    corner_weights = read_table(
        spark,
        join(model_dir, "table_corner_pulls"),
        table_detector.CORNER_WEIGHTS_SCHEMA,
    ).first()
    return LogisticModel.load(spark, join(model_dir, "table_box_weights")), tuple(
        corner_weights
    )


def finetune_table_detector(
    frames: DataFrame,
    box_annotations: DataFrame,
    model_dir: str,
    base_detector: Detector = ColourDetector(),
) -> DataFrame:
    """Write ``table_box_weights`` and ``table_corner_pulls``, and return the most likely table box per valid frame.

    Invalid frames and annotations are written to ``invalid_frames`` and ``unusable_drawings``. Evaluation metrics for
    the ``held_out`` streams, which are excluded from training, are written to ``table_detector_report``.
    """
    spark = frames.sparkSession
    write_table(invalid_frames(frames), join(model_dir, "invalid_frames"))
    write_table(
        validate_annotations(box_annotations).dropna(subset="fault"),
        join(model_dir, "unusable_drawings"),
    )
    proposals = materialize(table_detector.propose_boxes(frames, base_detector))
    ground_truth = materialize(get_ground_truth_boxes(box_annotations))
    train_proposals = proposals.filter(~is_held_out_stream())
    table_detector.fit(train_proposals, ground_truth).save(
        spark, join(model_dir, "table_box_weights")
    )
    write_table(
        table_detector.fit_corner_weights(train_proposals, ground_truth),
        join(model_dir, "table_corner_pulls"),
    )
    detections = table_detector.locate_tables(
        proposals, *_load_tuning_params(spark, model_dir)
    )
    DETECTOR_REPORT.at(spark, model_dir).replace(
        table_detector.evaluate_detections(
            detections.filter(is_held_out_stream()), ground_truth
        )
    )
    return detections.drop("has_table").withColumn("held_out", is_held_out_stream())


def load_tuned_detector(
    spark: SparkSession, base_detector: Detector, model_dir: str
) -> Detector:
    """Wrap ``base_detector`` with the weights saved by ``finetune_table_detector``, for use by the trackers."""
    head, corner_weights = _load_tuning_params(spark, model_dir)
    return table_detector.TunedDetector(
        base_detector, head.intercept, head.weights, corner_weights
    )
