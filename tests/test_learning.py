"""Tests for trained models: quality on the holdout set and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, coalesce, col, lit, when

from feltwork import schemas
from feltwork.functions.poker import ACTION_VERBS
from feltwork.learning import next_action
from feltwork.learning.splits import is_held_out_hand, is_held_out_stream
from feltwork.models.detectors import TABLE_CLASS, ColourDetector
from feltwork.plans import training
from feltwork.queries import predictions
from feltwork.queries.players_sql import PLAY_CTES
from feltwork.sources.catalog import ACTION_LOG, SCREEN_FRAMES, TABLE_BOXES
from feltwork.sources.tables import read_table
from tests import brute_force
from tests.builders import action, make_frame, table
from tests.compare import assert_rows_equal, connect_duckdb

HOLDOUT_PREDICATE = "md5(hand_id)[1] IN ('0', '1', '2')"


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_style_clusters_converge_with_low_inertia(spark, large_dir):
    styles = predictions.cluster_player_styles(spark, large_dir).toPandas()
    points = styles[["vpip", "pfr", "aggression"]]
    centroids = points.groupby(styles.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(styles.cluster)) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == styles.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(styles)), styles.cluster].sum()
        <= 0.4 * ((points - points.mean()) ** 2).sum().sum()
    )


def test_clustering_handles_fewer_distinct_styles_than_clusters(spark, out):
    verb_by_player = {"ash": "folds", "elm": "folds", "fir": "raises"}
    rows = [
        action(n, player, action=verb)
        for n in range(20)
        for player, verb in verb_by_player.items()
    ]
    clustered_df = training.cluster_player_styles(
        table(spark, rows, schemas.ACTION_LOG), out
    )
    assert_rows_equal(
        clustered_df.select("player", "cluster"), [("ash", 0), ("elm", 0), ("fir", 1)]
    )


def test_next_action_model_beats_per_stage_frequency_baseline(spark, small_dir):
    decisions = (
        connect_duckdb(small_dir)
        .sql(
            f"WITH {PLAY_CTES} SELECT *, {HOLDOUT_PREDICATE} AS held_out FROM decisions"
        )
        .df()
    )
    predicted = predictions.predict_next_action(spark, small_dir).toPandas()
    assert_rows_equal(
        predicted.iloc[:, :6].itertuples(index=False),
        decisions[decisions.held_out].iloc[:, :6].itertuples(index=False),
    )
    probs = predicted[[f"p_{verb}" for verb in ACTION_VERBS]].to_numpy()
    assert (probs > 0).all() and np.allclose(probs.sum(axis=1), 1)
    baseline_probs = (
        decisions[~decisions.held_out]
        .groupby("stage")
        .verb.value_counts(normalize=True)
    )
    baseline_loss = -np.log(
        baseline_probs[list(zip(predicted.stage, predicted.verb))]
    ).mean()
    assert (
        -np.log(
            probs[np.arange(len(probs)), predicted.verb.map(ACTION_VERBS.index)]
        ).mean()
        <= 0.85 * baseline_loss
    )


@pytest.mark.parametrize("number", [1, 2, 3, 5])
def test_decision_context_does_not_leak_current_action_or_later_rows(
    spark, scrambled_dir, number
):
    actions_df = ACTION_LOG.read(spark, scrambled_dir)
    is_current = col("sequential_number") == number
    truncated_df = actions_df.where(col("sequential_number") <= number)
    masked_df = truncated_df.withColumn(
        "action", when(is_current, "folds").otherwise(col("action"))
    )
    full_contexts, masked_contexts = (
        set(
            next_action.build_decision_contexts(df)
            .where(is_current)
            .drop("verb")
            .collect()
        )
        for df in (actions_df, masked_df)
    )
    assert full_contexts and full_contexts <= masked_contexts


def test_hand_win_model_meets_auc_and_calibration_thresholds(spark, small_dir):
    expected_sql = f"""WITH {PLAY_CTES}
        SELECT hand_id, player, (count(won) > 0)::INT FROM decisions LEFT JOIN wins USING (player, hand_id)
        WHERE stage = 'preflop' AND {HOLDOUT_PREDICATE} GROUP BY hand_id, player HAVING NOT bool_or(verb = 'folds')"""
    predicted = predictions.predict_hand_win(spark, small_dir).toPandas()
    assert_rows_equal(
        predicted.iloc[:, :3].itertuples(index=False),
        connect_duckdb(small_dir).sql(expected_sql).fetchall(),
    )
    assert compute_roc_auc(predicted.won, predicted.p_win) >= 0.62
    assert predicted.p_win.mean() == pytest.approx(predicted.won.mean(), abs=0.05)


def test_holdout_outcomes_do_not_leak_into_win_probabilities(spark, scrambled_dir, out):
    actions_df = ACTION_LOG.read(spark, scrambled_dir)
    masked_df = actions_df.withColumn(
        "chips_won", when(~is_held_out_hand(), col("chips_won"))
    )
    masked_df = masked_df.where(~is_held_out_hand() | (col("stage") == "preflop"))
    assert_rows_equal(
        *(
            training.predict_hand_win(df, out).drop("won")
            for df in (actions_df, masked_df)
        )
    )


def test_table_classifier_meets_auc_threshold_on_holdout_streams(spark, large_dir):
    labels_df = (
        SCREEN_FRAMES.read(spark, large_dir)
        .select("stream_id", "frame_no", "has_table")
        .distinct()
    )
    scored = (
        predictions.classify_table_frames(spark, large_dir)
        .join(labels_df, ["stream_id", "frame_no"])
        .toPandas()
    )
    assert (
        scored.p_table.between(0, 1).all()
        and not scored.duplicated(["stream_id", "frame_no"]).any()
    )
    holdout = scored[scored.held_out].dropna()
    assert compute_roc_auc(holdout.has_table, holdout.p_table) >= 0.85


def test_holdout_labels_do_not_leak_into_table_probabilities(spark, small_dir, out):
    frames_df = SCREEN_FRAMES.read(spark, small_dir)
    label = col("has_table")
    flipped_df = frames_df.withColumn(
        "has_table", when(is_held_out_stream(), 1 - label).otherwise(label)
    )
    assert_rows_equal(
        *(training.classify_table_frames(df, out) for df in (frames_df, flipped_df))
    )


def test_finetuned_detector_finds_blue_tables_and_ignores_green_bars(spark, out):
    rng = np.random.default_rng(4)
    frames = []
    images = []
    expected_boxes = []
    for stream_id in range(120):
        image = np.full((18, 32, 3), rng.integers(40, 160), np.uint8)
        x = int(rng.integers(12))
        y = int(rng.integers(6))
        has_table = stream_id % 2
        if has_table:
            image[y : y + 9, x : x + 18] = [(30, 130, 50), (30, 60, 150)][
                stream_id % 4 // 2
            ]
            expected_boxes.append((stream_id, x, y, x + 18, y + 9))
        if stream_id % 8 != 1:
            image[16:, :10] = (70, 160, 50)
        frames.append(make_frame(stream_id, 1, image, has_table=has_table))
        images.append(image)
    annotation_rows = [
        {"label_id": n, "stream_id": n, "frame_no": 1, "box": tuple(corners)}
        for n, *corners in expected_boxes
    ]
    frames.append(make_frame(120, 1, np.zeros((2, 2, 3), np.uint8)))
    frames_df = table(spark, frames, schemas.SCREEN_FRAMES)
    annotations_df = table(spark, annotation_rows, schemas.TABLE_BOXES)
    detections_df = training.finetune_table_detector(frames_df, annotations_df, out)
    assert detections_df.count() == len(frames)
    assert_rows_equal(
        detections_df.where("p_table > 0.5").select(
            "stream_id", "x1", "y1", "x2", "y2"
        ),
        expected_boxes,
    )
    detect = training.load_tuned_detector(spark, ColourDetector(), out)()
    detected_boxes = [
        (n, *box[2:])
        for n, image in enumerate(images)
        for box in detect(image)
        if box.cls == TABLE_CLASS
    ]
    assert_rows_equal(detected_boxes, expected_boxes)


def test_finetuned_detector_meets_holdout_accuracy_threshold(spark, large_dir):
    frames_df = SCREEN_FRAMES.read(spark, large_dir).where(
        is_held_out_stream() & col("has_table").isNotNull()
    )
    detections_df = predictions.finetune_table_detector(spark, large_dir)
    is_correct = (coalesce("p_table", lit(0)) > 0.5) == (col("has_table") == 1)
    assert (
        frames_df.join(detections_df, ["stream_id", "frame_no"], "left")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        >= 0.9
    )


def test_finetuned_detector_locates_holdout_tables_and_reports_metrics(
    spark, large_dir, out
):
    frames_df = SCREEN_FRAMES.read(spark, large_dir)
    annotations_df = TABLE_BOXES.read(spark, large_dir)
    true_boxes = brute_force.get_valid_annotation_boxes(
        annotations_df.toArrow().to_pylist()
    )
    metadata_df = frames_df.select(
        "stream_id", "frame_no", "has_table", "width", "height"
    ).distinct()
    rows = (
        training.finetune_table_detector(frames_df, annotations_df, out)
        .join(metadata_df, ["stream_id", "frame_no"])
        .collect()
    )
    assert all(
        0 <= row.x1 < row.x2 <= row.width and 0 <= row.y1 < row.y2 <= row.height
        for row in rows
    )
    positives = [row for row in rows if row.held_out and row[:2] in true_boxes]
    ious = [
        float(brute_force.compute_iou(row[3:7], true_boxes[row[:2]]))
        for row in positives
    ]
    recall = np.mean(
        [min(iou, row.p_table) >= 0.5 for iou, row in zip(ious, positives)]
    )
    false_positive_flags = [
        row.p_table >= 0.5
        for row in rows
        if row.held_out and row[:2] not in true_boxes and row.has_table == 0
    ]
    assert (
        recall >= 0.9
        and np.mean(ious) >= 0.75
        and np.mean(false_positive_flags) <= 0.15
    )
    expected_report = (
        len(positives),
        len(false_positive_flags),
        recall,
        np.mean(ious),
        np.mean(false_positive_flags),
    )
    assert_rows_equal(training.DETECTOR_REPORT.read(spark, out), [expected_report])
    assert not read_table(
        spark, f"{out}/unusable_drawings", schemas.build_schema(fault=schemas.STRING)
    ).isEmpty()
