"""Queries that train a model, save it and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.plans import training
from feltwork.sources.catalog import ACTION_LOG, SCREEN_FRAMES, TABLE_BOXES
from feltwork.sources.scratch import new_temp_path


def cluster_player_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into four styles and return each player's features and assigned cluster."""
    return training.cluster_player_styles(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "models")
    )


def predict_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual action and predicted action probabilities for each decision in the held-out hands."""
    return training.predict_next_action(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "models")
    )


def predict_hand_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and predicted win probability for each player still in a held-out hand after preflop."""
    return training.predict_hand_win(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "models")
    )


def classify_table_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each valid frame contains a poker table."""
    return training.classify_table_frames(
        SCREEN_FRAMES.read(spark, data_dir), new_temp_path(spark, "models")
    )


def finetune_table_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the colour detector on frame labels and annotated boxes, then locate the poker table in each frame."""
    frames_df = SCREEN_FRAMES.read(spark, data_dir)
    annotations_df = TABLE_BOXES.at(spark, data_dir).read_or_empty()
    return training.finetune_table_detector(
        frames_df, annotations_df, new_temp_path(spark, "models")
    )
