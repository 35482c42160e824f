"""Predict each remaining player's probability of winning the pot after preflop betting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, log, when

from feltwork.learning.logistic import LogisticModel, fit_logistic
from feltwork.operators.joins import skew_join
from feltwork.operators.plays import PLAYER_HAND_KEY, filter_moves, with_won

FEATURES = (
    "alone",
    "log_contenders",
    "raised",
    "last_raiser",
    "pot_raised",
    "called",
    "in_blinds",
    "on_button",
)


def contenders(actions: DataFrame) -> DataFrame:
    """Return the players who did not fold preflop, with features derived only from preflop betting."""
    verb, seat = col("verb"), col("seat")
    players = (
        filter_moves(actions.filter(col("stage") == "preflop"))
        .groupBy(*PLAYER_HAND_KEY)
        .agg(
            bool_or(verb == "folds").alias("folded"),
            F.max(when(verb == "raises", col("sequential_number"))).alias("raised_at"),
            bool_or(verb == "calls").alias("called"),
            bool_or(seat.isin("SB", "BB")).alias("in_blinds"),
            bool_or(seat == "BTN").alias("on_button"),
        )
    )
    active_players = players.filter(~col("folded"))
    hand_stats = active_players.groupBy("hand_id").agg(
        count("*").alias("n"), F.max("raised_at").alias("last_raise_at")
    )
    derived_features = {
        "alone": col("n") == 1,
        "log_contenders": log("n"),
        "raised": col("raised_at").isNotNull(),
        "last_raiser": coalesce(col("raised_at") == col("last_raise_at"), lit(False)),
        "pot_raised": col("last_raise_at").isNotNull(),
    }
    features_df = skew_join(active_players, hand_stats, ["hand_id"]).withColumns(
        derived_features
    )
    return features_df.select(
        "hand_id", "player", *(col(name).cast("double") for name in FEATURES)
    )


def label_contenders(actions: DataFrame) -> DataFrame:
    """Return ``contenders`` with a ``won`` label: 1 if the player collects any amount in the hand, otherwise 0."""
    return with_won(contenders(actions), actions).withColumn(
        "won", col("won").cast("int")
    )


def fit(labelled_df: DataFrame) -> LogisticModel:
    """Fit a logistic regression model on labelled contenders."""
    return fit_logistic(labelled_df, FEATURES, "won")


def predict(features_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the predicted win probability ``p_win`` and drop the feature columns."""
    return features_df.withColumn("p_win", model.probability()).drop(*FEATURES)
