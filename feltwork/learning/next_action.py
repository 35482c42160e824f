"""Predict a player's next action from the current hand and the player's history.

The model is a hierarchy of action counts, from the street alone up to a specific player in a specific context. Each
level's probabilities are smoothed towards the previous level, so an unseen player or context backs off to the
population distribution. Fitting is a single aggregation, counts from several batches can be summed, and the model is
a table that may grow with the number of players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from feltwork.functions.poker import ACTION_VERBS
from feltwork.operators.joins import skew_join
from feltwork.operators.plays import DECISION_COLUMNS, distinct_moves

# Each level's grouping columns, and the weight (in pseudo-counts) given to the previous level as its prior.
BACKOFF_LEVELS = (
    (("stage",), 5.0),
    (("stage", "pressure"), 10.0),
    (("stage", "pressure", "seat"), 50.0),
    (("stage", "pressure", "player"), 15.0),
)
CONTEXT_COLUMNS = ("stage", "pressure", "seat", "player")


def build_decision_contexts(actions: DataFrame) -> DataFrame:
    """Return each decision with the ``pressure`` the player faces from earlier actions on the same street."""
    moves = distinct_moves(actions)
    sequence_number = col("sequential_number")
    street_keys = ["hand_id", "stage"]
    wagers = actions.filter(col("action").rlike("^(bets|raises|posts big blind) "))
    is_blind = col("action").startswith("posts")
    street_betting = wagers.groupBy(*street_keys).agg(
        F.min(when(~is_blind, sequence_number)).alias("opened_at"),
        min_by(xxhash64("player"), when(~is_blind, sequence_number)).alias("opener"),
        F.max(when(is_blind & (sequence_number <= 2), xxhash64("player"))).alias(
            "big_blind"
        ),
    )
    player_hash = xxhash64("player")
    pressure = (
        when(
            (col("opened_at") < sequence_number) & (col("opener") == player_hash),
            "raised_back",
        )
        .when(col("opened_at") < sequence_number, "wager")
        .when(col("stage") != "preflop", "none")
        .when((sequence_number > 2) & (col("big_blind") == player_hash), "none")
        .otherwise("blind")
    )
    return skew_join(moves, street_betting, street_keys, "left").select(
        *DECISION_COLUMNS, pressure.alias("pressure")
    )


def fit(decisions: DataFrame) -> DataFrame:
    """Count actions from ``build_decision_contexts`` at each backoff level. Columns a level does not use are null."""
    grouped = decisions.groupingSets(
        [list(columns) for columns, _ in BACKOFF_LEVELS], *CONTEXT_COLUMNS
    )
    return grouped.agg(
        *(count_if(col("verb") == verb).alias(f"n_{verb}") for verb in ACTION_VERBS)
    )


def _is_backoff_level(columns: tuple[str, ...]) -> Column:
    return least(
        *(
            col(name).isNotNull() if name in columns else col(name).isNull()
            for name in CONTEXT_COLUMNS
        )
    )


def predict(decisions: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a probability per verb to the rows of ``build_decision_contexts``. They are positive and sum to 1."""
    count_cols, prob_cols = (
        [f"{prefix}_{verb}" for verb in ACTION_VERBS] for prefix in "np"
    )
    contexts = (
        decisions.select(*CONTEXT_COLUMNS)
        .distinct()
        .withColumns(dict.fromkeys(prob_cols, lit(1 / len(ACTION_VERBS))))
    )
    for columns, prior_weight in BACKOFF_LEVELS:
        level_counts = counts.filter(_is_backoff_level(columns)).select(
            *columns, *count_cols, sum(map(col, count_cols)).alias("n")
        )
        smoothed = {
            prob_col: coalesce(
                (col(count_col) + prior_weight * col(prob_col))
                / (col("n") + prior_weight),
                prob_col,
            )
            for count_col, prob_col in zip(count_cols, prob_cols)
        }
        contexts = (
            skew_join(contexts, level_counts, columns, "left")
            .withColumns(smoothed)
            .drop(*count_cols, "n")
        )
    return skew_join(decisions, contexts, CONTEXT_COLUMNS).select(
        *DECISION_COLUMNS, *prob_cols
    )
