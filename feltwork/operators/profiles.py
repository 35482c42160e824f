"""Player profiles from the action log: the streets each player reaches and their actions on each street.

Rows are aggregated per player and hand before being grouped by player, and both steps use map-side partial
aggregation, so neither a very active player nor a heavily duplicated hand causes a skewed partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, try_divide, when

from feltwork.functions.money import exact_difference
from feltwork.functions.poker import (
    ACTION_VERBS,
    is_win,
    mentions,
    street_name,
    street_number,
)
from feltwork.operators.joins import skew_join
from feltwork.operators.plays import PLAYER_HAND_KEY

SPOT_KEY = ["player", "seat", "stage"]

VERB_FLAG_COLUMNS = dict(
    zip(ACTION_VERBS, ("is_fold", "is_check", "is_call", "is_bet", "is_raise"))
)
WINNING_VERBS = tuple(verb for verb in ACTION_VERBS if verb != "folds")


def with_stage_rank(actions: DataFrame) -> DataFrame:
    """Add ``stage_aux``: 0 to 3 for preflop to river, else null."""
    return actions.withColumn("stage_aux", street_number(col("stage")))


def with_stage_label(activity: DataFrame) -> DataFrame:
    """Add ``max_stage``, the street name for ``max_stage_aux``."""
    return activity.withColumn("max_stage", street_name(col("max_stage_aux")))


def with_action_flags(actions: DataFrame) -> DataFrame:
    """Add five independent 0/1 flags for the action verbs that ``action`` contains. Blinds set no flag."""
    return actions.withColumns(
        {flag: mentions(verb).cast("int") for verb, flag in VERB_FLAG_COLUMNS.items()}
    )


def mark_won_hands(actions: DataFrame) -> DataFrame:
    """Add ``hand_won``: 1 if the row's player collects any chips in that hand, else 0; null if ``player`` is null.

    Uses a join rather than a window so that Spark can split a heavily duplicated hand across tasks.
    """
    winners = (
        actions.filter(is_win())
        .select(*PLAYER_HAND_KEY)
        .distinct()
        .withColumn("hand_won", lit(1))
    )
    won = when(col("player").isNotNull(), coalesce("hand_won", lit(0)))
    return skew_join(actions, winners, PLAYER_HAND_KEY, "left").select(
        *actions.columns, won.alias("hand_won")
    )


def with_winning_action_flags(actions: DataFrame) -> DataFrame:
    """Add ``checks_won``, ``calls_won``, ``bets_won`` and ``raises_won``: each flag times ``hand_won``."""
    return actions.withColumns(
        {
            f"{verb}_won": col(VERB_FLAG_COLUMNS[verb]) * col("hand_won")
            for verb in WINNING_VERBS
        }
    )


def _is_showdown_win() -> Column:
    return (col("stage") == "showdown") & col("winner").isNotNull()


def _verb_counts() -> list[Column]:
    return [F.sum(flag).alias(f"n_{verb}") for verb, flag in VERB_FLAG_COLUMNS.items()]


def _activity_aggregates() -> list[Column]:
    return [
        F.max("chips_inicial").alias("chips_inicial"),
        F.max("stage_aux").alias("max_stage_aux"),
        *_verb_counts(),
    ]


def showdown_winners(actions: DataFrame) -> DataFrame:
    """Return the showdown rows with a non-null ``winner``."""
    return actions.filter(_is_showdown_win())


def player_hand_activity(actions: DataFrame) -> DataFrame:
    """Return the starting stack, last street with a row and count of each action per player and hand."""
    return with_stage_label(
        with_action_flags(with_stage_rank(actions))
        .groupBy(*PLAYER_HAND_KEY)
        .agg(*_activity_aggregates())
    )


def hand_investment(actions: DataFrame) -> DataFrame:
    """Return ``hand_invest`` per player and hand: the starting stack minus the lowest stack, including uncalled bets."""
    return actions.groupBy(*PLAYER_HAND_KEY).agg(
        exact_difference(F.max("chips_inicial"), F.min("chips")).alias("hand_invest")
    )


def hand_winnings(actions: DataFrame) -> DataFrame:
    """Return ``chips_won`` per showdown winner and hand: the largest single collection, not the sum."""
    return (
        showdown_winners(actions)
        .groupBy(*PLAYER_HAND_KEY)
        .agg(F.max("chips_won").alias("chips_won"))
    )


def player_hand_seats(actions: DataFrame) -> DataFrame:
    """Return the distinct positions of each player in each hand."""
    return actions.select(*PLAYER_HAND_KEY, "seat").distinct()


def with_hand_outcome(facts: DataFrame) -> DataFrame:
    """Add 0/1 flags for a lost, won and neutral hand. Collecting any chips counts as a win, even at a net loss."""
    winnings = coalesce("chips_won", lit(0.0))
    won = winnings > 0
    invested = col("hand_invest") > 0
    outcomes = {
        "lose_hand": ~won & invested,
        "win_hand": won,
        "no_win_lose_hand": ~won & ~invested,
    }
    flags = {
        name: when(condition, 1).otherwise(0) for name, condition in outcomes.items()
    }
    return facts.withColumns({"chips_won": winnings, **flags})


def player_hand_facts(actions: DataFrame) -> DataFrame:
    """Return activity, investment, winnings and outcome per player and hand, repeated for each of the player's seats.

    Equivalent to joining the four separate aggregations, but in a single scan. A null player would not match in
    that join, so it has no seat, investment or winnings here either.
    """
    has_player = col("player").isNotNull()
    per_seat = (
        with_action_flags(with_stage_rank(actions))
        .groupBy(*PLAYER_HAND_KEY, when(has_player, col("seat")).alias("seat"))
        .agg(
            *_activity_aggregates(),
            F.min(when(has_player, col("chips"))).alias("chips"),
            F.max(when(has_player & _is_showdown_win(), col("chips_won"))).alias(
                "chips_won"
            ),
        )
    )
    # Each window partition holds only one row per seat of a player's hand.
    hand_window = Window.partitionBy(*PLAYER_HAND_KEY)
    count_cols = [f"n_{verb}" for verb in ACTION_VERBS]
    agg_funcs = {
        "chips": F.min,
        "chips_inicial": F.max,
        "max_stage_aux": F.max,
        "chips_won": F.max,
    }
    agg_funcs |= dict.fromkeys(count_cols, F.sum)
    hand_totals = with_stage_label(
        per_seat.withColumns(
            {
                name: agg_func(name).over(hand_window)
                for name, agg_func in agg_funcs.items()
            }
        )
    )
    investment = exact_difference(col("chips_inicial"), col("chips")).alias(
        "hand_invest"
    )
    activity_cols = "chips_inicial", "max_stage_aux", *count_cols, "max_stage"
    return with_hand_outcome(
        hand_totals.select(
            *PLAYER_HAND_KEY, *activity_cols, investment, "seat", "chips_won"
        )
    )


def stages_reached(facts: DataFrame) -> DataFrame:
    """Count hands, outcomes and actions per player, last street reached and position."""
    return facts.groupBy("player", "max_stage", "seat").agg(
        count("*").alias("stage_reached"),
        F.sum("win_hand").alias("hands_won"),
        F.sum("lose_hand").alias("hands_lost"),
        F.sum("no_win_lose_hand").alias("hands_null"),
        F.sum("n_folds").alias("hands_folds"),
        *(F.sum(f"n_{verb}").alias(f"n_{verb}") for verb in WINNING_VERBS),
    )


def with_raise_ratios(counts: DataFrame) -> DataFrame:
    """Add ``raises_per_hand``, which may exceed 1, and ``per_raises_won``, which is null if there are no raises."""
    return counts.withColumns(
        {
            "raises_per_hand": try_divide("n_raises", "n_hands"),
            "per_raises_won": try_divide("n_raises_won", "n_raises"),
        }
    )


def by_stage(actions: DataFrame) -> DataFrame:
    """Count hands, actions and actions in won hands per player, position and stage, and add the raise ratios."""
    per_hand = (
        with_action_flags(actions)
        .groupBy("hand_id", *SPOT_KEY)
        .agg(*_verb_counts(), bool_or(is_win()).alias("won"))
    )
    # Each window partition holds only one row per seat and stage of a player's hand.
    won = col("player").isNotNull() & bool_or("won").over(
        Window.partitionBy(*PLAYER_HAND_KEY)
    )
    counts = (
        per_hand.withColumn("hand_won", won.cast("int"))
        .groupBy(*SPOT_KEY)
        .agg(
            count("*").alias("n_hands"),
            *(F.sum(f"n_{verb}").alias(f"n_{verb}") for verb in ACTION_VERBS),
            *(
                F.sum(col(f"n_{verb}") * col("hand_won")).alias(f"n_{verb}_won")
                for verb in WINNING_VERBS
            ),
        )
    )
    return with_raise_ratios(counts)


def preview_profile(
    profile: DataFrame, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, nulls first."""
    return profile.orderBy(*order_by).limit(n)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name, row count and column count."""
    shapes = (
        df.agg(count("*").alias("n_rows")).select(
            lit(name).alias("name"), "n_rows", lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, shapes)
