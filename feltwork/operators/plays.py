"""Base views of the action log shared by the statistics operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, substring_index

from feltwork.functions.money import round_sum_to_cents
from feltwork.functions.poker import ACTION_VERBS, is_on_street, is_seated, is_win
from feltwork.functions.times import parse_header_time
from feltwork.operators.joins import skew_join

PLAYER_HAND_KEY = ["player", "hand_id"]
DECISION_COLUMNS = ["hand_id", "stage", "sequential_number", "player", "seat", "verb"]


def with_verb(actions: DataFrame) -> DataFrame:
    """Add ``verb``, the first word of ``action``."""
    return actions.withColumn("verb", substring_index("action", " ", 1))


def is_move() -> Column:
    """Check that a row has a seated player, is on one of the four streets and has a ``verb`` in ``ACTION_VERBS``."""
    return is_seated() & is_on_street() & col("verb").isin(*ACTION_VERBS)


def filter_moves(actions: DataFrame) -> DataFrame:
    """Return the move rows without deduplicating, for aggregates that duplicates cannot affect."""
    return with_verb(actions).filter(is_move()).select(*DECISION_COLUMNS)


def distinct_moves(actions: DataFrame) -> DataFrame:
    """Return the deduplicated move rows."""
    return filter_moves(actions).distinct()


def aggregate_player_hands(actions: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate to one row per seated player and hand, with ``won`` and any additional ``measures``."""
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    return (
        actions.filter(is_seated())
        .groupBy(*PLAYER_HAND_KEY)
        .agg(bool_or(is_win()).alias("won"), *extra_aggs)
    )


def with_won(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``won``: whether the row's player, seated or not, collects any chips in that hand."""
    winners = (
        actions.filter(col("chips_won") > 0)
        .select(*PLAYER_HAND_KEY)
        .distinct()
        .withColumn("won", lit(True))
    )
    return skew_join(df, winners, PLAYER_HAND_KEY, "left").withColumn(
        "won", col("won").isNotNull()
    )


def with_hand_time(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``played_at`` and ``stakes_bb``: the earliest timestamp and lexicographically smallest stakes per hand id.

    Rows whose hand has no timestamp are dropped.
    """
    headers = actions.select("hand_id", "date_time", "stakes_bb").distinct()
    hands = headers.groupBy("hand_id").agg(
        F.min(parse_header_time("date_time")).alias("played_at"),
        F.min("stakes_bb").alias("stakes_bb"),
    )
    return skew_join(df, hands.filter(col("played_at").isNotNull()), ["hand_id"])


def hand_results(actions: DataFrame, **measures: Column) -> DataFrame:
    """Return ``net``, ``played_at`` and ``stakes_bb`` per player and hand, for hands with a timestamp.

    ``net`` follows the action log's own accounting: the largest collection plus the lowest stack minus the starting
    stack. Rows without stack values are dropped.
    """
    net = (
        coalesce(F.max("chips_won"), lit(0.0)) + F.min("chips") - F.max("chips_inicial")
    )
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    results = (
        actions.filter(col("player").isNotNull())
        .groupBy(*PLAYER_HAND_KEY)
        .agg(net.alias("net"), *extra_aggs)
    )
    valid_results = results.filter(col("net").isNotNull()).withColumn(
        "net", round_sum_to_cents(col("net"))
    )
    return with_hand_time(valid_results, actions)
