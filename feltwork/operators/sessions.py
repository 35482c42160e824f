"""Sessionization: group each player's hands into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    lag,
    lit,
    posexplode,
    when,
)

from feltwork.functions.money import round_to_cents
from feltwork.functions.times import (
    parse_header_time,
    time_bucket_index,
    seconds_between,
)
from feltwork.operators.joins import skew_join
from feltwork.operators.lines import explode_lines, extract_roster_fields
from feltwork.operators.plays import hand_results
from feltwork.sources.scratch import materialize

SESSION_GAP_SECONDS = 30 * 60


def _number_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to per-player activity intervals bounded by ``started_at`` and ``ended_at``."""
    player_window = Window.partitionBy("player").orderBy("started_at")
    idle_seconds = seconds_between(lag("ended_at").over(player_window), "started_at")
    with_start_flag = intervals.withColumn(
        "opens", coalesce(idle_seconds > gap_seconds, lit(True))
    )
    return with_start_flag.withColumn(
        "session_no", count_if("opens").over(player_window).cast("int")
    ).drop("opens")


def assign_sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_no`` to rows with ``player`` and ``played_at``. A gap over ``gap_seconds`` starts a new session.

    Such a gap cannot fit inside a time bucket of ``gap_seconds``, so rows are pre-aggregated by bucket. At the default
    gap, the window then processes at most 48 rows per player and day, regardless of the player's hand count.
    """
    bucketed = df.withColumn("period", time_bucket_index("played_at", gap_seconds))
    intervals = bucketed.groupBy("player", "period").agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at")
    )
    session_numbers = _number_sessions(intervals, gap_seconds).select(
        "player", "period", "session_no"
    )
    return skew_join(bucketed, session_numbers, ["player", "period"]).drop("period")


def player_sessions(
    actions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each player's sessions across all tables, with start and end times, hand and table counts, and net."""
    results = materialize(
        hand_results(actions, tables=collect_set("table_name")).drop(
            "hand_id", "stakes_bb"
        )
    )
    exploded = assign_sessions(results, gap_seconds).select(
        "*", posexplode("tables").alias("nth", "table_name")
    )
    is_first_table = col("nth") == 0
    return exploded.groupBy("player", "session_no").agg(
        F.min("played_at").alias("started_at"),
        F.max("played_at").alias("ended_at"),
        count_if(is_first_table).alias("n_hands"),
        count_distinct("table_name").alias("n_tables"),
        round_to_cents(F.sum(when(is_first_table, col("net")))).alias("net"),
    )


def presences(hands: DataFrame) -> DataFrame:
    """Return distinct ``(player, played_at, hand_id, table_name)`` rows for players seated in timestamped hands."""
    timestamped = hands.select(
        "hand_id",
        "table_name",
        "hand_text",
        parse_header_time("date_time").alias("played_at"),
    )
    seated = extract_roster_fields(explode_lines(timestamped)).dropna(
        subset=["occupant", "played_at"]
    )
    return seated.select(
        col("occupant").alias("player"), "played_at", "hand_id", "table_name"
    ).distinct()


def sessionize_presences(
    presence_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate presence rows into sessions, with distinct hand and table counts."""
    sessions = (
        assign_sessions(presence_df, gap_seconds)
        .groupBy("player", "session_no")
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            count_distinct("hand_id").alias("n_hands"),
            count_distinct("table_name").alias("n_tables"),
        )
    )
    return sessions.drop("session_no")
