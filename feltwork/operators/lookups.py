"""Enrich poker table observations with opponent history.

Profiles grow with the number of players, so no broadcast hints are used. Adaptive query execution broadcasts a side
that is small at runtime, and otherwise splits the skewed partitions of frequently requested opponents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    when,
)

from feltwork.functions.poker import is_seated, is_win, mentions
from feltwork.functions.times import add_seconds, time_bucket_index, seconds_between
from feltwork.operators.joins import skew_join
from feltwork.operators.ordered import OrderedSequences
from feltwork.operators.plays import PLAYER_HAND_KEY, with_hand_time
from feltwork.operators.ranking import first_per_key
from feltwork.operators.replies import latest_replies, decode_replies

PLAYER_SEAT_KEY = ["player", "seat"]
SEAT_RECORD_COLUMNS = ("n_plays", "n_raises", "n_wins")


def lookup_stage_stats(stage_stats: DataFrame, opponents: DataFrame) -> DataFrame:
    """Return each opponent's ``by_stage`` row for their position and street. Unmatched opponents are dropped."""
    return skew_join(opponents, stage_stats, [*PLAYER_SEAT_KEY, "stage"]).select(
        "snapshot_id", *stage_stats.columns
    )


def lookup_reach_stats(reach_stats: DataFrame, opponents: DataFrame) -> DataFrame:
    """Return each opponent's ``stages_reached`` rows for their position, with their current street appended."""
    return skew_join(opponents, reach_stats, PLAYER_SEAT_KEY).select(
        "snapshot_id", *reach_stats.columns, "stage"
    )


def seat_records(reach_stats: DataFrame) -> DataFrame:
    """Sum hands, raises and wins per player and position, for use in advice prompts."""
    source_columns = ("stage_reached", "n_raises", "hands_won")
    totals = (
        F.sum(source).alias(name)
        for source, name in zip(source_columns, SEAT_RECORD_COLUMNS)
    )
    return reach_stats.filter(is_seated()).groupBy(*PLAYER_SEAT_KEY).agg(*totals)


def attach_stage_stats(requests: DataFrame, stage_stats: DataFrame) -> DataFrame:
    """Left join each request to its opponent's main stats for that position and street. ``known`` flags a match."""
    join_keys = [*PLAYER_SEAT_KEY, "stage"]
    stat_columns = (
        "n_hands",
        "n_folds",
        "n_raises",
        "raises_per_hand",
        "per_raises_won",
    )
    is_known = col("n_hands").isNotNull().alias("known")
    return skew_join(requests, stage_stats, join_keys, "left").select(
        "request_id", *join_keys, is_known, *stat_columns
    )


def opponent_stats_as_of(
    requests: DataFrame, actions: DataFrame, settle_seconds: int = 300
) -> DataFrame:
    """Return point-in-time opponent stats per request, over hands started at least ``settle_seconds`` earlier.

    Requests and hands are unioned into one timeline per player and position, where running sums resolve every request
    in a single pass. A join would instead pair each request with the opponent's entire history.
    """
    hands = (
        actions.filter(is_seated())
        .groupBy(*PLAYER_SEAT_KEY, "hand_id")
        .agg(
            count_if(mentions("raises")).alias("n_raises"),
            F.max(is_win().cast("int")).alias("n_wins"),
        )
    )
    cutoffs = requests.select(
        "request_id",
        *PLAYER_SEAT_KEY,
        add_seconds("asked_at", -settle_seconds).alias("at"),
    ).distinct()
    opponent_hands = skew_join(
        hands, cutoffs.select(*PLAYER_SEAT_KEY).distinct(), PLAYER_SEAT_KEY, "left_semi"
    )
    history = with_hand_time(opponent_hands, actions).select(
        *PLAYER_SEAT_KEY,
        col("played_at").alias("at"),
        lit(1).alias("n_plays"),
        "n_raises",
        "n_wins",
    )
    # Hands have a null request id, so they sort before requests with the same timestamp.
    timeline = OrderedSequences(PLAYER_SEAT_KEY, ["at", "request_id"])
    events = timeline.cut(history.unionByName(cutoffs, allowMissingColumns=True))
    is_request = col("request_id").isNotNull()
    running_totals = timeline.running_sum(
        events, {name: coalesce(name, lit(0)) for name in SEAT_RECORD_COLUMNS}
    )
    with_last_played = timeline.running_max(
        running_totals, {"last_played_at": when(~is_request, col("at"))}
    )
    return with_last_played.filter(is_request).select(
        "request_id", *SEAT_RECORD_COLUMNS, "last_played_at"
    )


def _match_latest_hands(
    screenshots: DataFrame, seats: DataFrame, actions: DataFrame, max_lag_seconds: int
) -> DataFrame:
    """As-of join each screenshot to the hero's latest hand that started at most ``max_lag_seconds`` earlier."""
    heroes = screenshots.select(col("hero").alias("player"), "snapshot_id", "taken_at")
    hero_hands = with_hand_time(
        skew_join(seats, heroes.select("player").distinct(), ["player"], "left_semi"),
        actions,
    )
    # Bound the candidates per screenshot: keep one hand per hero and second, and join on two lag-sized time buckets.
    hand_starts = first_per_key(
        hero_hands.select(*PLAYER_HAND_KEY, "played_at"),
        ["player", "played_at"],
        [desc("hand_id")],
    )
    bucket = time_bucket_index("taken_at", max_lag_seconds)
    candidates = heroes.withColumn("period", explode(array(bucket - 1, bucket))).join(
        hand_starts.withColumn(
            "period", time_bucket_index("played_at", max_lag_seconds)
        ),
        ["player", "period"],
    )
    lag = seconds_between("played_at", "taken_at")
    latest = first_per_key(
        candidates.filter(lag.between(0, max_lag_seconds)),
        ["snapshot_id"],
        [desc("played_at")],
    )
    return latest.select("snapshot_id", "hand_id", floor(lag).alias("lag_seconds"))


def align_screenshots_to_hands(
    screenshots: DataFrame,
    replies: DataFrame,
    actions: DataFrame,
    max_lag_seconds: int = 180,
) -> DataFrame:
    """Match each screenshot to a logged hand and validate the players listed by the model against it.

    Of the ``n_listed`` players, ``n_present`` are seated in that hand and ``n_placed`` have a matching position.
    """
    seats = (
        actions.filter(is_seated())
        .select(*PLAYER_HAND_KEY, col("seat").alias("true_seat"))
        .distinct()
    )
    entries = decode_replies(latest_replies(replies)).select("snapshot_id", "entries")
    group_columns = ["snapshot_id", "hand_id", "lag_seconds"]
    listed_players = (
        screenshots.select("snapshot_id")
        .join(
            _match_latest_hands(screenshots, seats, actions, max_lag_seconds),
            "snapshot_id",
            "left",
        )
        .join(entries, "snapshot_id", "left")
        .select(*group_columns, inline_outer("entries"))
    )
    player_matches = (
        skew_join(listed_players, seats, PLAYER_HAND_KEY, "left")
        .groupBy(*group_columns, "player")
        .agg(
            bool_or(col("true_seat").isNotNull()).alias("present"),
            bool_or(col("true_seat") == col("seat")).alias("placed"),
        )
    )
    has_hand = col("hand_id").isNotNull()
    return player_matches.groupBy(*group_columns).agg(
        count("player").alias("n_listed"),
        when(has_hand, count_if("present")).alias("n_present"),
        when(has_hand, count_if("placed")).alias("n_placed"),
    )
