"""Player results using the action log's accounting: bankroll curves, recent form, leaderboards and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    md5,
    trunc,
    try_divide,
    unix_date,
)

from feltwork.functions.money import round_to_cents
from feltwork.functions.poker import mentions
from feltwork.functions.times import utc_day
from feltwork.operators.ordered import OrderedSequences
from feltwork.operators.plays import (
    PLAYER_HAND_KEY,
    hand_results,
    aggregate_player_hands,
    with_hand_time,
)
from feltwork.operators.ranking import top_per_key


def bankroll_curve(actions: DataFrame) -> DataFrame:
    """Compute each player's running balance per hand and the drawdown from its peak, including the starting zero."""
    player_history = OrderedSequences(["player"], ["played_at", "hand_id"])
    hands = player_history.cut(
        hand_results(actions).select(*PLAYER_HAND_KEY, "played_at", "net")
    )
    balances = player_history.running_sum(
        hands, {"hand_index": lit(1), "balance": col("net")}
    )
    peaks = player_history.running_max(balances, {"peak": greatest("balance", lit(0))})
    return peaks.select(
        *PLAYER_HAND_KEY,
        "played_at",
        "hand_index",
        "net",
        round_to_cents(col("balance")).alias("balance"),
        round_to_cents(col("peak") - col("balance")).alias("drawdown"),
    )


def recent_form(actions: DataFrame, days: int = 7) -> DataFrame:
    """Compute raise and win rates over the trailing ``days`` per player and day, plus the raise rate before that."""
    hands = with_hand_time(
        aggregate_player_hands(actions, raised=bool_or(mentions("raises"))), actions
    )
    daily = hands.groupBy("player", utc_day("played_at").alias("day")).agg(
        count("*").alias("n_day"),
        count_if("raised").alias("n_raised"),
        count_if("won").alias("n_won"),
    )
    # The input is pre-aggregated, so the windows process one row per player and day.
    player_window = Window.partitionBy("player").orderBy(unix_date("day"))
    trailing_window = player_window.rangeBetween(1 - days, 0)
    cumulative_window = player_window.rangeBetween(Window.unboundedPreceding, 0)
    n_recent = F.sum("n_day").over(trailing_window)
    n_raised = F.sum("n_raised").over(trailing_window)
    earlier_rate = try_divide(
        F.sum("n_raised").over(cumulative_window) - n_raised,
        F.sum("n_day").over(cumulative_window) - n_recent,
    )
    return daily.select(
        "player",
        "day",
        "n_day",
        n_recent.alias("n_week"),
        (n_raised / n_recent).alias("raise_rate"),
        (F.sum("n_won").over(trailing_window) / n_recent).alias("win_rate"),
        earlier_rate.alias("earlier_raise_rate"),
    )


def stakes_leaderboard(actions: DataFrame, places: int = 10) -> DataFrame:
    """Return the top players by net winnings for each month and stake, breaking ties by player name."""
    group_cols = ["month", "stakes_bb"]
    results = hand_results(actions).withColumn(
        "month", trunc(utc_day("played_at"), "month")
    )
    totals = results.groupBy(*group_cols, "player").agg(
        count("*").alias("n_hands"), round_to_cents(F.sum("net")).alias("net")
    )
    leaders = top_per_key(totals, group_cols, [desc("net"), "player"], places, "place")
    net_per_100 = (col("net") * 100).cast("double") / col("n_hands")
    return leaders.select(
        *group_cols,
        "place",
        "player",
        "n_hands",
        "net",
        net_per_100.alias("net_per_100"),
    )


def sample_hands_for_review(actions: DataFrame, per_stratum: int = 3) -> DataFrame:
    """Return a deterministic sample stratified by player and ``won``. Weights sum to each player's hand count."""
    stratum_cols = ["player", "won"]
    hands = aggregate_player_hands(actions)
    stratum_sizes = hands.groupBy(*stratum_cols).agg(count("*").alias("n_stratum"))
    hashed = hands.withColumn("lot", md5(concat_ws("|", *PLAYER_HAND_KEY)))
    sampled = top_per_key(hashed, stratum_cols, ["lot", "hand_id"], per_stratum, "draw")
    weight = col("n_stratum") / least("n_stratum", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *PLAYER_HAND_KEY, "won", "n_stratum", weight.alias("weight")
    )
