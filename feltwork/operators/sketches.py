"""Approximate aggregations using fixed-size sketches, where exact results would require collecting all distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from feltwork.functions.money import round_to_cents, to_exact_decimal
from feltwork.functions.poker import is_seated
from feltwork.operators.joins import skew_join
from feltwork.operators.plays import PLAYER_HAND_KEY
from feltwork.operators.quality import with_play_time

# HyperLogLog with 2^13 registers has a standard error of about 1.2%, and is nearly exact for small sets.
HLL_LG_CONFIG_K = 13


def _player_sketch() -> Column:
    # Hash the name first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("player"), HLL_LG_CONFIG_K).alias("players")


def daily_player_sketches(actions: DataFrame) -> DataFrame:
    """Compute the seated row count and a mergeable HyperLogLog sketch of players per stake and day."""
    seated_actions = with_play_time(actions.filter(is_seated()))
    sketches = seated_actions.groupBy("stakes_bb", "day").agg(
        count("day").alias("n_rows"), _player_sketch()
    )
    return sketches.filter(col("n_rows") > 0)


def approx_active_players(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct players per stake from daily sketches, for each day and over the trailing ``days``."""
    with_day_offsets = sketches.withColumn("ahead", explode(lit(list(range(days)))))
    is_same_day = col("ahead") == 0
    merged = with_day_offsets.groupBy(
        "stakes_bb", date_add("day", "ahead").alias("day")
    ).agg(
        F.sum(when(is_same_day, col("n_rows"))).alias("n_rows"),
        F.max(when(is_same_day, hll_sketch_estimate("players"))).alias("players_day"),
        hll_sketch_estimate(hll_union_agg("players")).alias("players_week"),
    )
    return merged.filter(col("n_rows").isNotNull())


def approx_opponent_counts(actions: DataFrame) -> DataFrame:
    """Count each player's hands and estimate their distinct opponents, merging per-hand sketches to avoid a pairwise join."""
    player_hands = actions.filter(is_seated()).select(*PLAYER_HAND_KEY).distinct()
    hand_sketches = player_hands.groupBy("hand_id").agg(_player_sketch())
    n_distinct_players = hll_sketch_estimate(hll_union_agg("players"))
    return (
        skew_join(player_hands, hand_sketches, ["hand_id"])
        .groupBy("player")
        .agg(count("*").alias("n_hands"), (n_distinct_players - 1).alias("n_opponents"))
    )


def approx_pot_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the pot count and p50, p90 and p99 pot size per stake, with relative rank error ``1 / accuracy``."""
    payouts = actions.filter(col("chips_won").isNotNull()).distinct()
    pot = round_to_cents(F.sum(to_exact_decimal(col("chips_won")))).cast("double")
    pots = payouts.groupBy("hand_id", "stakes_bb").agg(pot.alias("pot"))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("pot", list(probabilities.values()), accuracy)
    return pots.groupBy("stakes_bb").agg(
        count("*").alias("n_pots"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )
