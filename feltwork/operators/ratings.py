"""PageRank and Bradley-Terry player ratings, which give more weight to results against highly rated opponents.

Both use fixed-point iteration over the win/loss graph, with one edge per pair regardless of how often they played.
They are solved in log space, which keeps ratings positive and makes the tolerance relative. Every player also has a
self-loop, which retains players with no results and passes their values from earlier iterations through.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    struct,
    when,
)

from feltwork.operators.iteration import solve_fixed_point
from feltwork.operators.joins import skew_join
from feltwork.operators.meetings import PAIR_KEY, find_hot_hands, join_seats_by_hand
from feltwork.operators.plays import aggregate_player_hands
from feltwork.sources.scratch import materialize


def _passthrough_aggregates(state: DataFrame, is_self_loop: Column) -> list[Column]:
    return [
        F.max(when(is_self_loop, col(name))).alias(name)
        for name in state.drop("player", "value").columns
    ]


def _chip_flows(seats: DataFrame) -> DataFrame:
    """Return ``(payer, payee, share)`` edges with the fraction of a player's losses that went to each winner."""
    winners = seats.filter("won").select("hand_id", "player")
    winners_with_counts = skew_join(
        winners,
        winners.groupBy("hand_id").agg(count("*").alias("n_winners")),
        ["hand_id"],
    )
    losers = seats.filter(~col("won") & (col("loss") > 0)).drop("won")
    flows = (
        join_seats_by_hand(losers, winners_with_counts, find_hot_hands(seats))
        .groupBy(col("player_a").alias("payer"), col("player_b").alias("payee"))
        .agg(F.sum(col("loss_a") / col("n_winners_b")).alias("flow"))
    )
    payer_totals = flows.groupBy("payer").agg(F.sum("flow").alias("paid"))
    return skew_join(flows, payer_totals, ["payer"]).select(
        "payer", "payee", (col("flow") / col("paid")).alias("share")
    )


def _make_pagerank_step(
    edges: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a PageRank iteration step that distributes each player's score along their outgoing edges."""
    is_self_loop = col("payer") == col("payee")
    log_score = log(1 - damping + damping * F.sum(col("share") * exp("value"))).alias(
        "value"
    )

    def step(state: DataFrame) -> DataFrame:
        contributions = skew_join(
            edges, state.withColumnRenamed("player", "payer"), ["payer"]
        )
        return contributions.groupBy(col("payee").alias("player")).agg(
            log_score, *_passthrough_aggregates(state, is_self_loop)
        )

    return step


def chip_flow_rank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each player's weighted PageRank on the chip flow graph and the number of players who lost chips to them.

    Dangling nodes (players who never lose) distribute their score uniformly. That only rescales the solution, so it is
    handled by the final normalization that makes the scores sum to 1.
    """
    seats = materialize(
        aggregate_player_hands(actions, loss=F.max("chips_inicial") - F.min("chips"))
    )
    self_loops = seats.select(
        col("player").alias("payer"), col("player").alias("payee")
    ).distinct()
    edges = materialize(
        _chip_flows(seats).unionByName(self_loops.withColumn("share", lit(0.0)))
    )
    in_degrees = edges.groupBy(col("payee").alias("player")).agg(
        (count("*") - 1).alias("n_payers")
    )
    initial_state = in_degrees.select("player", lit(0.0).alias("value"))
    log_scores = solve_fixed_point(
        initial_state, _make_pagerank_step(edges, damping), tolerance, depth=10
    )
    total_score = log_scores.agg(F.sum(exp("value"))).scalar()
    return log_scores.join(in_degrees, "player").select(
        "player", (exp("value") / total_score).alias("score"), "n_payers"
    )


def _make_bradley_terry_step(endpoints: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build an iteration step that shifts each log strength by half the log ratio of upset-weighted wins to losses.

    This is the update from Newman, "Efficient Computation of Rankings from Pairwise Comparisons" (2023). Halving the
    step size keeps it convergent under synchronous updates. A self-loop represents the player's virtual win and loss.
    """
    winner, loser = col("winner"), col("loser")
    is_self_loop = winner == loser

    def get_log_strength(endpoint: Column) -> Column:
        return F.max(when(col("player") == endpoint, col("value")))

    def make_contribution(
        player: Column, win_weight: Column, loss_weight: Column
    ) -> Column:
        return struct(
            player.alias("player"), win_weight.alias("won"), loss_weight.alias("lost")
        )

    log_odds = (
        get_log_strength(winner)
        - when(is_self_loop, 0.0).otherwise(get_log_strength(loser))
    ).alias("lead")
    upset_prob = 1 / (1 + exp("lead"))
    zero = lit(0.0)
    prior_terms = array(
        make_contribution(winner, upset_prob, 1 / (1 + exp(-col("lead"))))
    )
    observed_terms = array(
        make_contribution(winner, col("n") * upset_prob, zero),
        make_contribution(loser, zero, col("n") * upset_prob),
    )
    contributions = inline(when(is_self_loop, prior_terms).otherwise(observed_terms))
    current_value = F.max(when(is_self_loop, col("lead")))
    updated_value = (
        current_value + (log(F.sum("won")) - log(F.sum("lost"))) / 2
    ).alias("value")

    def step(state: DataFrame) -> DataFrame:
        passthrough_aggs = _passthrough_aggregates(state, is_self_loop)
        pairs = (
            skew_join(endpoints, state, ["player"])
            .groupBy("winner", "loser", "n")
            .agg(log_odds, *passthrough_aggs)
        )
        return (
            pairs.select("*", contributions)
            .groupBy("player")
            .agg(updated_value, *passthrough_aggs)
        )

    return step


def player_strength_ratings(actions: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Fit each player's Bradley-Terry strength, counting one win for each winner of a hand over each non-winner in it.

    As a prior, every player also gets one win and one loss against a virtual opponent of strength 1. The fit converges
    when each player's expected wins are within a relative ``tolerance`` of their actual wins.
    """
    seats = materialize(aggregate_player_hands(actions))
    winner_loser_pairs = join_seats_by_hand(
        seats.filter("won"), seats.filter(~col("won")), find_hot_hands(seats)
    )
    self_loops = seats.select("player").distinct().select("player", "player", lit(0))
    edges = materialize(
        winner_loser_pairs.groupBy(*PAIR_KEY)
        .count()
        .union(self_loops)
        .toDF("winner", "loser", "n")
    )
    endpoints = edges.withColumn(
        "player", explode(array_distinct(array("winner", "loser")))
    )
    win_loss_counts = endpoints.groupBy("player").agg(
        F.sum(when(col("player") == col("winner"), col("n"))).alias("n_wins"),
        F.sum(when(col("player") == col("loser"), col("n"))).alias("n_losses"),
    )
    initial_state = win_loss_counts.select("player", lit(0.0).alias("value"))
    log_strengths = solve_fixed_point(
        initial_state,
        _make_bradley_terry_step(endpoints),
        math.log1p(tolerance) / 2,
        depth=6,
    )
    return win_loss_counts.join(log_strengths, "player").select(
        "player", "n_wins", "n_losses", exp("value").alias("strength")
    )
