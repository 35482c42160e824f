"""Head-to-head records between pairs of players, and player pools built from regular opponents.

A real hand has at most ten players, so the number of pairs grows linearly with the log. Hand ids are not guaranteed to
be unique, though, so the self-join for a hot hand id is split across many tasks, or skipped entirely where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feltwork.operators.iteration import connected_components
from feltwork.operators.joins import skew_join
from feltwork.operators.plays import PLAYER_HAND_KEY, aggregate_player_hands
from feltwork.operators.ranking import top_per_key
from feltwork.sources.scratch import materialize

PAIR_KEY = ["player_a", "player_b"]

# A hand id with more players than this is treated as a hot key and joined in blocks of about this size.
HOT_HAND_THRESHOLD = 64


def find_hot_hands(seats: DataFrame) -> DataFrame:
    """Return the hot hand ids in ``(player, hand_id)`` rows, with the number of ``blocks`` to split each into."""
    block_counts = seats.groupBy("hand_id").agg(
        ceil(count("*") / HOT_HAND_THRESHOLD).alias("blocks")
    )
    return block_counts.filter(col("blocks") > 1)


def join_seats_by_hand(
    left: DataFrame, right: DataFrame, hot_hands: DataFrame
) -> DataFrame:
    """Join two sets of seats on ``hand_id``, salting hot hands and suffixing other columns with ``_a`` and ``_b``."""

    def salt_seats(
        seats: DataFrame, suffix: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        num_blocks = coalesce("blocks", lit(1))
        return skew_join(seats, hot_hands, ["hand_id"], "left").select(
            "hand_id",
            pmod(xxhash64("player"), num_blocks).alias(salt_col),
            explode(sequence(lit(0), num_blocks - 1)).alias(replica_col),
            *(
                col(name).alias(name + suffix)
                for name in seats.columns
                if name != "hand_id"
            ),
        )

    block_key = ["block_a", "block_b"]
    return (
        salt_seats(left, "_a", *block_key)
        .join(salt_seats(right, "_b", *reversed(block_key)), ["hand_id", *block_key])
        .drop(*block_key)
    )


def _pair_opponents(seats: DataFrame, hot_hands: DataFrame) -> DataFrame:
    return join_seats_by_hand(seats, seats, hot_hands).filter(
        col("player_a") < col("player_b")
    )


def head_to_head(actions: DataFrame) -> DataFrame:
    """Count shared hands, shared flops, wins and split pots for each pair of players with a hand in common."""
    seats = materialize(
        aggregate_player_hands(actions, flop=bool_or(col("stage") == "flop"))
    )
    a_won, b_won = col("won_a"), col("won_b")
    return (
        _pair_opponents(seats, find_hot_hands(seats))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_hands"),
            count_if(col("flop_a") & col("flop_b")).alias("n_flops"),
            count_if(a_won & ~b_won).alias("a_wins"),
            count_if(b_won & ~a_won).alias("b_wins"),
            count_if(a_won & b_won).alias("n_split"),
        )
    )


def regular_opponents(seats: DataFrame, min_hands: int) -> DataFrame:
    """Return the player pairs that share at least ``min_hands`` hands, given distinct ``(player, hand_id)`` rows.

    Uses prefix filtering: a qualifying pair's smallest shared hand cannot be among either player's ``min_hands - 1``
    largest hands. Those hands are therefore excluded from candidate generation and only used to verify candidates.
    """
    hot_hands = materialize(find_hot_hands(seats))
    if hot_hands.isEmpty():
        shared_hands = _pair_opponents(seats, hot_hands)
    else:
        order_by = [desc("blocks"), "hand_id"]
        deferred_seats = top_per_key(
            seats.join(hot_hands, "hand_id"), ["player"], order_by, min_hands - 1, "nth"
        ).select(*PLAYER_HAND_KEY)
        shared_hands = materialize(
            _pair_opponents(
                seats.join(deferred_seats, PLAYER_HAND_KEY, "left_anti"), hot_hands
            )
        )
        candidate_pairs = shared_hands.select(*PAIR_KEY).distinct()
        for player_col, opponent_col in (PAIR_KEY, reversed(PAIR_KEY)):
            candidate_hands = candidate_pairs.join(
                deferred_seats.withColumnRenamed("player", player_col), player_col
            )
            verified_hands = candidate_hands.join(
                seats.withColumnRenamed("player", opponent_col),
                [opponent_col, "hand_id"],
                "left_semi",
            )
            shared_hands = shared_hands.unionByName(verified_hands)
        shared_hands = shared_hands.distinct()
    return (
        shared_hands.groupBy(*PAIR_KEY)
        .count()
        .filter(col("count") >= min_hands)
        .select(*PAIR_KEY)
    )


def player_pools(actions: DataFrame, min_hands: int = 3) -> DataFrame:
    """Assign each player a pool: their connected component of regular opponents, labelled by its minimum name."""
    seats = materialize(aggregate_player_hands(actions).select(*PLAYER_HAND_KEY))
    edges = materialize(regular_opponents(seats, min_hands))
    roots = connected_components(edges.toDF("low", "high")).withColumnsRenamed(
        {"high": "player", "low": "root"}
    )
    endpoints = edges.select(explode(array(*PAIR_KEY)).alias("player"))
    degrees = endpoints.groupBy("player").agg(count("*").alias("degree"))
    non_root_counts = roots.groupBy(col("root").alias("pool")).agg(
        count("*").alias("followers")
    )
    members = (
        seats.select("player")
        .distinct()
        .join(roots, "player", "left")
        .join(degrees, "player", "left")
    )
    return skew_join(
        members.withColumn("pool", coalesce("root", "player")),
        non_root_counts,
        ["pool"],
        "left",
    ).select(
        "player",
        "pool",
        (coalesce("followers", lit(0)) + 1).alias("pool_size"),
        coalesce("degree", lit(0)).alias("n_links"),
    )
