"""Statistics across the whole player population: baselines, shown ranges and common betting sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feltwork.functions import log_format
from feltwork.functions.poker import (
    STREETS,
    ACTION_VERBS,
    holding,
    is_on_street,
    is_seated,
    is_win,
    mentions,
)
from feltwork.operators.joins import lookup_join
from feltwork.operators.ordered import OrderedSequences
from feltwork.operators.plays import PLAYER_HAND_KEY, distinct_moves, is_move, with_verb
from feltwork.sources.scratch import materialize

# Standard one-letter poker abbreviations for each action.
VERB_CODES = {"folds": "f", "checks": "x", "calls": "c", "bets": "b", "raises": "r"}


def _count_distinct_per_group(
    moves: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct values of ``value_col`` in every group of the cube.

    Streets are pivoted into boolean flags, so each value expands to four rows per seat rather than eight per move.
    """
    street_flags = moves.groupBy(value_col, "stakes_bb", "seat").agg(
        *(bool_or(col("stage") == s).alias(s) for s in STREETS)
    )
    grouping_sets = [
        [value_col, "stakes_bb", "seat"],
        [value_col, "stakes_bb"],
        [value_col, "seat"],
        [value_col],
    ]
    rolled_up = street_flags.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *(bool_or(street).alias(street) for street in STREETS)
    )
    count_exprs = {
        **{street: count_if(street) for street in STREETS},
        None: F.count("*"),
    }
    groups = (
        struct(lit(street).cast("string").alias("stage"), count.alias(output_col))
        for street, count in count_exprs.items()
    )
    counts = rolled_up.groupBy("stakes_bb", "seat").agg(array(*groups).alias("groups"))
    return counts.select("stakes_bb", "seat", inline("groups")).filter(
        col(output_col) > 0
    )


def population_baselines(actions: DataFrame) -> DataFrame:
    """Compute fold, call and raise rates by stakes, position and street, with all subtotals. A null key means "all"."""
    group_cols = ["stakes_bb", "seat", "stage"]
    rate_verbs = {"fold_rate": "folds", "call_rate": "calls", "raise_rate": "raises"}
    moves = actions.filter(
        is_seated() & is_on_street() & greatest(*map(mentions, ACTION_VERBS))
    )
    count_exprs = {
        "n_actions": F.count("*"),
        **{verb: count_if(mentions(verb)) for verb in rate_verbs.values()},
    }
    base_counts = (
        moves.distinct()
        .groupBy(*group_cols)
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    cube_counts = base_counts.cube(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    for value_col, name in [("player", "n_players"), ("hand_id", "n_hands")]:
        cube_counts = cube_counts.unionByName(
            _count_distinct_per_group(moves, value_col, name), allowMissingColumns=True
        )
    return cube_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_players", "n_hands", "n_actions")),
        *(
            (F.sum(verb) / F.sum("n_actions")).alias(rate)
            for rate, verb in rate_verbs.items()
        ),
    )


def shown_card_ranges(actions: DataFrame) -> DataFrame:
    """Count preflop raises and wins per position and starting hand shown at showdown."""
    show_actions = actions.filter(
        is_seated()
        & (col("stage") == "showdown")
        & col("action").rlike(log_format.SHOWN_CARDS)
    )
    with_cards = show_actions.withColumn(
        "cards", regexp_extract("action", log_format.SHOWN_CARDS, 1)
    )
    shown_holdings = with_cards.select(
        *PLAYER_HAND_KEY, "seat", holding(col("cards")).alias("holding")
    ).distinct()
    is_preflop_raise = (col("stage") == "preflop") & mentions("raises")
    player_hand_flags = (
        actions.filter(is_preflop_raise | is_win())
        .groupBy(*PLAYER_HAND_KEY)
        .agg(bool_or(is_preflop_raise).alias("raised"), bool_or(is_win()).alias("won"))
    )
    ranges = (
        shown_holdings.join(player_hand_flags, PLAYER_HAND_KEY, "left")
        .groupBy("seat", "holding")
        .agg(
            F.count("*").alias("n_shown"),
            count_if("raised").alias("n_raised"),
            count_if("won").alias("n_won"),
        )
    )
    return ranges.withColumn("win_rate", col("n_won") / col("n_shown"))


def betting_line_outcomes(actions: DataFrame) -> DataFrame:
    """Count plays, players and wins per betting line: one player's moves through a hand, such as ``rc/xc/xf``."""
    verb_code = coalesce(
        *(when(col("verb") == verb, code) for verb, code in VERB_CODES.items())
    )
    step = when(
        is_move(),
        struct("sequential_number", verb_code.alias("letter"), "stage", "seat"),
    )
    # collect_set deduplicates the moves, so its size is bounded by one hand's length even if the hand is duplicated.
    plays = (
        with_verb(actions)
        .filter(is_move() | is_win())
        .groupBy(*PLAYER_HAND_KEY)
        .agg(
            sort_array(collect_set(step)).alias("steps"), bool_or(is_win()).alias("won")
        )
    )

    def encode_street(street: str) -> Column:
        codes = F.filter("steps", lambda move: move["stage"] == street)["letter"]
        return nullif(array_join(codes, ""), lit(""))

    outcomes = (
        plays.filter(size("steps") > 0)
        .withColumn("betting_line", concat_ws("/", *map(encode_street, STREETS)))
        .groupBy("betting_line")
        .agg(
            F.count("*").alias("n_plays"),
            count_distinct("player").alias("n_players"),
            count_if("won").alias("n_won"),
        )
    )
    return outcomes.withColumn("win_rate", col("n_won") / col("n_plays"))


def frequent_betting_sequences(
    actions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the move sequences that make up at least ``min_share`` of a street's betting rounds, with exact counts.

    Sequences are grouped by a 128-bit digest of their numbered moves, so counting never requires a task to hold a whole
    sequence. The sequence text is built for only one example of each frequent digest.
    """
    round_key = ["hand_id", "stage"]
    sequences = OrderedSequences(["hand_id", "stage"], ["sequential_number", "verb"])
    sliced_moves = sequences.cut(
        distinct_moves(actions).select(*round_key, *sequences.order)
    )
    numbered_moves = sequences.running_sum(sliced_moves, {"place": lit(1)})
    hashes = xxhash64("place", "verb"), xxhash64("verb", "place")
    digests = numbered_moves.groupBy(*round_key).agg(
        struct(*map(bit_xor, hashes)).alias("digest")
    )
    counts = digests.groupBy("stage", "digest").agg(
        F.count("*").alias("est_count"), F.min("hand_id").alias("hand_id")
    )
    counts = materialize(counts)
    street_totals = counts.groupBy("stage").agg(F.sum("est_count").alias("n_rounds"))
    frequent = counts.join(broadcast(street_totals), "stage").filter(
        col("est_count") / col("n_rounds") >= min_share
    )
    sequence_text = array_join(
        sort_array(collect_list(struct(*sequences.order)))["verb"], " "
    ).alias("moves")
    examples = (
        lookup_join(sliced_moves, frequent, round_key)
        .groupBy(*round_key, "est_count", "n_rounds")
        .agg(sequence_text)
    )
    return examples.select("stage", "moves", "est_count", "n_rounds")
