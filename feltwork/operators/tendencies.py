"""Player tendencies: heads-up display (HUD) statistics and deviations from the player population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from feltwork.functions import log_format
from feltwork.functions.poker import (
    STREETS,
    ACTION_VERBS,
    is_on_street,
    is_seated,
    street_number,
)
from feltwork.functions.text import regexp_extract_or_null
from feltwork.operators.joins import skew_join
from feltwork.operators.ordered import exact_median
from feltwork.operators.plays import (
    DECISION_COLUMNS,
    PLAYER_HAND_KEY,
    distinct_moves,
    filter_moves,
    aggregate_player_hands,
    with_won,
)
from feltwork.operators.ranking import first_per_key, top_per_key
from feltwork.sources.scratch import materialize

STYLE_FEATURES = ("vpip", "pfr", "aggression")


def _has_verb(*verbs: str) -> Column:
    return col("verb").isin(*verbs)


def _is_stage(stage: str) -> Column:
    return col("stage") == stage


def player_style_stats(actions: DataFrame) -> DataFrame:
    """Compute VPIP, preflop raise rate (PFR) and postflop aggression for each player with a preflop decision."""
    # A single aggregation collapses preflop play to one row per player and hand, and deduplicates postflop decisions.
    postflop_keys = (
        when(~_is_stage("preflop"), col(name)).alias(name)
        for name in DECISION_COLUMNS
        if name not in PLAYER_HAND_KEY
    )
    decisions = (
        filter_moves(actions)
        .groupBy(*PLAYER_HAND_KEY, *postflop_keys)
        .agg(
            bool_or(_has_verb("calls", "bets", "raises")).alias("entered"),
            bool_or(_has_verb("raises")).alias("raised"),
        )
    )
    is_preflop = col("stage").isNull()
    n_hands = count_if(is_preflop)
    n_postflop = count_if(~is_preflop)
    player_stats = decisions.groupBy("player").agg(
        n_hands.alias("n_hands"),
        try_divide(count_if(is_preflop & col("entered")), n_hands).alias("vpip"),
        try_divide(count_if(is_preflop & col("raised")), n_hands).alias("pfr"),
        n_postflop.alias("n_postflop"),
        try_divide(count_if(_has_verb("bets", "raises")), n_postflop).alias(
            "aggression"
        ),
    )
    return player_stats.filter(col("n_hands") > 0)


def player_style_vectors(actions: DataFrame, min_hands: int = 20) -> DataFrame:
    """Return style features in [0, 1] for players with at least ``min_hands`` hands, filling null aggression with 0."""
    eligible_players = player_style_stats(actions).filter(col("n_hands") >= min_hands)
    return eligible_players.select("player", *STYLE_FEATURES).fillna(
        {"aggression": 0.0}
    )


def reraise_stats(actions: DataFrame) -> DataFrame:
    """Compute how often each player re-raises an opening raise (3-bets), and folds when their own open is re-raised."""
    preflop_moves = distinct_moves(actions).filter(_is_stage("preflop"))
    seq_no = col("sequential_number")
    # Facing three or more raises is treated the same, so only the first three are needed.
    first_raises = top_per_key(
        preflop_moves.filter(_has_verb("raises")), ["hand_id"], [seq_no], 3, "nth"
    )
    raise_seq_nos = first_raises.groupBy("hand_id").agg(
        *(
            F.min(when(col("nth") == nth, seq_no)).alias(f"raise_{nth}")
            for nth in (1, 2, 3)
        )
    )
    n_raises_faced = sum(
        when(col(f"raise_{nth}") < seq_no, 1).otherwise(0) for nth in (1, 2, 3)
    )
    hands = (
        skew_join(preflop_moves, raise_seq_nos, ["hand_id"], "left")
        .groupBy(*PLAYER_HAND_KEY)
        .agg(
            bool_or((n_raises_faced == 0) & _has_verb("raises")).alias("opened"),
            bool_or(n_raises_faced == 1).alias("could_reraise"),
            bool_or((n_raises_faced == 1) & _has_verb("raises")).alias("reraised"),
            bool_or(n_raises_faced == 2).alias("met_reraise"),
            bool_or((n_raises_faced == 2) & _has_verb("folds")).alias("gave_up"),
        )
    )
    player_stats = hands.groupBy("player").agg(
        count_if("could_reraise").alias("n_chances"),
        count_if("reraised").alias("n_reraises"),
        count_if(col("opened") & col("met_reraise")).alias("n_faced"),
        count_if(col("opened") & col("gave_up")).alias("n_folded"),
    )
    return player_stats.withColumns(
        {
            "reraise_rate": try_divide("n_reraises", "n_chances"),
            "fold_rate": try_divide("n_folded", "n_faced"),
        }
    )


def continuation_bet_stats(actions: DataFrame) -> DataFrame:
    """Compute how often each last preflop raiser makes the first flop bet, and how often it is not called or raised."""
    moves = distinct_moves(actions)
    seq_no = col("sequential_number")
    last_raises = first_per_key(
        moves.filter(_is_stage("preflop") & _has_verb("raises")),
        ["hand_id"],
        [seq_no.desc(), "player"],
    )
    aggressors = last_raises.select("hand_id", col("player").alias("aggressor"))
    is_aggressor = col("player") == col("aggressor")
    aggressor_seq_no = F.min(when(is_aggressor, seq_no))
    can_cbet = aggressor_seq_no <= coalesce(
        F.min(when(_has_verb("bets"), seq_no)), aggressor_seq_no
    )
    is_cbet = can_cbet & (
        F.min(when(is_aggressor & _has_verb("bets"), seq_no)) == aggressor_seq_no
    )
    is_uncontested = is_cbet & (
        coalesce(F.max(when(_has_verb("calls", "raises"), seq_no)), aggressor_seq_no)
        <= aggressor_seq_no
    )
    hands = (
        skew_join(moves.filter(_is_stage("flop")), aggressors, ["hand_id"])
        .unionByName(aggressors, allowMissingColumns=True)
        .groupBy("hand_id", "aggressor")
        .agg(
            can_cbet.alias("chance"),
            is_cbet.alias("cbet"),
            is_uncontested.alias("uncontested"),
        )
    )
    player_stats = hands.groupBy(col("aggressor").alias("player")).agg(
        count("*").alias("n_led"),
        count_if("chance").alias("n_chances"),
        count_if("cbet").alias("n_cbets"),
        count_if("uncontested").alias("n_uncontested"),
    )
    return player_stats.withColumn("cbet_rate", try_divide("n_cbets", "n_chances"))


def showdown_stats(actions: DataFrame) -> DataFrame:
    """Compute how often each player reaches showdown after seeing the flop, and their wins with and without one."""
    action = col("action")
    is_showdown_action = _is_stage("showdown") & (
        action.startswith("shows") | action.startswith("mucks")
    )
    hands = aggregate_player_hands(
        actions,
        saw_flop=bool_or(_is_stage("flop")),
        compared=count_if(is_showdown_action) > 0,
    )
    won = col("won")
    reached_showdown = col("compared")
    player_stats = (
        hands.filter("saw_flop")
        .groupBy("player")
        .agg(
            count("*").alias("n_flops"),
            count_if(reached_showdown).alias("n_showdowns"),
            count_if(won & reached_showdown).alias("n_won_showdown"),
            count_if(won & ~reached_showdown).alias("n_won_without"),
        )
    )
    return player_stats.withColumns(
        {
            "showdown_rate": try_divide("n_showdowns", "n_flops"),
            "showdown_win_rate": try_divide("n_won_showdown", "n_showdowns"),
        }
    )


def street_funnel(stage_counts: DataFrame) -> DataFrame:
    """Convert the ``stages_reached`` profile into a funnel of hands reaching each street, per player and position."""
    max_street = street_number(col("max_stage"))

    def sum_reaching(count_col: str, street: int) -> Column:
        return F.sum(when(max_street >= street, col(count_col)).otherwise(0))

    def funnel_step(street: int) -> Column:
        n_reached = sum_reaching("stage_reached", street)
        n_previous = sum_reaching("stage_reached", street - 1) if street else lit(0)
        return struct(
            lit(STREETS[street]).alias("stage"),
            n_reached.alias("n_reached"),
            sum_reaching("hands_won", street).alias("n_won"),
            try_divide(n_reached, sum_reaching("stage_reached", 0)).alias("reach_rate"),
            try_divide(n_reached, n_previous).alias("step_rate"),
        )

    valid_counts = stage_counts.filter(is_seated() & col("max_stage").isNotNull())
    funnels = valid_counts.groupBy("player", "seat").agg(
        array(*map(funnel_step, range(len(STREETS)))).alias("steps")
    )
    return funnels.select("player", "seat", inline("steps"))


def bet_sizing_profile(actions: DataFrame) -> DataFrame:
    """Summarize bet sizes in big blinds per player and street, overall and by whether the hand was won."""
    big_blind = regexp_extract_or_null("stakes_bb", r"^(\d+(?:\.\d+)?)\z").cast(
        "double"
    )
    bet_actions = actions.filter(
        is_seated() & is_on_street() & col("action").startswith("bets $")
    ).distinct()
    with_size = bet_actions.withColumn(
        "size",
        try_divide(
            regexp_extract_or_null("action", log_format.BET).cast("double"), big_blind
        ),
    )
    bets = with_won(with_size.select(*PLAYER_HAND_KEY, "stage", "size"), actions)
    group_cols = ["player", "stage"]
    size = col("size")
    n = col("n")
    counts = materialize(
        bets.groupBy(*group_cols, "size", "won").agg(count("*").alias("n"))
    ).filter(size.isNotNull())

    def weighted_mean(condition: Column) -> Column:
        return F.sum(when(condition, size * n)) / F.sum(when(condition, n))

    summary = counts.groupBy(*group_cols).agg(
        F.sum(n).alias("n_bets"),
        weighted_mean(lit(True)).alias("mean_size"),
        F.max(size).alias("max_size"),
        weighted_mean(col("won")).alias("mean_size_won"),
        weighted_mean(~col("won")).alias("mean_size_lost"),
    )
    return summary.join(
        exact_median(counts, group_cols, "size", "n", "median_size"), group_cols
    ).select(
        *group_cols,
        "n_bets",
        "mean_size",
        "median_size",
        "max_size",
        "mean_size_won",
        "mean_size_lost",
    )


def find_leaks(actions: DataFrame, min_decisions: int = 20) -> DataFrame:
    """Compute the z-score of each player's action rates against all other players in the same seat and stage.

    A seat and stage is reported only if the player has at least ``min_decisions`` decisions there.
    """
    player_counts = (
        distinct_moves(actions)
        .groupBy("player", "seat", "stage")
        .agg(
            count("*").alias("n_decisions"),
            *(count_if(_has_verb(verb)).alias(verb) for verb in ACTION_VERBS),
        )
    )
    population_counts = player_counts.groupBy("seat", "stage").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("n_decisions", *ACTION_VERBS))
    )
    n_decisions = col("n_decisions")
    n_other_decisions = col("all_n_decisions") - n_decisions
    verb_rates = (
        struct(
            lit(verb).alias("verb"),
            (col(verb) / n_decisions).alias("rate"),
            try_divide(col(f"all_{verb}") - col(verb), n_other_decisions).alias(
                "field_rate"
            ),
        )
        for verb in ACTION_VERBS
    )
    eligible_counts = skew_join(
        player_counts.filter(n_decisions >= min_decisions),
        population_counts,
        ["seat", "stage"],
    )
    rates = eligible_counts.select(
        "player", "seat", "stage", "n_decisions", inline(array(*verb_rates))
    )
    field_rate = col("field_rate")
    z_score = try_divide(
        col("rate") - field_rate, sqrt(field_rate * (1 - field_rate) / n_decisions)
    ).alias("z_score")
    return rates.select(
        "player", "seat", "stage", "verb", "n_decisions", "rate", "field_rate", z_score
    )
