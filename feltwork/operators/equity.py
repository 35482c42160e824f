"""Per-street equity of each hand shown at showdown, used to distinguish bad luck from bad play."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    left,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from feltwork.functions import log_format
from feltwork.functions.poker import STREETS
from feltwork.functions.showdown import DECK, parse_card_mask, compute_equities
from feltwork.functions.text import regexp_extract_or_null
from feltwork.operators.hands import deduplicate_hands
from feltwork.operators.joins import skew_join
from feltwork.operators.lines import (
    HAND_KEY,
    in_showdown,
    extract_play_fields,
    explode_staged_lines,
)
from feltwork.operators.workers import Record, map_records
from feltwork.schemas import DOUBLE, STRING, build_schema
from feltwork.sources.scratch import materialize

# Number of board cards visible on each street.
KNOWN_CARDS = dict(zip(STREETS, (0, 3, 4, 5)))
_SPOT_KEY = ["holdings", "known"]


def extract_showdowns(hands: DataFrame) -> DataFrame:
    """Return one row per hand with a full ``board``, two or more ``contenders`` who show, and no duplicate cards.

    If a player shows more than once, the first cards shown are used.
    """
    lines = extract_play_fields(explode_staged_lines(deduplicate_hands(hands)))
    shown_cards = regexp_extract_or_null(
        when(in_showdown(), col("action")), log_format.SHOWN_CARDS
    )
    board = regexp_extract_or_null(
        when(col("stage") == "summary", col("line")), log_format.BOARD
    )
    with_cards = lines.withColumns(
        {
            "player": when(shown_cards.isNotNull(), col("actor")),
            "cards": coalesce(shown_cards, board),
        }
    )
    cards_by_player = with_cards.dropna(subset="cards").groupBy(
        *HAND_KEY, "hand_id", "player"
    )
    first_shown = cards_by_player.agg(min_by("cards", "line_no").alias("cards"))
    is_board = col("player").isNull()
    showdowns = first_shown.groupBy(*HAND_KEY, "hand_id").agg(
        F.max(when(is_board, col("cards"))).alias("board"),
        sort_array(collect_list(when(~is_board, struct("cards", "player")))).alias(
            "contenders"
        ),
    )
    dealt_cards = split(concat_ws(" ", "board", "contenders.cards"), " ")
    is_valid = (
        col("board").isNotNull()
        & (size("contenders") > 1)
        & (size(array_distinct(dealt_cards)) == size(dealt_cards))
    )
    return showdowns.filter(is_valid).drop(*HAND_KEY)


def _with_equity_shares(spots: DataFrame, n_samples: int) -> DataFrame:
    """Add ``shares``, the equity of the ``holdings`` given the ``known`` cards, over all runouts or ``n_samples``."""

    def process_partition(rows: Iterator[Record]) -> Iterator[Record]:
        @cache
        def get_runout_indices(n_unseen: int, n_missing: int) -> np.ndarray:
            if comb(n_unseen, n_missing) <= n_samples:
                return np.array(
                    list(combinations(range(n_unseen), n_missing)), np.intp
                ).T
            return (
                np.random.default_rng(n_unseen)
                .random((n_unseen, n_samples))
                .argsort(axis=0)[:n_missing]
                .copy()
            )

        for spot in rows:
            holdings = np.array([parse_card_mask(cards) for cards in spot["holdings"]])
            known_mask = parse_card_mask(spot["known"])
            unseen_cards = DECK[DECK & (holdings.sum() | known_mask) == 0]
            boards = (
                unseen_cards[
                    get_runout_indices(len(unseen_cards), 5 - known_mask.bit_count())
                ].sum(axis=0)
                | known_mask
            )
            yield {**spot, "shares": compute_equities(holdings, boards).tolist()}

    n_partitions = int(spots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = build_schema(
        holdings=ArrayType(STRING), known=STRING, shares=ArrayType(DOUBLE)
    )
    return map_records(spots.repartition(n_partitions), process_partition, schema)


def showdown_equity(hands: DataFrame, n_samples: int = 20_000) -> DataFrame:
    """Return one row per contender from ``extract_showdowns``, with their expected share of the pot on every street.

    From the flop on, all runouts are enumerated. Preflop equity is a Monte Carlo estimate over ``n_samples`` runouts
    with a fixed seed; by default an error of 0.02 is more than five standard deviations. Identical spots are
    deduplicated and computed once.
    """
    street_boards = (
        struct(
            lit(street).alias("street"), left("board", lit(3 * n_cards)).alias("known")
        )
        for street, n_cards in KNOWN_CARDS.items()
    )
    showdowns = materialize(extract_showdowns(hands)).withColumn(
        "holdings", col("contenders.cards")
    )
    spots = showdowns.select("*", inline(array(*street_boards)))
    with_shares = skew_join(
        spots,
        _with_equity_shares(spots.select(*_SPOT_KEY).distinct(), n_samples),
        _SPOT_KEY,
    )
    per_contender = with_shares.select(
        "hand_id", "board", "street", inline(arrays_zip("contenders", "shares"))
    )
    equity_cols = (
        F.max(when(col("street") == street, col("shares"))).alias(f"equity_{street}")
        for street in STREETS
    )
    return per_contender.groupBy(
        "hand_id", "contenders.player", "contenders.cards", "board"
    ).agg(*equity_cols)
