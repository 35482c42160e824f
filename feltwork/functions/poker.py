"""Constants and column expressions for poker streets, positions, actions and cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, lit, pmod, substring, when

# Streets in order of play, positions clockwise from the button, and the verbs that identify an action.
STREETS = ("preflop", "flop", "turn", "river")
POSITIONS = ("BTN", "SB", "BB", "UTG", "MP", "HJ")
ACTION_VERBS = ("folds", "checks", "calls", "bets", "raises")

# Card ranks from lowest to highest.
RANKS = "23456789TJQKA"


def position(seat_number: Column, button_seat: Column) -> Column:
    """Return a seat's position relative to the button, assuming a full six-seat table."""
    offset = seat_number.try_cast("bigint") - button_seat.try_cast("bigint")
    return get(lit(list(POSITIONS)), pmod(offset, lit(len(POSITIONS))).cast("int"))


def street_number(stage: Column) -> Column:
    """Return the street index, from 0 (preflop) to 3 (river), or null for any other stage."""
    return coalesce(
        *(when(stage == street, index) for index, street in enumerate(STREETS))
    )


def street_name(index: Column) -> Column:
    """Return the street name for an index from 0 to 3, preserving nulls."""
    return get(lit(list(STREETS)), index)


def mentions(verb: str) -> Column:
    """Return whether the row's ``action`` contains ``verb`` as a substring. A row can match several verbs."""
    return coalesce(col("action").contains(verb), lit(False))


def is_seated() -> Column:
    """Return whether an action-log row belongs to a player from the hand's roster."""
    return col("player").isNotNull() & col("seat").isNotNull()


def is_on_street() -> Column:
    """Return whether the row's ``stage`` is one of the four streets."""
    return col("stage").isin(*STREETS)


def is_win() -> Column:
    """Return whether an action-log row has a positive ``chips_won``."""
    return coalesce(col("chips_won") > 0, lit(False))


def holding(cards: Column) -> Column:
    """Return the starting-hand class (e.g. ``K9o``, ``K9s`` or ``QQ``) of two cards formatted like ``9d Ks``."""
    first_rank, first_suit, second_rank, second_suit = (
        substring(cards, pos, 1) for pos in (1, 2, 4, 5)
    )
    is_descending = F.position(first_rank, lit(RANKS)) >= F.position(
        second_rank, lit(RANKS)
    )
    ranks = when(is_descending, concat(first_rank, second_rank)).otherwise(
        concat(second_rank, first_rank)
    )
    return concat(
        ranks,
        when(first_rank == second_rank, "")
        .when(first_suit == second_suit, "s")
        .otherwise("o"),
    )
