"""Fuzzy matching of misread names to known players within edit distance 1, without pairwise comparison.

Two names are one edit apart if and only if deleting a character from one gives the other, or deleting the same position
from both gives the same string. Players are indexed by these deletion variants and aggregated to a count and a best
player per blocking key, so one equi-join finds all candidates for a name, however many players have similar names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count,
    explode,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substring,
    translate,
    trim,
    when,
)

from feltwork.operators.joins import skew_join
from feltwork.operators.plays import aggregate_player_hands

# A blocking key is a string plus a slot, which is either the 1-based deleted position or one of these sentinels.
_FULL_NAME_SLOT = 0
_ANY_POSITION_SLOT = -1

# Longer keys are hashed, which keeps the index size linear in the length of a name.
_MAX_UNHASHED_KEY_LENGTH = 63


def _normalize_name(name_col: str) -> Column:
    return translate(trim(name_col), string.ascii_uppercase, string.ascii_lowercase)


def _explode_blocking_keys(
    df: DataFrame, name_col: str, full_name_slots: list[int], deletion_slot: int
) -> DataFrame:
    """Emit keys for the full name in ``full_name_slots``, and for each deletion in its position and ``deletion_slot``."""
    normalized = col("form")
    position = col("place")
    exploded = df.withColumn("form", _normalize_name(name_col)).withColumn(
        "place", explode(sequence(lit(_FULL_NAME_SLOT), char_length(normalized)))
    )
    # Deleting any character in a run of repeats gives the same string, so only the first also gets deletion_slot.
    is_run_start = (position == 1) | (
        substring(normalized, position, 1) != substring(normalized, position - 1, 1)
    )
    slots = (
        when(position == _FULL_NAME_SLOT, lit(full_name_slots))
        .when(is_run_start, array(position, lit(deletion_slot)))
        .otherwise(array(position))
    )
    variant = when(position == _FULL_NAME_SLOT, normalized).otherwise(
        overlay(normalized, lit(""), position, 1)
    )
    key = when(char_length(variant) <= _MAX_UNHASHED_KEY_LENGTH, variant).otherwise(
        sha2(variant, 256)
    )
    return exploded.select(*df.columns, key.alias("key"), explode(slots).alias("slot"))


def match_misread_names(entries: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the best match and the candidate count within edit distance 1 for each unknown ``player`` in ``entries``.

    Leading and trailing spaces and ASCII case are ignored. Candidates are ranked by distance, most hands, then name.
    """
    known_players = (
        aggregate_player_hands(actions)
        .groupBy("player")
        .agg((-count("*")).alias("rarity"))
    )
    entry_names = entries.select("player").filter(col("player").isNotNull()).distinct()
    unknown_names = entry_names.join(known_players, "player", "left_anti").select(
        col("player").alias("name")
    )
    index = (
        _explode_blocking_keys(
            known_players, "player", [_FULL_NAME_SLOT], _ANY_POSITION_SLOT
        )
        .groupBy("key", "slot")
        .agg(count("*").alias("n"), F.min(struct("rarity", "player")).alias("best"))
    )
    candidates = skew_join(
        _explode_blocking_keys(
            unknown_names,
            "name",
            [_FULL_NAME_SLOT, _ANY_POSITION_SLOT],
            _FULL_NAME_SLOT,
        ),
        index,
        ["key", "slot"],
        "left",
    )
    is_exact_match = (col("slot") == _FULL_NAME_SLOT) & (
        _normalize_name("best.player") == _normalize_name("name")
    )
    sort_key = struct(
        when(is_exact_match, 0).otherwise(1).alias("distance"),
        "best.rarity",
        "best.player",
    )
    matches = candidates.groupBy("name").agg(
        F.min(when(col("n").isNotNull(), sort_key)).alias("best"),
        coalesce(F.sum("n"), lit(0)).alias("n_found"),
        coalesce(F.sum(when(is_exact_match, col("n"))), lit(0)).alias("n_equal"),
    )
    # An exact match also joins once per deleted position, so subtract those duplicates.
    n_candidates = col("n_found") - col("n_equal") * char_length(
        _normalize_name("name")
    )
    return matches.select(
        "name", "best.player", "best.distance", n_candidates.alias("n_candidates")
    )
