"""Shared column expressions, and helpers that pass a caller's columns through an operator unchanged."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from feltwork.operators.joins import flag_possible_members, skew_join

# Matches digits, a-z and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Tokenize ``text`` into words, lowercasing only ASCII letters. Null text yields an empty array."""
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` that also works for null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("fingerprint"))


def apply_to_matching_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a shuffling ``transform`` that only affects rows whose ``key`` is in the small, materialized ``keys_df``.

    A bitmap filter selects candidate rows. All other rows skip the shuffle and get nulls in any added columns.
    """
    flagged = flag_possible_members(df, keys_df, xxhash64(key), "_likely")
    candidates, passthrough = (
        flagged.filter(col("_likely") == flag).drop("_likely") for flag in (True, False)
    )
    return transform(candidates).unionByName(passthrough, allowMissingColumns=True)


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or anti join a large ``df`` to a materialized ``lookup_df`` that matches only a few of its rows."""
    return apply_to_matching_keys(
        df,
        lookup_df,
        key,
        lambda candidates: skew_join(candidates, lookup_df, [key], how),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark does not ensure inside higher-order functions."""
    return F.transform(array(value), lambda bound_value: body(bound_value))[0]


def set_aside(df: DataFrame, *required_columns: str) -> DataFrame:
    """Rename all columns to placeholders to avoid name collisions, then re-add ``required_columns`` by name."""
    column_names = [name.lower() for name in df.columns]
    renamed_df = df.toDF(*(f"_carried_{i}" for i in range(len(column_names))))
    return renamed_df.withColumns(
        {name: col(f"_carried_{column_names.index(name)}") for name in required_columns}
    )


def restore_columns(
    df: DataFrame, original_columns: Sequence[str], *added_columns: str
) -> DataFrame:
    """Undo ``set_aside`` and append ``added_columns``, which replace any ``original_columns`` of the same name."""
    restored = [
        col(f"_carried_{i}").alias(name)
        for i, name in enumerate(original_columns)
        if name.lower() not in added_columns
    ]
    return df.select(*restored, *added_columns)
