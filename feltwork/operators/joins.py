"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 32 << 20
BITMAP_WORDS = 1 << 20


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``df.join(other, keys, how)`` so that adaptive query execution (AQE) can split hot keys in ``df``.

    Spark broadcasts ``other`` if it is small at runtime. Otherwise, AQE splits a skewed partition only when both
    sides come directly from a shuffle and no downstream operator relies on their partitioning, so an aggregation
    on the same keys before or after the join silently disables skew handling. An extra join key derived from
    the first matches the same rows but gives the join its own partitioning.
    """
    derived_key = F.hash(col(keys[0]).cast("string"))
    left = df.withColumn("_layout", derived_key)
    right = other.withColumn("_layout", derived_key)
    return left.join(right, [*keys, "_layout"], how).drop("_layout")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large ``df`` to ``lookup_df``, avoiding a shuffle if possible. ``lookup_df`` must be cheap to read twice.

    ``lookup_df`` is broadcast if its size as JSON is at most ``max_bytes``; otherwise this falls back to ``skew_join``.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)


def flag_possible_members(
    df: DataFrame, members: DataFrame, key_hash: Column, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, a Bloom-filter-style test of whether a row's 64-bit ``key_hash`` occurs in ``members``.

    There are no false negatives, and ``df`` is not shuffled. The broadcast bitmap has at most ``BITMAP_WORDS`` rows
    of two numbers regardless of the member count; more members only increase the false positive rate.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    word_index = shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.withColumn(
        flag_column, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")
