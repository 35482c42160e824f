"""Deterministic, hash-based split into training and held-out data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, md5, substring


def is_held_out(key: str, held_out_buckets: int) -> Column:
    """Return whether ``key`` falls in the first ``held_out_buckets`` of 16 buckets, by its first MD5 hex digit."""
    return (
        conv(substring(md5(col(key).cast("string")), 1, 1), 16, 10).cast("int")
        < held_out_buckets
    )


def is_held_out_hand() -> Column:
    """Return whether a row belongs to the 3/16 of hands excluded from all training."""
    return is_held_out("hand_id", 3)


def is_held_out_stream() -> Column:
    """Return whether a row belongs to the 4/16 of streams excluded from all training."""
    return is_held_out("stream_id", 4)
