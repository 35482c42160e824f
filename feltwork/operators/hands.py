"""Split log files into hands and parse their headers. Parsing uses no window functions, so it supports streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    posexplode,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from feltwork.functions import log_format
from feltwork.functions.text import (
    regexp_extract_or_null,
    strip,
    normalize_line_endings,
)
from feltwork.operators.ranking import first_per_key

_REJECTION_REASONS = {
    "hand_id": "no_hand_id",
    "stakes_sb": "no_stakes",
    "date_time": "no_time",
    "table_name": "no_table",
    "button_seat": "no_button",
}


def split_hand_texts(text: Column | str) -> Column:
    """Split log text into an array of stripped, non-empty hand texts with normalized line endings."""
    hand_texts = transform(
        split(normalize_line_endings(text), log_format.HAND_SEPARATOR), strip
    )
    return F.filter(hand_texts, lambda hand_text: hand_text != "")


def complete_hands_prefix(text: Column | str) -> Column:
    """Return the log text up to and including the last hand separator. Later appends cannot change these hands."""
    return regexp_extract(text, f"(?s)^.*{log_format.RAW_HAND_SEPARATOR}", 0)


def split_hands(logs: DataFrame) -> DataFrame:
    """Explode each file's ``text`` into one row per hand with ``hand_no``, ``hand_text`` and ``n_lines``.

    Hands are numbered from 0, or from ``first_hand_no`` when files are read in chunks.
    """
    hands = logs.select(
        "*", posexplode(split_hand_texts("text")).alias("hand_no", "hand_text")
    )
    if "first_hand_no" in logs.columns:
        hands = hands.withColumn("hand_no", col("first_hand_no") + col("hand_no"))
    return hands.drop("text", "first_hand_no").withColumn(
        "n_lines", size(split("hand_text", "\n"))
    )


def parse_header(hands: DataFrame) -> DataFrame:
    """Add the six header fields as raw strings, and an ``error`` column identifying the first missing field."""
    lines = split(substring_index("hand_text", "\n", log_format.HEADER_LINES), "\n")
    first_line = get(lines, 0)
    second_line = get(lines, 1)
    header = struct(
        regexp_extract_or_null(first_line, log_format.HAND_ID).alias("hand_id"),
        regexp_extract_or_null(first_line, log_format.STAKES, 1).alias("stakes_sb"),
        regexp_extract_or_null(first_line, log_format.STAKES, 2).alias("stakes_bb"),
        regexp_extract_or_null(first_line, log_format.DATE_TIME).alias("date_time"),
        regexp_extract_or_null(second_line, log_format.TABLE_NAME).alias("table_name"),
        regexp_extract_or_null(second_line, log_format.BUTTON_SEAT).alias(
            "button_seat"
        ),
    )
    error = coalesce(
        *(
            when(col(name).isNull(), reason)
            for name, reason in _REJECTION_REASONS.items()
        )
    )
    # The generator stops predicate pushdown from duplicating the regexes into downstream filters.
    return hands.select("*", inline(array(header))).withColumn("error", error)


def parse_and_validate_hands(logs: DataFrame) -> DataFrame:
    """Return every hand in ``logs`` with its header fields and validation ``error``."""
    return parse_header(split_hands(logs))


def filter_accepted(validated_hands: DataFrame) -> DataFrame:
    """Return the hands that passed header validation."""
    return validated_hands.filter(col("error").isNull()).drop("error")


def filter_rejected(validated_hands: DataFrame) -> DataFrame:
    """Return the path, hand number, reason and text of each rejected hand, rebalanced to avoid small partitions."""
    rejected = validated_hands.filter(col("error").isNotNull())
    return rejected.select(
        "path", "hand_no", col("error").alias("reason"), "hand_text"
    ).hint("rebalance")


def parse_accepted_hands(logs: DataFrame) -> DataFrame:
    """Parse ``logs`` and return the hands that have a complete header, with their header fields."""
    return filter_accepted(parse_and_validate_hands(logs))


def deduplicate_hands(
    hands: DataFrame, id_columns: Sequence[str] = ("hand_id",)
) -> DataFrame:
    """Deduplicate accepted hands on ``id_columns``, keeping the first by path and hand number."""
    return first_per_key(hands, id_columns, ["path", "hand_no"])


def duplicate_hands(hands: DataFrame) -> DataFrame:
    """Return one row per duplicated hand id with its copy, file and version counts and its earliest file.

    Texts are compared by digest to avoid shuffling them.
    """
    counts = hands.groupBy("hand_id").agg(
        count("*").alias("n_copies"),
        count_distinct("path").alias("n_files"),
        count_distinct(sha2("hand_text", 256)).alias("n_versions"),
        F.min(struct("modified", "path"))["path"].alias("first_path"),
    )
    return counts.filter(col("n_copies") > 1)
