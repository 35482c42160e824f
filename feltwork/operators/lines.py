"""Split hands into lines, assign each line a stage, and parse seats, actions and winnings.

Each window covers one copy of one hand, which came from a single text value. Hands are partitioned by path and hand
number, not hand id, so neither large files nor heavily duplicated hands cause skew, and all windows share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    char_length,
    coalesce,
    col,
    count_if,
    last,
    lit,
    posexplode,
    split,
    substr,
    when,
    xxhash64,
)

from feltwork.functions import log_format
from feltwork.functions.poker import position
from feltwork.functions.text import regexp_extract_or_null
from feltwork.operators.sizing import repartition_by_size

# Identifies one copy of a hand by two independent 64-bit hashes of its path and hand number.
HAND_KEY = ("hand_hash", "hand_check")
LINE_ID = ("path", "hand_no", "line_no", "hand_id")
# Stored log bytes parsed per task. As Parquet this is about 200,000 lines, and each sort buffers a copy of them.
TARGET_PARTITION_BYTES = 1 << 20


def running_hand_window(
    *partition_columns: str, order: tuple[str, ...] = ("line_no",)
) -> WindowSpec:
    """Return a cumulative window, including the current row, partitioned by hand and any ``partition_columns``."""
    window = Window.partitionBy(*HAND_KEY, *partition_columns).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_hand_key(hands: DataFrame) -> DataFrame:
    """Add a ``HAND_KEY`` derived from the hand id. Use only when a single copy of each hand will be split into lines."""
    return hands.withColumns(
        {name: xxhash64(lit(name), "hand_id") for name in HAND_KEY}
    )


def repartition_hands(hands: DataFrame) -> DataFrame:
    """Repartition hands to a target partition size by ``HAND_KEY``, which sorts much faster than a file path.

    If the key columns are missing, they are derived from the path and hand number.
    """
    hashes = xxhash64("path", "hand_no"), xxhash64("hand_no", "path")
    keyed = (
        hands
        if set(HAND_KEY) <= set(hands.columns)
        else hands.withColumns(dict(zip(HAND_KEY, hashes)))
    )
    return repartition_by_size(keyed, HAND_KEY, TARGET_PARTITION_BYTES)


def explode_lines(hands: DataFrame) -> DataFrame:
    """Explode each hand's text into one row per untrimmed ``line``, with a zero-based ``line_no``."""
    return hands.select(
        "*", posexplode(split("hand_text", "\n")).alias("line_no", "line")
    ).drop("hand_text")


def _is_body_line() -> Column:
    return col("line_no") >= log_format.HEADER_LINES


def assign_stage(lines: DataFrame) -> DataFrame:
    """Add ``marker``, the stage that a line starts if any, and ``stage``, its forward fill defaulting to preflop.

    ``n_flops`` is the running count of flop markers, and ``n_stages`` of all markers except the hole cards marker.
    """
    line = col("line")
    marker = col("marker")
    window = running_hand_window()
    marker_stage = coalesce(
        *(
            when(line.startswith(prefix), stage)
            for prefix, stage in log_format.STAGE_MARKERS.items()
        )
    )
    return lines.withColumn("marker", when(_is_body_line(), marker_stage)).withColumns(
        {
            "stage": coalesce(
                last(marker, ignorenulls=True).over(window), lit("preflop")
            ),
            "n_flops": count_if(marker == "flop").over(window),
            "n_stages": count_if(marker != "preflop").over(window),
        }
    )


def explode_staged_lines(hands: DataFrame) -> DataFrame:
    """Repartition accepted hands, explode them into lines and assign each line its stage."""
    return assign_stage(explode_lines(repartition_hands(hands)))


def is_candidate_line(line: Column | None = None) -> Column:
    """Return a cheap prefilter that keeps all marker, roster, action and collection lines and drops most others."""
    line = col("line") if line is None else line
    is_play_candidate = (
        line.contains(": ") | line.startswith("*") | line.contains(" collected $")
    )
    return when(
        line.startswith(log_format.ROSTER_PREFIX), line.contains(" in chips)")
    ).otherwise(is_play_candidate)


def extract_roster_fields(lines: DataFrame) -> DataFrame:
    """Extract ``seat_number``, ``occupant`` and ``stack`` from roster lines as raw strings."""
    line = col("line")
    candidate = when(
        _is_body_line()
        & line.startswith(log_format.ROSTER_PREFIX)
        & line.contains(" in chips)"),
        line,
    )
    fields = enumerate(("seat_number", "occupant", "stack"), start=1)
    return lines.withColumns(
        {
            name: regexp_extract_or_null(candidate, log_format.ROSTER, group)
            for group, name in fields
        }
    )


def extract_play_fields(lines: DataFrame) -> DataFrame:
    """Extract ``actor`` and ``action`` from ``name: text`` lines, and ``collector`` and ``figure`` from collections."""
    line = col("line")
    is_play = (
        _is_body_line()
        & col("marker").isNull()
        & ~line.startswith(log_format.ROSTER_PREFIX)
    )
    collection_line = when(is_play & line.contains(" collected $"), line)
    parsed = lines.withColumns(
        {
            "actor": regexp_extract_or_null(when(is_play, line), log_format.ACTION),
            "collector": regexp_extract_or_null(collection_line, log_format.COLLECTION),
            "figure": regexp_extract_or_null(collection_line, log_format.COLLECTION, 2),
        }
    )
    return parsed.withColumn(
        "action", substr(line, char_length("actor") + len(": ") + 1)
    )


def in_showdown() -> Column:
    """Check whether a line is in the showdown, the only stage whose collections are included in the action log."""
    return col("stage") == "showdown"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each staged line as header, roster, marker, action, collection, both (action and collection) or other."""
    is_collection = in_showdown() & col("collector").isNotNull()
    kind = (
        when(~_is_body_line(), "header")
        .when(col("marker").isNotNull(), "marker")
        .when(col("occupant").isNotNull(), "roster")
        .when(col("actor").isNotNull(), when(is_collection, "both").otherwise("action"))
        .when(is_collection, "collection")
        .otherwise("other")
    )
    return extract_play_fields(extract_roster_fields(lines)).select(
        *LINE_ID, "line", "stage", kind.alias("kind")
    )


def with_seat_position(roster: DataFrame) -> DataFrame:
    """Add ``seat``, the table position of ``seat_number`` relative to ``button_seat``."""
    return roster.withColumn("seat", position(col("seat_number"), col("button_seat")))


def parse_roster(lines: DataFrame) -> DataFrame:
    """Return the player, seat and starting stack for each roster line, including players who never act."""
    return with_seat_position(
        extract_roster_fields(lines).filter(col("occupant").isNotNull())
    ).select(
        *LINE_ID,
        col("occupant").alias("player"),
        col("seat_number").try_cast("int").alias("seat_number"),
        "seat",
        col("stack").cast("double").alias("chips_inicial"),
    )


def extract_amount_text(action: Column) -> Column:
    """Extract the first dollar amount with decimals from ``action`` as a raw string. ``calls $1`` yields null."""
    return regexp_extract_or_null(when(action.contains("$"), action), log_format.AMOUNT)


def with_action_amount(actions: DataFrame) -> DataFrame:
    """Add ``amount``, the result of ``extract_amount_text`` on ``action`` cast to double."""
    return actions.withColumn(
        "amount", extract_amount_text(col("action")).cast("double")
    )


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse staged lines into one row per action, including chat, with the player and the amount on that line."""
    actions = extract_play_fields(lines).filter(col("actor").isNotNull())
    return with_action_amount(
        actions.select(*LINE_ID, "stage", col("actor").alias("player"), "action")
    )


def parse_collections(lines: DataFrame) -> DataFrame:
    """Parse staged lines into one row per pot collection, in any stage.

    ``counted`` marks lines included in the action log, and ``seated`` marks winners listed on an earlier roster line.
    """
    parsed = extract_play_fields(extract_roster_fields(lines)).withColumn(
        "winner", coalesce("occupant", "collector")
    )
    is_roster = col("figure").isNull()
    seated = bool_or(is_roster).over(running_hand_window("winner"))
    collections = (
        parsed.filter(col("winner").isNotNull())
        .withColumn("seated", seated)
        .filter(~is_roster)
    )
    chips_won = col("figure").cast("double").alias("chips_won")
    return collections.select(
        *LINE_ID, "stage", "winner", chips_won, in_showdown().alias("counted"), "seated"
    )
