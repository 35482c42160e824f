"""Parse a model's description of a poker table into player rows.

A reply consists of free text (the situation) followed by ``player_info = {...}`` (the payload). The payload lists
players either by column, as three parallel lists, or by name, as one object per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from feltwork.functions import payloads
from feltwork.functions.poker import POSITIONS, STREETS
from feltwork.functions.text import regexp_extract_or_null
from feltwork.functions.times import seconds_between, utc_day
from feltwork.operators.joins import skew_join
from feltwork.operators.ordered import exact_median
from feltwork.operators.ranking import first_per_key
from feltwork.sources.scratch import materialize

# Patterns for the two parts of a reply, and the player field names used in by-name payloads.
SITUATION_PATTERN = r"^(.+)player_info = "
PAYLOAD_PATTERN = r"player_info = (\{.+\})"
STAGE_FIELD = "game_phase"
SEAT_FIELD = "table_position"

ENTRY_FIELDS = ("player", "stage", "seat")


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline their expressions into downstream filters."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each snapshot by ``received_at``, breaking ties by ``reply_id``."""
    return first_per_key(
        replies, ["snapshot_id"], [desc("received_at"), desc("reply_id")]
    )


def split_reply(replies: DataFrame) -> DataFrame:
    """Add ``situation`` (text before the last marker) and ``payload`` (the object after a marker, without newlines)."""
    payload = replace(
        regexp_extract_or_null("reply", PAYLOAD_PATTERN), lit("\n"), lit("")
    )
    return _with_columns_evaluated_once(
        replies,
        situation=regexp_extract_or_null("reply", SITUATION_PATTERN),
        payload=payload,
    )


def _entry_struct(player: Column, stage: Column, seat: Column) -> Column:
    return struct(player.alias("player"), stage.alias("stage"), seat.alias("seat"))


def _entries_by_name(pairs: Column) -> Column:
    """Build one entry per key, keeping a duplicate's first position and last value. Non-objects yield null entries."""
    names = array_distinct(pairs["key"])
    last_values = transform(names, lambda name: payloads.get_entry_value(pairs, name))
    values = when(size(names) == size(pairs), pairs["value"]).otherwise(last_values)
    fields = transform(values, payloads.members)

    def build_entry(name: Column, player_fields: Column) -> Column:
        stage = payloads.get_entry_value(player_fields, STAGE_FIELD)
        seat = payloads.get_entry_value(player_fields, SEAT_FIELD)
        return when(player_fields.isNotNull(), _entry_struct(name, stage, seat))

    return zip_with(names, fields, build_entry)


def _is_valid_entry(entry: Column) -> Column:
    return least(
        entry.isNotNull(),
        *(payloads.is_string_or_null(entry[name]) for name in ENTRY_FIELDS),
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse replies, adding ``situation``, ``payload``, ``fault`` and, for valid replies, ``shape`` and ``entries``.

    ``fault`` is the first error that applies: no_reply, no_payload, no_situation, bad_payload or unequal_lists.
    """
    pairs = col("_pairs")
    field_arrays = [col(f"_{name}s") for name in ENTRY_FIELDS]
    raw_entries = col("_found")
    parsed = _with_columns_evaluated_once(
        split_reply(replies), _parsed=payloads.parse_payload(col("payload"))
    )
    with_arrays = _with_columns_evaluated_once(
        parsed.withColumn("_pairs", payloads.get_payload_entries(col("_parsed"))),
        **{
            f"_{name}s": payloads.get_array_elements(
                payloads.get_entry_value(pairs, name)
            )
            for name in ENTRY_FIELDS
        },
    )
    is_by_column = least(*(values.isNotNull() for values in field_arrays))
    zipped_entries = arrays_zip(
        *(values.alias(name) for values, name in zip(field_arrays, ENTRY_FIELDS))
    )
    with_entries = _with_columns_evaluated_once(
        with_arrays,
        _found=when(is_by_column, zipped_entries).otherwise(_entries_by_name(pairs)),
    )
    sizes = [size(values) for values in field_arrays]
    fault = (
        when(col("reply").isNull(), "no_reply")
        .when(col("payload").isNull(), "no_payload")
        .when(col("situation").isNull(), "no_situation")
        .when(
            raw_entries.isNull() | ~forall(raw_entries, _is_valid_entry), "bad_payload"
        )
        .when(is_by_column & (least(*sizes) != greatest(*sizes)), "unequal_lists")
    )
    is_valid = col("fault").isNull()
    entries = transform(
        raw_entries,
        lambda entry: _entry_struct(
            *(payloads.text(entry[name]) for name in ENTRY_FIELDS)
        ),
    )
    return _with_columns_evaluated_once(with_entries, fault=fault).select(
        *replies.columns,
        "situation",
        "payload",
        "fault",
        when(is_valid, when(is_by_column, "by_column").otherwise("by_name")).alias(
            "shape"
        ),
        when(is_valid, entries).alias("entries"),
    )


def explode_reply_players(decoded: DataFrame) -> DataFrame:
    """Explode valid replies into one row per entry. Nulls, the hero and invalid seats are not filtered out."""
    entries = decoded.select(
        "reply_id",
        "snapshot_id",
        "shape",
        posexplode("entries").alias("entry_no", "entry"),
    )
    return entries.select("reply_id", "entry_no", "snapshot_id", "shape", "entry.*")


def players_from_map(decoded: DataFrame) -> DataFrame:
    """Return the entries of replies that list players by name."""
    return explode_reply_players(decoded.filter(col("shape") == "by_name")).drop(
        "shape"
    )


def players_from_columns(decoded: DataFrame) -> DataFrame:
    """Return the entries of replies that list players by column."""
    return explode_reply_players(decoded.filter(col("shape") == "by_column")).drop(
        "shape"
    )


def verdict(player: Column, stage: Column, seat: Column, hero: Column) -> Column:
    """Classify an entry as ``opponent`` or by its rejection reason: no_name, hero, bad_stage or bad_seat."""
    seat_verdict = when(seat.isin(*POSITIONS), "opponent").otherwise("bad_seat")
    return (
        when(player.isNull(), "no_name")
        .when(player == hero, "hero")
        .when(stage.isin(*STREETS), seat_verdict)
        .otherwise("bad_stage")
    )


def usable_opponents(entries: Column, hero: Column) -> Column:
    """Return the distinct ``entries`` that are valid opponents of ``hero``."""
    valid_entries = F.filter(
        entries,
        lambda entry: verdict(*(entry[name] for name in ENTRY_FIELDS), hero)
        == "opponent",
    )
    return array_distinct(valid_entries)


def _latest_reply_entries(replies: DataFrame, screenshots: DataFrame) -> DataFrame:
    decoded = decode_replies(latest_replies(replies)).select("snapshot_id", "entries")
    return decoded.join(
        screenshots.select("snapshot_id", "hero"), "snapshot_id", "left"
    )


def select_opponents(replies: DataFrame, screenshots: DataFrame) -> DataFrame:
    """Return the distinct entries in each snapshot's latest reply, with their occurrence count and ``verdict``."""
    entries = _latest_reply_entries(replies, screenshots).select(
        "snapshot_id", "hero", inline("entries")
    )
    entry_counts = entries.groupBy("snapshot_id", "hero", *ENTRY_FIELDS).agg(
        count("*").alias("n_entries")
    )
    return entry_counts.withColumn(
        "verdict", verdict(*map(col, (*ENTRY_FIELDS, "hero")))
    ).drop("hero")


def snapshot_opponents(replies: DataFrame, screenshots: DataFrame) -> DataFrame:
    """Return ``(snapshot_id, player, stage, seat)`` for the valid opponents in each snapshot's latest reply."""
    opponents = usable_opponents(col("entries"), col("hero"))
    return _latest_reply_entries(replies, screenshots).select(
        "snapshot_id", inline(opponents)
    )


def reply_quality_by_day(replies: DataFrame, screenshots: DataFrame) -> DataFrame:
    """Compute the reply count, share of the daily total, superseded count and median latency per day and outcome."""
    group_cols = ["day", "outcome"]
    outcomes = decode_replies(replies.distinct()).select(
        "reply_id",
        "snapshot_id",
        "received_at",
        coalesce("fault", lit("readable")).alias("outcome"),
    )
    latest_ids = latest_replies(replies).select(
        "snapshot_id", col("reply_id").alias("current_id")
    )
    capture_times = screenshots.select("snapshot_id", "taken_at")
    joined = skew_join(
        outcomes, latest_ids.join(capture_times, "snapshot_id", "left"), ["snapshot_id"]
    )
    counts = materialize(
        joined.withColumns(
            {
                "day": utc_day("received_at"),
                "seconds": seconds_between("taken_at", "received_at"),
            }
        )
        .groupBy(*group_cols, "seconds")
        .agg(
            count("*").alias("n"),
            count_if(col("reply_id") != col("current_id")).alias("n_superseded"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_replies"), F.sum("n_superseded").alias("n_superseded")
    )
    share = col("n_replies") / F.sum("n_replies").over(Window.partitionBy("day"))
    medians = exact_median(counts, group_cols, "seconds", "n", "median_seconds")
    return totals.join(medians, group_cols, "left").select(
        *group_cols, "n_replies", share.alias("share"), "n_superseded", "median_seconds"
    )
