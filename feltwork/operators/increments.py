"""Incrementally update aggregates from a new batch, reprocessing only the affected history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from feltwork import schemas
from feltwork.functions.poker import is_seated
from feltwork.functions.times import add_seconds, parse_header_time, utc_hour
from feltwork.operators.joins import skew_join
from feltwork.operators.profiles import SPOT_KEY, by_stage, with_raise_ratios
from feltwork.operators.sessions import sessionize_presences
from feltwork.sources.scratch import materialize

TABLE_HOUR_KEY = ["table_name", "hour_start"]

_COUNT_COLUMNS = [name for name in schemas.BY_STAGE.names if name.startswith("n_")]


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to the batch's min/max range of ``column``. Literal bounds enable Parquet data skipping."""
    data_type = batch.schema[column].dataType
    is_timestamp = data_type == schemas.TIMESTAMP
    value = unix_micros(column) if is_timestamp else col(column)
    bounds = [lit(bound) for bound in batch.agg(F.min(value), F.max(value)).first()]
    return history.filter(
        col(column).between(
            *(timestamp_micros(bound) if is_timestamp else bound for bound in bounds)
        )
    )


def by_stage_changes(
    profile: DataFrame, history: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``profile``, built from ``history``, when the actions in ``batch`` are added.

    The profile is additive over hands. For each hand in the batch, the old contribution is retracted and the new one
    added, so a redelivered hand counts once and a late-arriving collection marks the earlier actions as winning.
    """
    hand_ids = batch.select("hand_id").distinct()
    existing_actions = materialize(
        skew_join(
            filter_to_batch_range(history, batch, "hand_id"),
            hand_ids,
            ["hand_id"],
            "left_semi",
        )
    )
    retractions = by_stage(existing_actions).select(
        *SPOT_KEY, *((-col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    contributions = (
        by_stage(existing_actions.unionByName(batch))
        .select(*SPOT_KEY, *_COUNT_COLUMNS)
        .unionByName(retractions)
    )
    deltas = contributions.groupBy(*SPOT_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    nonzero_deltas = deltas.filter(
        greatest(*(col(name) != 0 for name in _COUNT_COLUMNS))
    ).alias("gain")
    join_condition = [
        col(f"gain.{name}").eqNullSafe(col(f"old.{name}")) for name in SPOT_KEY
    ]
    totals = (
        (col(f"gain.{name}") + coalesce(f"old.{name}", lit(0))).alias(name)
        for name in _COUNT_COLUMNS
    )
    changed = nonzero_deltas.join(profile.alias("old"), join_condition, "left")
    return with_raise_ratios(
        changed.select(*(f"gain.{name}" for name in SPOT_KEY), *totals)
    )


def compare_by_stage(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the ``new`` profile with each row's ``status`` relative to ``old``: inserted, updated or unchanged."""
    join_condition = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in SPOT_KEY
    ]
    has_changed = greatest(
        *(col(f"new.{name}") != col(f"old.{name}") for name in _COUNT_COLUMNS)
    )
    status = (
        when(col("old.n_hands").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        new.alias("new")
        .join(old.alias("old"), join_condition, "left")
        .select("new.*", status.alias("status"))
    )


def table_visits(actions: DataFrame) -> DataFrame:
    """Aggregate timestamped actions by table, hour, hand and player. Unseated players are grouped under null."""
    player = when(is_seated(), col("player")).alias("player")
    visits = actions.groupBy("table_name", "date_time", "hand_id", player).agg(
        bool_or(col("stage") == "flop").alias("saw_flop"),
        F.max("chips_won").alias("largest_win"),
    )
    hourly = visits.withColumn(
        "hour_start", utc_hour(parse_header_time("date_time"))
    ).drop("date_time")
    return hourly.filter(col("hour_start").isNotNull())


def table_activity(visits: DataFrame) -> DataFrame:
    """Compute distinct hand, flop and player counts and the largest win per table and hour."""
    return visits.groupBy(*TABLE_HOUR_KEY).agg(
        count_distinct("hand_id").alias("n_hands"),
        count_distinct(when(col("saw_flop"), col("hand_id"))).alias("n_flops"),
        count_distinct("player").alias("n_players"),
        F.max("largest_win").alias("largest_win"),
    )


def table_activity_changes(visits: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute activity for the table-hour keys in ``batch``. ``visits`` must already include the batch."""
    affected_keys = batch.select(*TABLE_HOUR_KEY).distinct()
    return table_activity(
        skew_join(
            filter_to_batch_range(visits, batch, "hour_start"),
            affected_keys,
            TABLE_HOUR_KEY,
            "left_semi",
        )
    )


def find_affected_sessions(
    sessions: DataFrame, batch: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored sessions within ``gap_seconds`` of the time range of their player's presences in ``batch``."""
    time_ranges = batch.groupBy("player").agg(
        add_seconds(F.min("played_at"), -gap_seconds).alias("earliest"),
        add_seconds(F.max("played_at"), gap_seconds).alias("latest"),
    )
    overlaps = (col("ended_at") >= col("earliest")) & (
        col("started_at") <= col("latest")
    )
    return (
        skew_join(sessions, time_ranges, ["player"])
        .filter(overlaps)
        .select("player", "started_at", "ended_at")
    )


def session_changes(
    presences: DataFrame,
    batch: DataFrame,
    affected_sessions: DataFrame,
    gap_seconds: int,
) -> DataFrame:
    """Compute the sessions that replace ``affected_sessions``. ``presences`` must already include the batch."""
    session_bounds = affected_sessions.select(
        "player", explode(array("started_at", "ended_at")).alias("played_at")
    )
    timestamps = session_bounds.unionByName(batch.select("player", "played_at"))
    time_ranges = timestamps.groupBy("player").agg(
        F.min("played_at").alias("earliest"), F.max("played_at").alias("latest")
    )
    candidates = skew_join(
        filter_to_batch_range(presences, timestamps, "played_at"),
        time_ranges,
        ["player"],
    )
    in_range = candidates.filter(
        col("played_at").between(col("earliest"), col("latest"))
    )
    return sessionize_presences(in_range.select(*presences.columns), gap_seconds)
