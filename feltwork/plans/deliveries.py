"""Incremental ingestion of log file deliveries, with cost proportional to the delivery rather than the full history.

A delivery is a named batch of ``(path, modified, text)`` rows. Ingestion is idempotent: a delivery whose name is
already recorded in the action log is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators.action_log import keep_most_complete_copies, sourced_log
from feltwork.operators.increments import by_stage_changes, compare_by_stage
from feltwork.operators.profiles import by_stage
from feltwork.operators.sizing import small_partitions
from feltwork.plans.ingest import validate_hands
from feltwork.plans.profiles import get_source_log_version, make_profile_label
from feltwork.sources.catalog import ACTION_LOG, BY_STAGE, REJECTED_HANDS
from feltwork.sources.scratch import scratch_scope
from feltwork.sources.tables import Table


def _ingest_batch(
    logs: DataFrame,
    table_dir: str,
    delivery: str,
    write: Callable[[Table, DataFrame], object],
) -> Table:
    spark = logs.sparkSession
    log_table = ACTION_LOG.at(spark, table_dir)
    log_table.check()
    if not log_table.holds(delivery):
        with scratch_scope(spark):
            accepted, rejected = validate_hands(logs)
            REJECTED_HANDS.at(spark, table_dir).append(rejected, delivery)
            write(log_table, accepted)
    return log_table


def append_hand_logs(logs: DataFrame, table_dir: str, delivery: str) -> Table:
    """Append every parsed row to ``action_log`` without deduplicating against stored hands."""
    return _ingest_batch(
        logs,
        table_dir,
        delivery,
        lambda log_table, hands: log_table.append(sourced_log(hands), delivery),
    )


def merge_new_hands(logs: DataFrame, table_dir: str, delivery: str) -> Table:
    """Upsert the most complete copy of each hand into ``action_log``, replacing all stored rows with its id."""

    def upsert_hands(log_table: Table, hands: DataFrame) -> None:
        with small_partitions(hands):
            log_table.upsert(sourced_log(keep_most_complete_copies(hands)), delivery)

    return _ingest_batch(logs, table_dir, delivery, upsert_hands)


def sync_by_stage_profile(spark: SparkSession, table_dir: str) -> Table:
    """Update ``by_stage`` to match a full rebuild from ``action_log``, regardless of either table's prior state.

    Each profile write records the log version it was built from. If the log has only had appends since that version,
    only the affected rows are upserted; otherwise the profile is rebuilt.
    """
    log_table = ACTION_LOG.at(spark, table_dir)
    profile = BY_STAGE.at(spark, table_dir)
    synced_version = get_source_log_version(profile)
    current_version = log_table.version()
    if synced_version == current_version:
        return profile
    actions = log_table.read_or_empty()
    with small_partitions(actions):
        if not (log_splits := log_table.split_at(synced_version)):
            return profile.replace(
                by_stage(actions), make_profile_label(current_version)
            )
        with scratch_scope(spark):
            return profile.upsert(
                by_stage_changes(profile.read(), *log_splits),
                make_profile_label(current_version),
            )


def update_by_stage(logs: DataFrame, table_dir: str, delivery: str) -> DataFrame:
    """Append a delivery to ``action_log`` and bring ``by_stage`` up to date. A missing profile is built first.

    Returns the profile with each row's change ``status`` relative to the profile before the append.
    """
    spark = logs.sparkSession
    profile = BY_STAGE.at(spark, table_dir)
    previous_profile = (
        profile if profile.exists() else sync_by_stage_profile(spark, table_dir)
    ).read()
    append_hand_logs(logs, table_dir, delivery)
    return compare_by_stage(
        sync_by_stage_profile(spark, table_dir).read(), previous_profile
    )
