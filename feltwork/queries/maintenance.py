"""Queries that audit, compact and update the action log. Queries that modify it operate on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators import action_log, quality
from feltwork.plans import deliveries, file_changes, profiles
from feltwork.sources.catalog import ACTION_LOG, HAND_LOGS, LOG_UPDATES
from feltwork.sources.scratch import new_temp_path


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    work_dir = new_temp_path(spark, "log")
    ACTION_LOG.at(spark, work_dir).replace(ACTION_LOG.read(spark, data_dir))
    return work_dir


def union_action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored action log with the rows parsed from ``hand_logs``, without writing anything."""
    parsed_actions = action_log.build_action_log(HAND_LOGS.read(spark, data_dir))
    return action_log.union_action_logs(
        spark, ACTION_LOG.read(spark, data_dir), parsed_actions
    )


def append_action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rows parsed from ``hand_logs`` to the action log and return the updated log."""
    return deliveries.append_hand_logs(
        HAND_LOGS.read(spark, data_dir), _create_working_copy(spark, data_dir), "logs"
    ).read()


def merge_new_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hands in ``hand_logs`` into the action log by hand ID and return the updated log."""
    return deliveries.merge_new_hands(
        HAND_LOGS.read(spark, data_dir), _create_working_copy(spark, data_dir), "logs"
    ).read()


def update_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``hand_logs`` into the stored per-stage profile and return it with each row's change type."""
    return deliveries.update_by_stage(
        HAND_LOGS.read(spark, data_dir), _create_working_copy(spark, data_dir), "logs"
    )


def export_plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``hand_logs``, build both profiles, export all three tables as plain Parquet and describe their columns."""
    work_dir = _create_working_copy(spark, data_dir)
    deliveries.merge_new_hands(HAND_LOGS.read(spark, data_dir), work_dir, "logs")
    return profiles.export_plain_tables(
        spark, work_dir, new_temp_path(spark, "export"), rebuild_profiles=True
    )


def upsert_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action log from ``hand_logs`` with lineage columns, apply ``log_updates`` and return the result."""
    work_dir = new_temp_path(spark, "log")
    file_changes.store_sourced_log(HAND_LOGS.read(spark, data_dir), work_dir)
    return file_changes.upsert_changed_files(
        LOG_UPDATES.read(spark, data_dir), work_dir
    )


def compact_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the action log, write it partitioned by day, and return daily statistics."""
    return profiles.compact_action_log(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "log")
    )


def audit_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hands with data quality issues that would distort player statistics."""
    return quality.audit_action_log(ACTION_LOG.read(spark, data_dir))
