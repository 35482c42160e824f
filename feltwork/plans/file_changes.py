"""Maintain an action log that tracks each row's source file, so file updates and deletes apply without a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feltwork.operators.action_log import sourced_log
from feltwork.operators.manifest import (
    compare_files,
    describe_files,
    last_updates,
    filter_newer_updates,
)
from feltwork.plans.ingest import validate_hands
from feltwork.schemas import LONG, STRING, TIMESTAMP, build_schema
from feltwork.sources.catalog import (
    LOG_MANIFEST,
    REJECTED_HANDS,
    SOURCED_LOG,
    TableSpec,
)
from feltwork.sources.folders import fetch_log_pieces, list_log_files
from feltwork.sources.scratch import materialize, scratch_scope
from feltwork.sources.tables import empty_table

SOURCED_MANIFEST = TableSpec("sourced_manifest", LOG_MANIFEST.schema, key=("path",))
APPLIED_UPDATES = TableSpec(
    "applied_updates",
    build_schema(path=STRING, modified=TIMESTAMP, update_id=LONG),
    key=("path",),
)


def store_sourced_log(logs: DataFrame, table_dir: str) -> None:
    """Rebuild ``sourced_log`` from scratch from the ``(path, modified, text)`` files."""
    spark = logs.sparkSession
    applied_updates = APPLIED_UPDATES.at(spark, table_dir)
    if applied_updates.exists():
        applied_updates.replace(empty_table(spark, applied_updates.schema))
    with scratch_scope(spark):
        accepted, rejected = validate_hands(logs)
        REJECTED_HANDS.at(spark, table_dir).replace(rejected)
        SOURCED_LOG.at(spark, table_dir).replace(sourced_log(accepted))
    SOURCED_MANIFEST.at(spark, table_dir).replace(describe_files(logs))


def _replace_files(
    changed_files: DataFrame, logs: DataFrame, listing: DataFrame, table_dir: str
) -> None:
    """Replace the stored rows for ``changed_files`` with those from ``logs``, writing ``listing`` to the manifest last."""
    spark = changed_files.sparkSession
    accepted, rejected = validate_hands(logs)
    REJECTED_HANDS.at(spark, table_dir).upsert(rejected, cleared=changed_files)
    SOURCED_LOG.at(spark, table_dir).upsert(
        sourced_log(accepted), cleared=changed_files
    )
    SOURCED_MANIFEST.at(spark, table_dir).upsert(listing, cleared=changed_files)


def upsert_changed_files(updates: DataFrame, table_dir: str) -> DataFrame:
    """Apply each path's latest update to ``sourced_log`` and return the log. A null ``text`` deletes the file's rows.

    Updates no newer than the last one applied are ignored, so duplicate and out-of-order deliveries are safe.
    """
    spark = updates.sparkSession
    applied_updates = APPLIED_UPDATES.at(spark, table_dir)
    with scratch_scope(spark):
        pending_updates = materialize(
            filter_newer_updates(last_updates(updates), applied_updates.read_or_empty())
        )
        if not pending_updates.isEmpty():
            logs = pending_updates.filter(col("text").isNotNull()).drop("update_id")
            _replace_files(pending_updates, logs, describe_files(logs), table_dir)
            applied_updates.upsert(pending_updates)
    return SOURCED_LOG.at(spark, table_dir).read_or_empty()


def sync_log_folder(spark: SparkSession, log_dir: str, table_dir: str) -> DataFrame:
    """Sync ``sourced_log`` with ``log_dir``, reading only new or changed files, and return the log."""
    manifest = SOURCED_MANIFEST.at(spark, table_dir)
    with scratch_scope(spark):
        file_statuses = compare_files(
            list_log_files(spark, log_dir), manifest.read_or_empty()
        )
        changed_files = materialize(file_statuses.filter(col("status") != "unchanged"))
        if not changed_files.isEmpty():
            files_to_read = changed_files.filter(col("status") != "removed")
            _replace_files(
                changed_files,
                fetch_log_pieces(files_to_read, log_dir),
                files_to_read,
                table_dir,
            )
    return SOURCED_LOG.at(spark, table_dir).read_or_empty()
