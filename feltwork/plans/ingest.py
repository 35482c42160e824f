"""Ingest a directory of hand histories into the action log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feltwork.errors import RejectedRecordError
from feltwork.operators.action_log import sourced_log
from feltwork.operators.hands import (
    parse_and_validate_hands,
    filter_accepted,
    filter_rejected,
)
from feltwork.operators.manifest import compare_files, reconcile_manifest
from feltwork.sources.catalog import ACTION_LOG, LOG_MANIFEST, REJECTED_HANDS, TableSpec
from feltwork.sources.folders import fetch_log_pieces, list_log_files, read_log_pieces
from feltwork.sources.scratch import materialize, scratch_scope
from feltwork.sources.tables import new_label

INGESTED_FILES = TableSpec("ingested_files", LOG_MANIFEST.schema)


def validate_hands(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected hands in ``logs``, materialized so that the input is read and parsed once."""
    hands = materialize(parse_and_validate_hands(logs).drop("n_lines"))
    return filter_accepted(hands), filter_rejected(hands)


def _ingest(
    logs: DataFrame, table_dir: str, strict: bool, label: str | None
) -> DataFrame:
    spark = logs.sparkSession
    accepted, rejected = validate_hands(logs)
    quarantine = REJECTED_HANDS.at(spark, table_dir).replace(rejected, label)
    if strict and (
        hand := quarantine.read().select("path", "hand_no", "reason").first()
    ):
        raise RejectedRecordError(
            f"hand {hand.hand_no} of {hand.path}: {hand.reason}; see {quarantine.path}"
        )
    return ACTION_LOG.at(spark, table_dir).replace(sourced_log(accepted), label).read()


def ingest_hand_logs(
    spark: SparkSession, log_dir: str, table_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``action_log`` with the rows parsed from every file in ``log_dir``, and return it.

    Hands with a malformed header are written to ``rejected_hands``. If ``strict``, any rejected hand fails the job
    before the stored log is modified.
    """
    with scratch_scope(spark):
        return _ingest(read_log_pieces(spark, log_dir), table_dir, strict, None)


def refresh_history(
    spark: SparkSession, log_dir: str, table_dir: str, strict: bool = False
) -> bool:
    """Rebuild ``action_log`` if it is missing or any file was added, removed or changed. Return whether it was rebuilt.

    The file listing is written to ``ingested_files`` last and with the same label as the log, so a run interrupted
    between the two writes can be detected.
    """
    log_table = ACTION_LOG.at(spark, table_dir)
    manifest = INGESTED_FILES.at(spark, table_dir)
    with scratch_scope(spark):
        listing = list_log_files(spark, log_dir)
        last_run_completed = (
            log_table.exists() and log_table.labels()[:1] == manifest.labels()
        )
        if (
            last_run_completed
            and compare_files(listing, manifest.read())
            .filter(col("status") != "unchanged")
            .isEmpty()
        ):
            return False
        label = new_label()
        _ingest(fetch_log_pieces(listing, log_dir), table_dir, strict, label)
        manifest.replace(listing, label)
    return True


def update_manifest(spark: SparkSession, log_dir: str, table_dir: str) -> DataFrame:
    """Overwrite ``log_manifest`` with the files in ``log_dir`` and return each path's status against the old manifest."""
    manifest = LOG_MANIFEST.at(spark, table_dir)
    file_statuses = reconcile_manifest(
        list_log_files(spark, log_dir), manifest.read_or_empty()
    )
    manifest.replace(file_statuses.filter(col("status") != "removed"))
    return file_statuses
