"""Queries over the raw hand histories in ``hand_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators import (
    accounting,
    action_log,
    equity,
    hands,
    lines,
    manifest,
    replay,
)
from feltwork.sources.catalog import HAND_LOGS, LOG_MANIFEST


def _load_accepted_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    return hands.parse_accepted_hands(HAND_LOGS.read(spark, data_dir))


def split_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log file into one row per hand, including invalid hands."""
    return hands.split_hands(HAND_LOGS.read(spark, data_dir)).drop("modified")


def parse_hand_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hand's header fields, with a rejection reason for invalid hands."""
    return hands.parse_header(split_hands(spark, data_dir)).drop("hand_text", "n_lines")


def duplicate_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hands that were exported more than once."""
    return hands.duplicate_hands(_load_accepted_hands(spark, data_dir))


def classify_hand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line of each accepted hand with its stage and line type."""
    return lines.classify_lines(
        lines.explode_staged_lines(_load_accepted_hands(spark, data_dir))
    )


def parse_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each player's seat and starting stack from the accepted hands."""
    return lines.parse_roster(
        lines.explode_lines(_load_accepted_hands(spark, data_dir))
    )


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action with its amount and source line."""
    return lines.parse_actions(
        lines.explode_staged_lines(_load_accepted_hands(spark, data_dir))
    )


def parse_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all pot payouts, including those omitted from the action log."""
    return lines.parse_collections(
        lines.explode_staged_lines(_load_accepted_hands(spark, data_dir))
    )


def build_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action log from all files without writing it."""
    return action_log.build_action_log(HAND_LOGS.read(spark, data_dir))


def reconcile_pots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hand's payouts against its summary section."""
    return accounting.reconcile_pots(
        lines.explode_staged_lines(_load_accepted_hands(spark, data_dir))
    )


def audit_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hand's largest amount and whether an overflow excludes the hand from net results or replay."""
    return accounting.audit_amounts(_load_accepted_hands(spark, data_dir))


def true_net_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's actual net profit."""
    return accounting.true_net_results(_load_accepted_hands(spark, data_dir))


def replay_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the pot, stack, amount to call and cards immediately before each decision."""
    return replay.replay_decisions(_load_accepted_hands(spark, data_dir))


def showdown_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shown hand's equity on every street."""
    return equity.showdown_equity(_load_accepted_hands(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files not yet recorded in the saved manifest."""
    listing = manifest.describe_files(HAND_LOGS.read(spark, data_dir))
    return manifest.find_new_files(listing, LOG_MANIFEST.read(spark, data_dir))
