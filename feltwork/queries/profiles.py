"""Queries that build the player profiles and their intermediate results from ``action_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators import profiles
from feltwork.plans import profiles as jobs
from feltwork.sources.catalog import ACTION_LOG, BY_STAGE
from feltwork.sources.scratch import new_temp_path


def stages_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``stages_reached`` profile without writing it."""
    return profiles.stages_reached(player_hand_facts(spark, data_dir))


def by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``by_stage`` profile without writing it."""
    return profiles.by_stage(ACTION_LOG.read(spark, data_dir))


def build_stages_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hand counts and outcomes by player, position and last street reached."""
    return jobs.build_stages_reached(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "profiles")
    )


def build_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return action and win counts by player, position and stage."""
    return jobs.build_by_stage(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "profiles")
    )


def publish_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both profiles and return row and column counts for them and the action log."""
    return jobs.publish_profiles(spark, data_dir, new_temp_path(spark, "profiles"))


def preview_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both profiles, read them back and return the first five rows of ``by_stage``."""
    output_dir = new_temp_path(spark, "profiles")
    jobs.publish_profiles(spark, data_dir, output_dir)
    return jobs.preview_profiles(spark, output_dir)[BY_STAGE.name]


def player_hand_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last street, action counts, amount invested, winnings and outcome per player and hand."""
    return profiles.player_hand_facts(ACTION_LOG.read(spark, data_dir))


def flag_winning_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged action with its street index, action type flags and whether the player won the hand."""
    flagged_df = profiles.mark_won_hands(
        profiles.with_action_flags(
            profiles.with_stage_rank(ACTION_LOG.read(spark, data_dir))
        )
    )
    columns = (
        "hand_id",
        *profiles.SPOT_KEY,
        "sequential_number",
        "stage_aux",
        *profiles.VERB_FLAG_COLUMNS.values(),
        "hand_won",
    )
    return profiles.with_winning_action_flags(flagged_df.select(*columns))


def showdown_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action log rows in which a player collects a pot at showdown."""
    return profiles.showdown_winners(ACTION_LOG.read(spark, data_dir))


def player_hand_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting stack, last street and action counts per player and hand."""
    return profiles.player_hand_activity(ACTION_LOG.read(spark, data_dir))


def hand_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount each player invested in each hand."""
    return profiles.hand_investment(ACTION_LOG.read(spark, data_dir))


def hand_winnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ``chips_won`` per winner and hand."""
    return profiles.hand_winnings(ACTION_LOG.read(spark, data_dir))


def player_hand_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions per player and hand."""
    return profiles.player_hand_seats(ACTION_LOG.read(spark, data_dir))
