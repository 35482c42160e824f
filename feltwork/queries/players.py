"""Player and population statistics computed from ``action_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators import (
    field,
    meetings,
    neighbours,
    profiles,
    ratings,
    results,
    sessions,
    sketches,
    tendencies,
)
from feltwork.plans.profiles import publish_active_players
from feltwork.sources.catalog import ACTION_LOG
from feltwork.sources.scratch import new_temp_path


def player_style_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's VPIP, preflop raise rate (PFR) and postflop aggression frequency."""
    return tendencies.player_style_stats(ACTION_LOG.read(spark, data_dir))


def reraise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's preflop re-raise (3-bet) rate and fold-to-re-raise rate."""
    return tendencies.reraise_stats(ACTION_LOG.read(spark, data_dir))


def continuation_bet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's flop continuation bet rate and the number of those bets that were uncontested."""
    return tendencies.continuation_bet_stats(ACTION_LOG.read(spark, data_dir))


def showdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's showdown rate and showdown win rate for hands in which they saw the flop."""
    return tendencies.showdown_stats(ACTION_LOG.read(spark, data_dir))


def street_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hands that reach each street, by player and position."""
    facts_df = profiles.player_hand_facts(ACTION_LOG.read(spark, data_dir))
    return tendencies.street_funnel(profiles.stages_reached(facts_df))


def bet_sizing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bet size statistics per player and street, in big blinds."""
    return tendencies.bet_sizing_profile(ACTION_LOG.read(spark, data_dir))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's action rates with those of all other players, by position and street."""
    return tendencies.find_leaks(ACTION_LOG.read(spark, data_dir))


def population_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population action rates by stakes, position and street, with all subtotals."""
    return field.population_baselines(ACTION_LOG.read(spark, data_dir))


def shown_card_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting hands shown from each position, with preflop raise counts and win rates."""
    return field.shown_card_ranges(ACTION_LOG.read(spark, data_dir))


def betting_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and win rate of each betting line (one player's action sequence in a hand)."""
    return field.betting_line_outcomes(ACTION_LOG.read(spark, data_dir))


def frequent_betting_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent action sequences on each street."""
    return field.frequent_betting_sequences(ACTION_LOG.read(spark, data_dir))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's hands and return the length, table count and net result of each session."""
    return sessions.player_sessions(ACTION_LOG.read(spark, data_dir))


def bankroll_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's running balance and drawdown after each hand."""
    return results.bankroll_curve(ACTION_LOG.read(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's rolling 7-day statistics with their earlier history."""
    return results.recent_form(ACTION_LOG.read(spark, data_dir))


def stakes_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by net winnings for each stake and month."""
    return results.stakes_leaderboard(ACTION_LOG.read(spark, data_dir))


def sample_hands_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each player's hands, stratified by whether they won, with sample weights."""
    return results.sample_hands_for_review(ACTION_LOG.read(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day active players per stake from persisted daily sketches."""
    return publish_active_players(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "sketches")
    )


def approx_opponent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents per player."""
    return sketches.approx_opponent_counts(ACTION_LOG.read(spark, data_dir))


def approx_pot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pot size quantiles per stake."""
    return sketches.approx_pot_quantiles(ACTION_LOG.read(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of players who have played a hand together."""
    return meetings.head_to_head(ACTION_LOG.read(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players who regularly share tables into pools (connected components)."""
    return meetings.player_pools(ACTION_LOG.read(spark, data_dir))


def chip_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the flow of chips from losers to winners."""
    return ratings.chip_flow_rank(ACTION_LOG.read(spark, data_dir))


def player_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player's ability to win pots, adjusted for opponent strength."""
    return ratings.player_strength_ratings(ACTION_LOG.read(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular player's five nearest neighbours by playing style."""
    vectors_df = tendencies.player_style_vectors(ACTION_LOG.read(spark, data_dir))
    return neighbours.similar_players(vectors_df, tendencies.STYLE_FEATURES)
