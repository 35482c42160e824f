"""Compare every query expressible in SQL with its DuckDB reference, on both realistic and scrambled tables."""

import pytest

from feltwork.queries import (
    coaching,
    coaching_sql,
    hands,
    hands_sql,
    maintenance,
    maintenance_sql,
    players,
    players_sql,
    profiles,
    profiles_sql,
    screens,
    screens_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    hands.new_files: hands_sql.NEW_FILES,
    hands.split_hands: hands_sql.SPLIT_HANDS,
    hands.parse_hand_headers: hands_sql.HAND_HEADERS,
    hands.duplicate_hands: hands_sql.DUPLICATE_HANDS,
    hands.classify_hand_lines: hands_sql.CLASSIFIED_LINES,
    hands.parse_rosters: hands_sql.ROSTERS,
    hands.parse_actions: hands_sql.ACTIONS,
    hands.parse_collections: hands_sql.COLLECTIONS,
    hands.build_action_log: hands_sql.ACTION_LOG,
    hands.audit_figures: hands_sql.AUDITED_AMOUNTS,
    hands.reconcile_pots: hands_sql.RECONCILED_POTS,
    hands.true_net_results: hands_sql.TRUE_NET_RESULTS,
    maintenance.union_action_logs: maintenance_sql.APPENDED_LOG,
    maintenance.append_action_logs: maintenance_sql.APPENDED_LOG,
    maintenance.merge_new_hands: maintenance_sql.MERGED_LOG,
    maintenance.upsert_changed_files: maintenance_sql.UPDATED_SOURCED_LOG,
    maintenance.update_by_stage: maintenance_sql.UPDATED_BY_STAGE,
    maintenance.compact_action_log: maintenance_sql.COMPACTION_REPORT,
    maintenance.audit_action_log: maintenance_sql.AUDIT_FINDINGS,
    maintenance.export_plain_tables: maintenance_sql.EXPORTED_COLUMNS,
    profiles.stages_reached: profiles_sql.STAGES_REACHED,
    profiles.by_stage: profiles_sql.BY_STAGE,
    profiles.build_stages_reached: profiles_sql.STAGES_REACHED,
    profiles.build_by_stage: profiles_sql.BY_STAGE,
    profiles.publish_profiles: profiles_sql.TABLE_SHAPES,
    profiles.preview_profile: profiles_sql.PROFILE_PREVIEW,
    profiles.player_hand_facts: profiles_sql.PLAYER_HAND_FACTS,
    profiles.flag_winning_actions: profiles_sql.WINNING_ACTIONS,
    profiles.showdown_winners: profiles_sql.SHOWDOWN_WINNERS,
    profiles.player_hand_activity: profiles_sql.PLAYER_HAND_ACTIVITY,
    profiles.hand_investment: profiles_sql.HAND_INVESTMENT,
    profiles.hand_winnings: profiles_sql.HAND_WINNINGS,
    profiles.player_hand_seats: profiles_sql.PLAYER_HAND_SEATS,
    players.player_style_stats: players_sql.PLAYER_STYLES,
    players.reraise_stats: players_sql.RERAISES,
    players.continuation_bet_stats: players_sql.CONTINUATION_BETS,
    players.showdown_stats: players_sql.SHOWDOWNS,
    players.street_funnel: players_sql.STREET_FUNNEL,
    players.bet_sizing_profile: players_sql.BET_SIZES,
    players.find_leaks: players_sql.LEAKS,
    players.population_baselines: players_sql.POPULATION_BASELINES,
    players.shown_card_ranges: players_sql.SHOWN_RANGES,
    players.betting_line_outcomes: players_sql.BETTING_LINES,
    players.frequent_betting_sequences: players_sql.FREQUENT_SEQUENCES,
    players.player_sessions: players_sql.PLAYER_SESSIONS,
    players.bankroll_curve: players_sql.BANKROLL_CURVES,
    players.recent_form: players_sql.RECENT_FORM,
    players.stakes_leaderboard: players_sql.LEADERBOARDS,
    players.sample_hands_for_review: players_sql.SAMPLED_HANDS,
    players.head_to_head: players_sql.HEAD_TO_HEAD,
    players.player_pools: players_sql.PLAYER_POOLS,
    coaching.build_chat_requests: coaching_sql.CHAT_REQUESTS,
    coaching.render_prompts: coaching_sql.RENDERED_PROMPTS,
    coaching.complete_requests: coaching_sql.COMPLETED_REQUESTS,
    coaching.split_replies: coaching_sql.SPLIT_REPLIES,
    coaching.decode_reply_players: coaching_sql.REPLY_PLAYERS,
    coaching.players_from_map: coaching_sql.PLAYERS_BY_NAME,
    coaching.players_from_columns: coaching_sql.PLAYERS_BY_COLUMN,
    coaching.select_opponents: coaching_sql.OPPONENT_VERDICTS,
    coaching.reply_quality_by_day: coaching_sql.REPLY_QUALITY,
    coaching.lookup_stage_stats: coaching_sql.OPPONENT_STAGE_STATS,
    coaching.lookup_reach_stats: coaching_sql.OPPONENT_REACH_STATS,
    coaching.opponent_stats_as_of: coaching_sql.STATS_AS_OF,
    coaching.match_misread_names: coaching_sql.MATCHED_NAMES,
    coaching.align_screenshots_to_hands: coaching_sql.ALIGNED_SCREENSHOTS,
    coaching.describe_tables: coaching_sql.TABLE_DESCRIPTIONS,
    coaching.advise_with_stats: coaching_sql.REQUEST_ADVICE,
    coaching.coach_from_screenshots: coaching_sql.OPPONENT_ADVICE,
    screens.first_target_box: screens_sql.TARGET_BOXES,
    screens.miss_streak: screens_sql.MISS_STREAKS,
    screens.track_region: screens_sql.REGIONS,
    screens.tracking_episodes: screens_sql.EPISODES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_realistic_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_matches_sql_on_scrambled_tables_with_many_slices(
    spark, scrambled_dir, many_slices, query
):
    assert_matches_sql(query(spark, scrambled_dir), SQL_BY_QUERY[query], scrambled_dir)
