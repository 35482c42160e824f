"""Profile queries in DuckDB SQL. Names ending in ``_CTES`` are fragments of a WITH clause."""

WITH_ACTIONS = "WITH actions AS (SELECT * FROM action_log),"

# Derive facts, stages_reached and by_stage from a relation named actions, using separate aggregations and plain joins.
PROFILE_CTES = """
flags AS (
    SELECT *, (list_position(['preflop', 'flop', 'turn', 'river'], stage) - 1)::INT AS stage_aux,
        coalesce(action LIKE '%folds%', false)::INT AS is_fold,
        coalesce(action LIKE '%checks%', false)::INT AS is_check,
        coalesce(action LIKE '%calls%', false)::INT AS is_call,
        coalesce(action LIKE '%bets%', false)::INT AS is_bet,
        coalesce(action LIKE '%raises%', false)::INT AS is_raise
    FROM actions),
activity AS (
    SELECT player, hand_id, max(chips_inicial) AS chips_inicial, max(stage_aux) AS max_stage_aux,
        sum(is_fold)::BIGINT AS n_folds, sum(is_check)::BIGINT AS n_checks, sum(is_call)::BIGINT AS n_calls,
        sum(is_bet)::BIGINT AS n_bets, sum(is_raise)::BIGINT AS n_raises, arg_max(stage, stage_aux) AS max_stage
    FROM flags GROUP BY player, hand_id),
investment AS (SELECT player, hand_id, max(chips_inicial) - min(chips) AS hand_invest FROM actions GROUP BY ALL),
winners AS (SELECT * FROM actions WHERE stage = 'showdown' AND winner IS NOT NULL),
takings AS (SELECT player, hand_id, max(chips_won) AS chips_won FROM winners GROUP BY ALL),
seats AS (SELECT DISTINCT player, hand_id, seat FROM actions),
facts AS (
    SELECT *, coalesce(hand_invest > 0 AND chips_won <= 0, false)::INT AS lose_hand, (chips_won > 0)::INT AS win_hand,
        coalesce(hand_invest <= 0 AND chips_won <= 0, false)::INT AS no_win_lose_hand
    FROM (
        SELECT activity.*, hand_invest, seat, coalesce(chips_won, 0) AS chips_won
        FROM activity LEFT JOIN investment USING (player, hand_id) LEFT JOIN seats USING (player, hand_id)
        LEFT JOIN takings USING (player, hand_id))),
stages_reached AS (
    SELECT player, max_stage, seat, count(DISTINCT hand_id) AS stage_reached, sum(win_hand)::BIGINT AS hands_won,
        sum(lose_hand)::BIGINT AS hands_lost, sum(no_win_lose_hand)::BIGINT AS hands_null,
        sum(n_folds)::BIGINT AS hands_folds, sum(n_checks)::BIGINT AS n_checks, sum(n_calls)::BIGINT AS n_calls,
        sum(n_bets)::BIGINT AS n_bets, sum(n_raises)::BIGINT AS n_raises
    FROM facts GROUP BY ALL),
winning AS (
    SELECT hand_id, player, seat, stage, sequential_number, stage_aux, is_fold, is_check, is_call, is_bet, is_raise,
        hand_won, is_check * hand_won AS checks_won, is_call * hand_won AS calls_won, is_bet * hand_won AS bets_won,
        is_raise * hand_won AS raises_won
    FROM flags LEFT JOIN (
        SELECT player, hand_id, coalesce(max(chips_won) > 0, false)::INT AS hand_won FROM actions GROUP BY ALL
    ) USING (player, hand_id)),
by_stage AS (
    SELECT player, seat, stage, count(DISTINCT hand_id) AS n_hands, sum(is_fold)::BIGINT AS n_folds,
        sum(is_check)::BIGINT AS n_checks, sum(is_call)::BIGINT AS n_calls, sum(is_bet)::BIGINT AS n_bets,
        sum(is_raise)::BIGINT AS n_raises, count(*) FILTER (checks_won = 1) AS n_checks_won,
        count(*) FILTER (calls_won = 1) AS n_calls_won, count(*) FILTER (bets_won = 1) AS n_bets_won,
        count(*) FILTER (raises_won = 1) AS n_raises_won, n_raises / n_hands AS raises_per_hand,
        n_raises_won / nullif(n_raises, 0) AS per_raises_won
    FROM winning GROUP BY player, seat, stage)"""

STAGES_REACHED = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM stages_reached"
BY_STAGE = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM by_stage"
PROFILE_PREVIEW = f"{BY_STAGE} ORDER BY player NULLS FIRST, seat NULLS FIRST, stage NULLS FIRST LIMIT 5"
PLAYER_HAND_FACTS = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM facts"
WINNING_ACTIONS = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM winning"
SHOWDOWN_WINNERS = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM winners"
PLAYER_HAND_ACTIVITY = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM activity"
HAND_INVESTMENT = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM investment"
HAND_WINNINGS = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM takings"
PLAYER_HAND_SEATS = f"{WITH_ACTIONS} {PROFILE_CTES} SELECT * FROM seats"

TABLE_SHAPES = f"""{WITH_ACTIONS} {PROFILE_CTES}
SELECT 'action_log' AS name, count(*) AS n_rows, 17 AS n_columns FROM actions
UNION ALL SELECT 'stages_reached', count(*), 12 FROM stages_reached
UNION ALL SELECT 'by_stage', count(*), 15 FROM by_stage"""
