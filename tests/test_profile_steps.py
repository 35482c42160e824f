"""Test each profile transformation against manually computed results, on synthetic rows with nulls, duplicates and ties."""

import pytest

from feltwork import schemas
from feltwork.operators import profiles
from tests.builders import action, table
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def actions(spark):
    """Return an action log where ash wins two pots in hand 1 and birch wins hand 2 without a showdown."""
    rows = [
        action(1, "ash", action="raises $0.10 to $0.30", chips=1.7),
        action(1, "ash", action="raises $0.10 to $0.30", chips=1.7),
        action(1, "ash", action="checks and calls", stage="turn", seat="SB", chips=1.2),
        action(1, "ash", stage="showdown", winner="ash", chips_won=0.9),
        action(1, "ash", stage="showdown", winner="ash", chips_won=0.4),
        action(1, None, action="bets $0.10", stage="river", seat=None, chips_won=0.5),
        action(2, "ash", action="Calls, then folds", chips_won=0.0),
        action(
            2,
            "birch",
            action="bets $0.25",
            stage="flop",
            chips=1.75,
            winner="birch",
            chips_won=0.3,
        ),
    ]
    return table(spark, rows, schemas.ACTION_LOG)


def test_action_flags_are_independent_and_win_flags_are_scoped_to_hand(actions):
    action_flags_df = profiles.with_action_flags(profiles.with_stage_rank(actions))
    win_flags_df = profiles.with_winning_action_flags(
        profiles.mark_won_hands(action_flags_df)
    )
    win_columns = ("hand_won", "checks_won", "calls_won", "bets_won", "raises_won")
    assert_rows_equal(
        win_flags_df.select(
            "hand_id", "player", "stage_aux", "is_fold", "is_call", *win_columns
        ),
        [
            *[("1", "ash", 0, 0, 0, 1, 0, 0, 0, 1)] * 2,
            ("1", "ash", 2, 0, 1, 1, 1, 1, 0, 0),
            *[("1", "ash", None, 0, 0, 1, 0, 0, 0, 0)] * 2,
            ("1", None, 3, 0, 0, None, None, None, None, None),
            ("2", "ash", 0, 1, 0, 0, 0, 0, 0, 0),
            ("2", "birch", 1, 0, 0, 1, 0, 0, 1, 0),
        ],
    )


def test_activity_counts_duplicate_rows_and_reports_last_street(actions):
    assert_rows_equal(
        profiles.player_hand_activity(actions).select(
            "hand_id", "player", "max_stage", "n_raises", "n_calls"
        ),
        [
            ("1", "ash", "turn", 2, 1),
            ("1", None, "river", 0, 0),
            ("2", "ash", "preflop", 0, 0),
            ("2", "birch", "flop", 0, 0),
        ],
    )


def test_hand_investment_uses_minimum_stack(actions):
    assert_rows_equal(
        profiles.hand_investment(actions).select("hand_id", "player", "hand_invest"),
        [("1", "ash", 0.8), ("1", None, 0.0), ("2", "ash", 0.0), ("2", "birch", 0.25)],
    )


def test_hand_winnings_use_largest_showdown_payout(actions):
    assert_rows_equal(
        profiles.showdown_winners(actions).select("player", "chips_won"),
        [("ash", 0.9), ("ash", 0.4)],
    )
    assert_rows_equal(
        profiles.hand_winnings(actions).select("hand_id", "player", "chips_won"),
        [("1", "ash", 0.9)],
    )


def test_player_hand_seats_are_deduplicated(actions):
    assert_rows_equal(
        profiles.player_hand_seats(actions).select("hand_id", "player", "seat"),
        [
            ("1", "ash", "BTN"),
            ("1", "ash", "SB"),
            ("1", None, None),
            ("2", "ash", "BTN"),
            ("2", "birch", "BTN"),
        ],
    )


def test_preview_sorts_by_code_point_with_nulls_first(spark):
    rows = [action(1, player) for player in ("élm", "ash", "Yew", None, "oak")] + [
        action(2, "ash", seat=None)
    ]
    profile_df = profiles.by_stage(table(spark, rows, schemas.ACTION_LOG))
    preview_rows = [
        (row.player, row.seat)
        for row in profiles.preview_profile(profile_df, profiles.SPOT_KEY).collect()
    ]
    assert preview_rows == [
        (None, "BTN"),
        ("Yew", "BTN"),
        ("ash", None),
        ("ash", "BTN"),
        ("oak", "BTN"),
    ]


def test_table_shapes_includes_empty_tables(actions):
    tables = {
        "pairs": actions.select("hand_id", "player"),
        "empty": actions.select("seat").limit(0),
    }
    assert_rows_equal(profiles.table_shapes(tables), [("pairs", 8, 2), ("empty", 0, 1)])
