"""Test player profiles against manually computed results for sample hands."""

import pytest

from feltwork.operators.action_log import build_action_log
from feltwork.operators.profiles import by_stage, player_hand_facts, stages_reached
from feltwork.sources.scratch import materialize
from tests.builders import SIMPLE_HAND, EDGE_CASE_HAND, logs
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def actions(spark):
    return materialize(
        build_action_log(logs(spark, plain=SIMPLE_HAND, quirky=EDGE_CASE_HAND))
    )


def test_player_hand_facts(actions):
    count_columns = ("n_folds", "n_checks", "n_calls", "n_bets", "n_raises")
    outcome_columns = (
        "hand_invest",
        "chips_won",
        "win_hand",
        "lose_hand",
        "no_win_lose_hand",
    )
    assert_rows_equal(
        player_hand_facts(actions).select(
            "player", "seat", "max_stage", *count_columns, *outcome_columns
        ),
        [
            ("ash", "SB", "preflop", 1, 0, 0, 0, 0, 0.05, 0.0, 0, 1, 0),
            ("birch", "BB", "river", 0, 1, 1, 2, 1, 5.10, 10.5, 1, 0, 0),
            ("cedar", "UTG", "preflop", 1, 0, 0, 0, 0, 0.0, 0.0, 0, 0, 1),
            ("elm", "BTN", "river", 0, 0, 3, 1, 1, 5.40, 0.0, 0, 1, 0),
            ("oak", "BB", "flop", 0, 0, 0, 1, 1, 5.25, 6.0, 1, 0, 0),
            ("red pine", "BTN", "flop", 0, 0, 2, 0, 1, 4.25, 0.0, 0, 1, 0),
            ("yew", "BB", "preflop", 1, 0, 1, 0, 0, 0.25, 0.0, 0, 1, 0),
            ("rail: nice", None, "flop", 0, 1, 1, 0, 0, None, 0.0, 0, 0, 0),
            (None, None, None, 0, 0, 0, 0, 0, None, 0.0, 0, 0, 0),
        ],
    )


def test_by_stage(actions):
    metric_columns = (
        "n_hands",
        "n_calls",
        "n_raises",
        "n_raises_won",
        "raises_per_hand",
        "per_raises_won",
    )
    assert_rows_equal(
        by_stage(actions.filter("table_name = 'Edge'")).select(
            "player", "seat", "stage", *metric_columns
        ),
        [
            ("oak", "BB", "preflop", 1, 0, 1, 1, 1.0, 1.0),
            ("oak", "BB", "flop", 1, 0, 0, 0, 0.0, None),
            ("oak", "BB", "showdown", 1, 0, 0, 0, 0.0, None),
            ("red pine", "BTN", "preflop", 1, 1, 1, 0, 1.0, 0.0),
            ("red pine", "BTN", "flop", 1, 1, 0, 0, 0.0, None),
            ("yew", "BB", "preflop", 1, 1, 0, 0, 0.0, None),
            ("rail: nice", None, "flop", 1, 1, 0, 0, 0.0, None),
            (None, None, "showdown", 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_duplicate_hand_doubles_action_counts_but_not_hand_count(actions):
    duplicated_df = actions.union(actions).filter("player = 'birch'")
    assert_rows_equal(
        stages_reached(player_hand_facts(duplicated_df)),
        [("birch", "river", "BB", 1, 1, 0, 0, 0, 2, 2, 4, 2)],
    )
    assert_rows_equal(
        by_stage(duplicated_df)
        .filter("stage = 'river'")
        .select("n_hands", "n_bets", "n_bets_won"),
        [(1, 2, 2)],
    )


def test_hand_investment_has_no_floating_point_error(actions):
    assert (
        player_hand_facts(actions).filter("player = 'ash'").first().hand_invest
        == 0.05
        != 12.40 - 12.35
    )
