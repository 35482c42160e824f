"""Tests for player and population statistics, with expected values computed manually from four synthetic hands."""

import hashlib
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from feltwork import schemas
from feltwork.operators import field, profiles, quality, results, sessions, tendencies
from feltwork.sources.scratch import materialize
from tests.builders import action, table
from tests.compare import assert_rows_equal

PLAYER_POSITIONS = {"ash": "BTN", "elm": "SB", "fir": "BB"}


def make_hand_rows(
    hand_id: int, timestamp: str, min_stacks: dict, winnings: dict, **stages: str
) -> list[dict]:
    """A hand's rows from moves like ``ash raises, elm calls``, each player's lowest stack and their collection."""
    steps = [
        (stage, *move.split(" ", 1), None)
        for stage, moves in stages.items()
        for move in moves.split(", ")
    ]
    rows, stage_counts = [], Counter()
    for stage, player, text, chips_won in steps + [
        ("showdown", player, None, amount) for player, amount in winnings.items()
    ]:
        stage_counts[stage] += 1
        context = {
            "stage": stage,
            "sequential_number": stage_counts[stage],
            "seat": PLAYER_POSITIONS.get(player),
            "date_time": timestamp,
        }
        chip_fields = {
            "chips": min_stacks.get(player, 2.0),
            "chips_won": chips_won,
            "winner": player if chips_won else None,
        }
        rows.append(
            action(
                hand_id,
                player,
                action=text,
                **context,
                **(chip_fields if player in PLAYER_POSITIONS else {"chips": None}),
            )
        )
    return rows


@pytest.fixture(scope="module")
def actions(spark):
    """Return an action log where hand 1 is duplicated and hand 2 has spectator chat that looks like a raise."""
    hand_1 = make_hand_rows(
        1,
        "2025/01/01 12:00:00",
        {"ash": 1.94, "elm": 1.96},
        {"ash": 0.10},
        preflop="ash raises, elm calls, fir folds",
        flop="elm checks, ash bets $0.04, elm folds",
    )
    hand_2 = make_hand_rows(
        2,
        "2025/01/01 12:30:00",
        {"ash": 1.90, "elm": 1.88},
        {"elm": 0.20},
        preflop="rail raises, ash raises, elm raises, fir folds, ash folds",
    )
    hand_3 = make_hand_rows(
        3,
        "2025/01/08 0:00:00 ET",
        {"ash": 0.90, "elm": 0.90},
        {"elm": 2.00},
        preflop="ash raises, elm calls",
        flop="elm bets $0.02, ash calls",
        river="elm checks, ash bets $1, elm calls",
        showdown="ash shows [9d Ks], elm shows [Qh Qd]",
    )
    hand_4 = make_hand_rows(
        4,
        "2025/01/08 00:30:01",
        {"ash": 1.90},
        {},
        preflop="ash calls",
        flop="ash bets $0.10",
    )
    return materialize(
        table(
            spark, hand_1 * 2 + hand_2 + hand_3 + hand_4, schemas.ACTION_LOG
        ).coalesce(1)
    )


def test_player_style_stats(actions):
    expected = [
        ("ash", 4, 1, 0.75, 4, 0.75),
        ("elm", 3, 1, 1 / 3, 5, 0.2),
        ("fir", 2, 0, 0, 0, None),
    ]
    assert_rows_equal(tendencies.player_style_stats(actions), expected)


def test_reraise_stats(actions):
    expected = [
        ("ash", 0, 0, 1, 1, None, 1),
        ("elm", 3, 1, 0, 0, 1 / 3, None),
        ("fir", 1, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(tendencies.reraise_stats(actions), expected)


def test_donk_bet_removes_continuation_bet_opportunity(actions):
    assert_rows_equal(
        tendencies.continuation_bet_stats(actions),
        [("ash", 2, 1, 1, 1, 1), ("elm", 1, 0, 0, 0, None)],
    )


def test_showdown_stats_count_only_hands_with_a_flop(actions):
    assert_rows_equal(
        tendencies.showdown_stats(actions),
        [("ash", 3, 1, 0, 1, 1 / 3, 0), ("elm", 2, 1, 1, 0, 0.5, 1)],
    )


def test_street_funnel_includes_skipped_and_unreached_streets(actions):
    funnel_df = tendencies.street_funnel(
        profiles.stages_reached(profiles.player_hand_facts(actions))
    )
    assert_rows_equal(
        funnel_df.filter("player != 'elm'").drop("seat"),
        [
            ("ash", "preflop", 4, 1, 1, None),
            ("ash", "flop", 3, 1, 0.75, 0.75),
            ("ash", "turn", 1, 0, 0.25, 1 / 3),
            ("ash", "river", 1, 0, 0.25, 1),
            ("fir", "preflop", 2, 0, 1, None),
            ("fir", "flop", 0, 0, 0, 0),
            ("fir", "turn", 0, 0, 0, None),
            ("fir", "river", 0, 0, 0, None),
        ],
    )


def test_bet_sizing_profile(actions, many_slices):
    assert_rows_equal(
        tendencies.bet_sizing_profile(actions),
        [
            ("ash", "flop", 2, 3.5, 3.5, 5, 2, 5),
            ("ash", "river", 1, 50, 50, 50, None, 50),
            ("elm", "flop", 1, 1, 1, 1, 1, None),
        ],
    )


def test_find_leaks_requires_twenty_decisions_and_excludes_player_from_baseline(spark):
    moves = (
        [("ash", "raises")] * 15
        + [("ash", "folds")] * 5
        + [("elm", "raises")] * 4
        + [("elm", "folds")] * 12
    )
    rows = [action(n, player, action=verb) for n, (player, verb) in enumerate(moves)]
    leaks_df = tendencies.find_leaks(table(spark, rows * 2, schemas.ACTION_LOG))
    z_score = 0.5 / (0.25 * 0.75 / 20) ** 0.5
    unused_action_rows = [
        ("ash", verb, 20, 0, 0, None) for verb in ("checks", "calls", "bets")
    ]
    assert_rows_equal(
        leaks_df.drop("seat", "stage"),
        [
            ("ash", "raises", 20, 0.75, 0.25, z_score),
            ("ash", "folds", 20, 0.25, 0.75, -z_score),
            *unused_action_rows,
        ],
    )


def test_population_baselines_roll_up_stakes_and_seats(actions):
    totals_df = (
        field.population_baselines(actions)
        .filter("stakes_bb IS NULL AND seat IS NULL")
        .drop("stakes_bb", "seat")
    )
    assert_rows_equal(
        totals_df,
        [
            (None, 3, 4, 19, 4 / 19, 5 / 19, 4 / 19),
            ("preflop", 3, 4, 10, 0.3, 0.3, 0.4),
            ("flop", 2, 3, 6, 1 / 6, 1 / 6, 0),
            ("river", 2, 1, 3, 0, 1 / 3, 0),
        ],
    )


def test_shown_card_ranges(actions):
    assert_rows_equal(
        field.shown_card_ranges(actions),
        [("BTN", "K9o", 1, 1, 0, 0), ("SB", "QQ", 1, 0, 1, 1)],
    )


def test_betting_line_outcomes(actions):
    won = ("r/b", "r", "c/b/xc")
    lost = ("c/xf", "rf", "r/c/b", "c/b")
    expected = [
        ("f", 2, 1, 0, 0),
        *((line, 1, 1, 1, 1) for line in won),
        *((line, 1, 1, 0, 0) for line in lost),
    ]
    assert_rows_equal(field.betting_line_outcomes(actions), expected)


def test_frequent_sequence_threshold_is_inclusive(actions):
    flop_rows = [
        ("flop", moves, 1, 3) for moves in ("checks bets folds", "bets calls", "bets")
    ]
    assert_rows_equal(
        field.frequent_betting_sequences(actions, 1 / 3),
        [*flop_rows, ("river", "checks bets calls", 1, 1)],
    )


def test_sessions_split_only_on_gaps_over_thirty_minutes(actions):
    sessions_df = (
        sessions.player_sessions(actions)
        .filter("player = 'ash'")
        .select("session_no", "n_hands", "net")
    )
    assert_rows_equal(
        sessions_df,
        [(1, 2, Decimal("-0.06")), (2, 1, Decimal("-1.10")), (3, 1, Decimal("-0.10"))],
    )


def test_drawdown_peak_includes_starting_balance(actions, many_slices):
    curve_df = results.bankroll_curve(actions).filter("player != 'fir'")
    assert_rows_equal(
        curve_df.selectExpr(
            "player", "hand_index", "double(balance)", "double(drawdown)"
        ),
        [
            *(
                ("ash", 1, 0.04, 0),
                ("ash", 2, -0.06, 0.10),
                ("ash", 3, -1.16, 1.20),
                ("ash", 4, -1.26, 1.30),
            ),
            *(("elm", 1, -0.04, 0.04), ("elm", 2, 0.04, 0), ("elm", 3, 0.94, 0)),
        ],
    )


def test_recent_form_window_excludes_hands_from_seven_days_ago(actions):
    form_df = results.recent_form(actions).filter("player = 'ash'").drop("player")
    assert_rows_equal(
        form_df,
        [(date(2025, 1, 1), 2, 2, 1, 0.5, None), (date(2025, 1, 8), 2, 2, 0.5, 0, 1)],
    )


def test_stakes_leaderboard(actions):
    leaderboard_df = results.stakes_leaderboard(actions, places=2).select(
        "month", "place", "player", "net_per_100"
    )
    assert_rows_equal(
        leaderboard_df,
        [(date(2025, 1, 1), 1, "elm", 94 / 3), (date(2025, 1, 1), 2, "fir", 0)],
    )


def test_sample_weights_sum_to_hand_count(actions):
    sample_df = (
        results.sample_hands_for_review(actions, per_stratum=2)
        .filter("player = 'ash'")
        .drop("player")
    )
    sampled_ids = sorted(
        "234", key=lambda hand_id: hashlib.md5(f"ash|{hand_id}".encode()).hexdigest()
    )[:2]
    assert_rows_equal(
        sample_df,
        [("1", True, 1, 1), *((hand_id, False, 3, 1.5) for hand_id in sampled_ids)],
    )


def test_audit_reports_each_issue_and_omits_valid_hand(spark, actions):
    invalid_rows = [
        action(5, "ash", chips=-1.0, chips_won=1.0),
        action(5, "ash", seat="SB", table_name="Other"),
    ]
    assert_rows_equal(
        quality.audit_action_log(
            actions.unionByName(table(spark, invalid_rows, schemas.ACTION_LOG))
        ),
        [
            ("1", 14, 7, 1, 0, 0, 0, 0, True),
            ("2", 6, 0, 1, 0, 1, 0, 0, True),
            ("4", 2, 0, 1, 0, 0, 0, 0, False),
            ("5", 2, 0, 2, 1, 0, 1, 1, True),
        ],
    )


def test_compaction_keeps_rows_with_invalid_timestamps(spark, actions):
    input_df = actions.unionByName(
        table(
            spark,
            [action(6, None, date_time="2025/02/30 1:00:00")] * 2,
            schemas.ACTION_LOG,
        )
    )
    report_df = quality.compaction_report(input_df, quality.compact_rows(input_df))
    assert_rows_equal(
        report_df.selectExpr(
            "day",
            "rows_in",
            "rows_out",
            "n_hands",
            "unix_seconds(last_at) - unix_seconds(first_at)",
        ),
        [
            (date(2025, 1, 1), 20, 13, 2, 1800),
            (date(2025, 1, 8), 12, 12, 2, 1801),
            (None, 2, 1, 1, None),
        ],
    )
