"""Test action log parsing against manually computed results."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from feltwork import schemas
from feltwork.errors import SchemaError
from feltwork.operators.accounting import true_net_results
from feltwork.operators.action_log import (
    build_action_log,
    sourced_log,
    union_action_logs,
)
from feltwork.operators.hands import (
    parse_accepted_hands,
    parse_and_validate_hands,
    filter_rejected,
)
from tests.builders import SIMPLE_HAND, EDGE_CASE_HAND, hand, logs
from tests.compare import assert_rows_equal

STATE_COLUMNS = (
    "player",
    "seat",
    "chips_inicial",
    "chips",
    "stage",
    "pot",
    "sequential_number",
    "winner",
    "chips_won",
)


def parse_log_rows(spark, text: str, *columns: str) -> list[tuple]:
    rows = sourced_log(parse_accepted_hands(logs(spark, file=text))).collect()
    return [
        tuple(row[name] for name in columns)
        for row in sorted(rows, key=lambda row: (row.hand_no, row.row_no))
    ]


def test_parses_simple_hand(spark):
    rows = parse_log_rows(
        spark, SIMPLE_HAND, *schemas.HEADER.names, "hand", *STATE_COLUMNS
    )
    assert {row[:7] for row in rows} == {
        ("00000000001", "0.05", "0.10", "2024/01/01 12:00:00", "Plain", "6", None)
    }
    assert [row[7:] for row in rows] == [
        ("ash", "SB", 12.40, 12.35, "preflop", 0.05, 1, None, None),
        ("birch", "BB", 7.15, 7.05, "preflop", 0.15, 2, None, None),
        ("cedar", "UTG", 10.00, 10.00, "preflop", 0.15, 3, None, None),
        ("elm", "BTN", 15.75, 15.55, "preflop", 0.35, 4, None, None),
        ("ash", "SB", 12.40, 12.35, "preflop", 0.35, 5, None, None),
        ("birch", "BB", 7.15, 6.85, "preflop", 0.55, 6, None, None),
        ("birch", "BB", 7.15, 6.85, "flop", 0.00, 1, None, None),
        ("elm", "BTN", 15.75, 15.15, "flop", 0.40, 2, None, None),
        ("birch", "BB", 7.15, 6.15, "flop", 1.10, 3, None, None),
        ("elm", "BTN", 15.75, 14.45, "flop", 1.80, 4, None, None),
        ("birch", "BB", 7.15, 4.55, "turn", 3.40, 1, None, None),
        ("elm", "BTN", 15.75, 12.85, "turn", 5.00, 2, None, None),
        ("birch", "BB", 7.15, 2.05, "river", 7.50, 1, None, None),
        ("elm", "BTN", 15.75, 10.35, "river", 10.00, 2, None, None),
        ("birch", "BB", 7.15, 2.05, "showdown", 10.00, 1, None, None),
        ("elm", "BTN", 15.75, 10.35, "showdown", 10.00, 2, None, None),
        ("birch", "BB", 7.15, 2.05, "showdown", 10.00, 3, "birch", 10.50),
    ]


def test_parses_whole_dollars_chat_side_pots_and_unseated_winner(spark):
    assert parse_log_rows(spark, EDGE_CASE_HAND, *STATE_COLUMNS) == [
        ("yew", "BB", 6.25, 6.00, "preflop", 0.25, 1, None, None),
        ("oak", "BB", 10.00, 9.50, "preflop", 0.75, 2, None, None),
        ("red pine", "BTN", 8.50, 7.75, "preflop", 1.50, 3, None, None),
        ("yew", "BB", 6.25, 6.00, "preflop", 1.50, 4, None, None),
        ("oak", "BB", 10.00, 6.25, "preflop", 4.75, 5, None, None),
        ("red pine", "BTN", 8.50, 5.75, "preflop", 6.75, 6, None, None),
        ("yew", "BB", 6.25, 6.00, "preflop", 6.75, 7, None, None),
        ("rail: nice", None, None, None, "flop", 0.10, 1, None, None),
        ("oak", "BB", 10.00, 4.75, "flop", 1.60, 2, None, None),
        ("red pine", "BTN", 8.50, 4.25, "flop", 3.10, 3, None, None),
        ("oak", "BB", 10.00, 4.75, "showdown", 3.10, 1, None, None),
        ("oak", "BB", 10.00, 4.75, "showdown", 3.10, 2, "oak", 6.00),
        ("oak", "BB", 10.00, 4.75, "showdown", 3.10, 3, "oak", 4.25),
        (None, None, None, None, "showdown", 3.10, 4, "ghost", 0.50),
    ]


def test_handles_separator_line_ending_and_marker_variants(spark):
    two_hands = f"{SIMPLE_HAND}\n\n\n{EDGE_CASE_HAND}"
    files = {
        f"gap{n}": ("\n" * n).join([SIMPLE_HAND, EDGE_CASE_HAND]) for n in range(2, 8)
    }
    files.update(
        crlf=two_hands.replace("\n", "\r\n"),
        cr=two_hands.replace("\n", "\r"),
        marked="\N{BYTE ORDER MARK}" + two_hands,
    )
    files["misspelt"] = SIMPLE_HAND.replace("SHOWDOWN", "SHOW DOWN")
    log_df = sourced_log(
        parse_accepted_hands(logs(spark, blank=" \n\n\n\xa0", **files))
    )
    row_counts = dict(log_df.groupBy("path").count().collect())
    assert row_counts == {**dict.fromkeys(files, 31), "gap2": 32, "misspelt": 16}


def test_parses_repeated_seat_line_and_line_matching_both_action_and_payout(spark):
    text = hand(
        "3",
        "ash: bets $0.10",
        "Seat 3: ash ($5 in chips)",
        "ash: bets $0.20",
        "*** SHOWDOWN ***",
        "ash: birch collected $0.05 today",
    )
    assert parse_log_rows(spark, text, *STATE_COLUMNS) == [
        ("ash", "BTN", 2.0, 1.9, "preflop", 0.1, 1, None, None),
        ("ash", "BB", 5.0, 4.8, "preflop", 0.3, 2, None, None),
        ("ash", "BB", 5.0, 4.75, "showdown", 0.35, 1, None, None),
        (None, None, None, None, "showdown", 0.35, 2, "ash: birch", 0.05),
    ]


def test_parses_very_long_lines_and_hands_without_truncation(spark):
    chat = "la " * 200_000
    text = hand("4", chat, f"ash: {chat}$0.50", *["birch: calls $0.01"] * 20_000)
    rows = parse_log_rows(spark, text, "pot", "sequential_number")
    assert (rows[0], rows[-1]) == ((0.5, 1), (200.5, 20_001))


def test_rejection_reason_is_first_missing_field(spark):
    malformed_hands = {
        "no_hand_id": "just a note",
        "no_stakes": SIMPLE_HAND.replace("($0.05/$0.10)", "($1/$2)"),
        "no_time": SIMPLE_HAND.replace(" - ", " "),
        "no_table": SIMPLE_HAND.split("\n")[0],
        "no_button": SIMPLE_HAND.replace("Seat #6", "Seat six"),
    }
    rejected_df = filter_rejected(
        parse_and_validate_hands(logs(spark, sound=SIMPLE_HAND, **malformed_hands))
    ).select("path", "reason")
    assert_rows_equal(rejected_df, [(reason, reason) for reason in malformed_hands])


def test_net_results_of_simple_hand_sum_to_negative_rake(spark):
    results_df = true_net_results(
        parse_accepted_hands(logs(spark, a=SIMPLE_HAND, copy=SIMPLE_HAND))
    ).select("player", "net")
    expected_nets = {
        "ash": "-0.05",
        "birch": "5.00",
        "cedar": "0",
        "doum": "0",
        "elm": "-5.50",
    }
    assert_rows_equal(
        results_df, [(player, Decimal(net)) for player, net in expected_nets.items()]
    )


def test_oversized_amount_is_kept_in_log_but_fails_strict_accounting(spark):
    text = hand("5", f"ash: bets ${10**30}.00", "birch: calls $0.50")
    assert parse_log_rows(spark, text, "pot", "chips") == [(1e30, -1e30), (1e30, 1.5)]
    with pytest.raises(PySparkException, match=f"{10**16} is too large"):
        true_net_results(
            parse_accepted_hands(logs(spark, a=hand("5", f"ash: bets ${10**16}"))),
            strict=True,
        ).collect()


def test_union_keeps_duplicates_and_validates_schemas(spark):
    log_df = build_action_log(logs(spark, a=SIMPLE_HAND))
    assert (
        union_action_logs(
            spark, log_df, log_df.select(*reversed(log_df.columns))
        ).count()
        == 34
    )
    assert union_action_logs(spark).dtypes == log_df.dtypes
    with pytest.raises(
        SchemaError, match="action log 2.*pot should be double but is missing"
    ):
        union_action_logs(spark, log_df, log_df.drop("pot"))
