"""Test the hand-line and reply parsing queries against manually computed results. All test data is synthetic."""

import pyarrow.parquet as pq
import pytest

from feltwork import schemas
from feltwork.queries import coaching, hands
from tests.builders import make_arrow_table, at
from tests.compare import assert_rows_equal

LINE_CASES = [
    (
        "PokerStars Hand #007: Hold'em No Limit ($0.01/$0.02) - 2024/01/01 12:00:00",
        "preflop",
        "header",
    ),
    ("Table 'Plain' 6-max Seat #3 is the button", "preflop", "header"),
    ("Seat 1: ash ($2 in chips)", "preflop", "roster"),
    ("Seat 7: a: b ($3.50 in chips)", "preflop", "roster"),
    ("a: b: raises $2 to $3.25", "preflop", "action"),
    ("", "preflop", "other"),
    ("*** FLOP *** [2c 3c 4c]", "flop", "marker"),
    ("ash: calls $1 ", "flop", "action"),
    ("*** SHOW DOWN ***", "flop", "other"),
    ("ash collected $4 from pot", "flop", "other"),
    ("*** SHOWDOWN ***", "showdown", "marker"),
    ("a: b collected $0.75 from side pot", "showdown", "both"),
    ("elm collected $1.10 from pot", "showdown", "collection"),
    ("Seat 3: elm ($9 in chips)", "showdown", "roster"),
    ("Seat 1: ash collected $4 in all", "showdown", "other"),
]
PAYLOAD_BY_PLAYER = "{'elm': {'game_phase': 'turn'}, 'ash': {}, 'elm': {'game_phase': 'flop', 'table_position': 'BB'},}"
PAYLOAD_BY_COLUMN = (
    '{"player": ["fir", "fir", None, "oak", "yew"], "stage": ["river", "river", "flop", "Flop", "turn"], '
    '"seat": ["SB", "SB", "BB", "BB", "CO"]}'
)
REPLIES = [
    (1, 10, f"Pot. player_info = {PAYLOAD_BY_PLAYER} Bye"),
    (2, 20, f"One\nplayer_info = {PAYLOAD_BY_COLUMN[:9]}\n{PAYLOAD_BY_COLUMN[9:]}"),
    (3, 30, "Old player_info = {'elm': {}}"),
    (4, 30, "player_info = {'elm': {}}"),
    (5, 40, None),
    (6, 50, "Sorry. player_info = {}"),
    (7, 60, "Odd player_info = {'elm': 1}"),
    (8, 70, "Cut player_info = {'player': ['a'], 'stage': [], 'seat': []}"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by hand")
    log = {
        "path": "a",
        "modified": at(0),
        "text": "a note\n\n\n" + "\r\n".join(line for line, _, _ in LINE_CASES),
    }
    replies = [
        {"reply_id": n, "snapshot_id": snapshot_id, "received_at": at(n), "reply": text}
        for n, snapshot_id, text in REPLIES
    ]
    for name, rows, schema in [
        ("hand_logs", [log], schemas.HAND_LOGS),
        ("model_replies", replies * 2, schemas.MODEL_REPLIES),
        ("screenshots", [{"snapshot_id": 10, "hero": "ash"}], schemas.SCREENSHOTS),
    ]:
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_line_keys(*rows: tuple) -> list[tuple]:
    return [("a", 1, line_no, "007", *rest) for line_no, *rest in rows]


def test_classify_hand_lines(spark, tables):
    assert_rows_equal(
        hands.classify_hand_lines(spark, tables),
        with_line_keys(*((n, *line) for n, line in enumerate(LINE_CASES))),
    )


def test_parse_rosters(spark, tables):
    expected = with_line_keys(
        (2, "ash", 1, "MP", 2.0), (3, "a: b", 7, "MP", 3.5), (13, "elm", 3, "BTN", 9.0)
    )
    assert_rows_equal(hands.parse_rosters(spark, tables), expected)


def test_parse_actions(spark, tables):
    expected = with_line_keys(
        (4, "preflop", "a: b", "raises $2 to $3.25", 3.25),
        (7, "flop", "ash", "calls $1 ", None),
        (11, "showdown", "a", "b collected $0.75 from side pot", 0.75),
    )
    assert_rows_equal(hands.parse_actions(spark, tables), expected)


def test_parse_collections(spark, tables):
    expected = with_line_keys(
        (9, "flop", "ash", 4.0, False, True),
        (11, "showdown", "a: b", 0.75, True, True),
        (12, "showdown", "elm", 1.1, True, False),
    )
    assert_rows_equal(hands.parse_collections(spark, tables), expected)


def test_split_replies(spark, tables):
    expected = [
        (1, 10, "Pot. ", PAYLOAD_BY_PLAYER, None),
        (2, 20, "One\n", PAYLOAD_BY_COLUMN, None),
        (3, 30, "Old ", "{'elm': {}}", None),
        (4, 30, None, "{'elm': {}}", "no_situation"),
        (5, 40, None, None, "no_reply"),
        (6, 50, "Sorry. ", None, "no_payload"),
        (7, 60, "Odd ", "{'elm': 1}", "bad_payload"),
        (8, 70, "Cut ", "{'player': ['a'], 'stage': [], 'seat': []}", "unequal_lists"),
    ]
    assert_rows_equal(coaching.split_replies(spark, tables), expected)


def test_parses_players_from_map_and_columnar_payloads(spark, tables):
    expected_from_map = [
        (1, 0, 10, "elm", "flop", "BB"),
        (1, 1, 10, "ash", None, None),
        (3, 0, 30, "elm", None, None),
    ]
    assert_rows_equal(coaching.players_from_map(spark, tables), expected_from_map)
    entries = [("fir", "river", "SB")] * 2 + [
        (None, "flop", "BB"),
        ("oak", "Flop", "BB"),
        ("yew", "turn", "CO"),
    ]
    assert_rows_equal(
        coaching.players_from_columns(spark, tables),
        [(2, n, 20, *entry) for n, entry in enumerate(entries)],
    )


def test_select_opponents_uses_only_latest_replies(spark, tables):
    expected = [
        (10, "elm", "flop", "BB", 1, "opponent"),
        (10, "ash", None, None, 1, "hero"),
        (20, "fir", "river", "SB", 2, "opponent"),
        (20, None, "flop", "BB", 1, "no_name"),
        (20, "oak", "Flop", "BB", 1, "bad_stage"),
        (20, "yew", "turn", "CO", 1, "bad_seat"),
    ]
    assert_rows_equal(coaching.select_opponents(spark, tables), expected)
