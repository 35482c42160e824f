"""Test decoding of model replies. All replies are synthetic, and many are deliberately malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feltwork import schemas
from feltwork.errors import RejectedRecordError
from feltwork.operators.replies import ENTRY_FIELDS, decode_replies
from feltwork.plans.coaching import store_reply_players
from tests.builders import table

REPLY_PREFIX = "Pot is 3. player_info = "
ELM = [("elm", "flop", "UTG")]

PAYLOADS = {
    "{'player': ['elm'], 'stage': ['flop'], 'seat': ['UTG']}": ELM,
    '{\n"player": ["elm",],\n"stage": ["flop" , ],\n"seat": ["UTG"],\n}\n```': ELM,
    "{'elm': {'game_phase': 'flop', 'table_position': 'UTG', 'stack': [1, {'a': None}]}}": ELM,
    "{'player': [1], 'stage': ['flop'], 'seat': ['UTG'], 'player': ['elm'], 'pot': 2.5}": ELM,
    "{'elm': 5, 'fir': {}, 'elm': {'game_phase': 1, 'game_phase': 'turn'}}": [
        ("elm", "turn", None),
        ("fir", None, None),
    ],
    "{'player': {'table_position': None}}": [("player", None, None)],
    """{"o'ak": {}, 'o\\'k': {}, 'a"b': {}, "\\u00e9\\\\": {}}""": [
        (name, None, None) for name in ("o'ak", "o'k", 'a"b', "é\\")
    ],
    "{'player': ['None', 'a,]', ''], 'stage': [None, null, '$1'], 'seat': ['[', '{', ',}']}": [
        ("None", None, "["),
        ("a,]", None, "{"),
        ("", "$1", ",}"),
    ],
    "{ }": [],
    "{\n}": [],
    "{'player': [], 'stage': [], 'seat': []}": [],
    "{}": "no_payload",
    " {'elm': {}}": "no_payload",
    "{'player': ['elm'], 'stage': [], 'seat': []}": "unequal_lists",
    "{'player': ['elm'], 'stage': [5], 'seat': []}": "bad_payload",
    "{'player': [['elm']], 'stage': ['flop'], 'seat': ['UTG']}": "bad_payload",
    "{'player': '[\"elm\"]', 'stage': ['flop'], 'seat': ['UTG']}": "bad_payload",
    "{'player': ['elm'], 'stage': ['flop']}": "bad_payload",
    "{'elm': {'game_phase': true}}": "bad_payload",
    "{'elm': {'all_in': True}}": "bad_payload",
    "{'elm': {'odds': NaN}}": "bad_payload",
    "{'elm': None}": "bad_payload",
    "{'elm': '{}'}": "bad_payload",
    "{,}": "bad_payload",
    "{'elm': {},,}": "bad_payload",
    "{'elm': {}} and {'fir': {}}": "bad_payload",
    "{'elm': {}}, {'end': None}]}": "bad_payload",
    "{'elm': {} # sure\n}": "bad_payload",
    "{'elm': __import__('os').getcwd()}": "bad_payload",
}


def collect_decoded_replies(spark, replies: list[str | None]) -> list:
    replies_df = table(
        spark,
        [{"reply_id": n, "reply": reply} for n, reply in enumerate(replies)],
        schemas.MODEL_REPLIES,
    )
    decoded_rows = sorted(decode_replies(replies_df).collect())
    return [
        row.fault or [tuple(entry) for entry in row.entries] for row in decoded_rows
    ]


def test_decodes_valid_payloads_and_flags_malformed_ones(spark):
    assert (
        dict(
            zip(
                PAYLOADS,
                collect_decoded_replies(
                    spark, [REPLY_PREFIX + payload for payload in PAYLOADS]
                ),
            )
        )
        == PAYLOADS
    )


def test_fault_code_precedence(spark):
    replies = [
        None,
        "I cannot see a table.",
        "player_info = {broken}",
        "player_info = below. player_info = { }",
    ]
    assert collect_decoded_replies(spark, replies) == [
        "no_reply",
        "no_payload",
        "no_situation",
        [],
    ]


def test_decodes_long_reply_without_truncation(spark):
    names = [f"p'{n}\\" for n in range(5000)] + ["x\\" * 100_000]
    payload = {"player": names, "stage": [None] * len(names), "seat": names}
    assert collect_decoded_replies(
        spark, ["word " * 100_000 + REPLY_PREFIX + repr(payload)]
    ) == [[(name, None, name) for name in names]]


_text_strategy = st.text("ab'\"\\,[]{}: $é\N{PLAYING CARD BACK}") | st.sampled_from(
    ["None", "null", "player", "seat"]
)
_entry_strategy = st.tuples(
    _text_strategy, st.none() | _text_strategy, st.none() | _text_strategy
)
_entries_strategy = st.lists(
    _entry_strategy, max_size=4, unique_by=lambda entry: entry[0]
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(_entries_strategy, min_size=25, max_size=40))
def test_map_and_columnar_payloads_round_trip_through_repr_and_json(spark, entry_lists):
    replies = []
    for entries in entry_lists:
        by_column = {
            name: [entry[index] for entry in entries]
            for index, name in enumerate(ENTRY_FIELDS)
        }
        by_name = {
            player: {"game_phase": stage, "table_position": seat}
            for player, stage, seat in entries
        }
        replies += [
            f"{REPLY_PREFIX}{{ {serialize(payload)[1:]}"
            for payload in (by_column, by_name)
            for serialize in (repr, json.dumps)
        ]
    assert collect_decoded_replies(spark, replies) == [
        entries for entries in entry_lists for _ in range(4)
    ]


def test_strict_mode_raises_on_malformed_reply(spark, out):
    replies_df = table(spark, [{"reply_id": 4, "reply": "No."}], schemas.MODEL_REPLIES)
    with pytest.raises(RejectedRecordError, match="reply 4 is unreadable: no_payload"):
        store_reply_players(replies_df, out, strict=True)
