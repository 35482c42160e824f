"""Tests for joins of replies, requests and history against hand-computed results. Replies and names are synthetic."""

import hashlib
import json
from datetime import date

import pytest

from feltwork import schemas
from feltwork.models.chat import DigestModel
from feltwork.operators import lookups, names, profiles, replies
from feltwork.operators.inference import Assistant
from feltwork.plans import coaching
from feltwork.plans.profiles import build_stages_reached
from tests.builders import action, at, table
from tests.compare import assert_rows_equal


def reply(
    reply_id: int,
    snapshot_id: int,
    seconds: float,
    *entries: tuple,
    text: str | None = "",
) -> dict:
    player_info = {
        field: [entry[index] for entry in entries]
        for index, field in enumerate(("player", "stage", "seat"))
    }
    text = f"A table. player_info = {json.dumps(player_info)}" if text == "" else text
    return {
        "reply_id": reply_id,
        "snapshot_id": snapshot_id,
        "received_at": at(seconds),
        "reply": text,
    }


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def history(spark):
    """Return an action log where hands 9 and 10 start at second 0, hand 11 at second 1, and hand 12 has no valid time."""
    start_time = {"date_time": "2025/01/31 23:00:00"}
    rows = [action(9, "elm", action="raises", **start_time)] * 2 + [
        action(9, "elm", stage="showdown", winner="elm", chips_won=1.0, **start_time),
        action(9, "ash", seat="SB", action="folds", **start_time),
        action(10, "ash", seat="SB", action="folds", **start_time),
        action(
            11, "elm", stage="flop", action="checks", date_time="2025/01/31 23:00:01"
        ),
        action(
            12, "elm", seat="BB", stage="showdown", action="mucks", date_time="soon"
        ),
    ]
    return table(spark, rows, schemas.ACTION_LOG)


@pytest.fixture(scope="module")
def screenshots(spark):
    rows = [
        {"snapshot_id": n, "hero": "ash", "taken_at": at(seconds)}
        for n, seconds in [(1, 180), (2, 180.5), (4, -1)]
    ]
    return table(spark, rows, schemas.SCREENSHOTS)


@pytest.fixture(scope="module")
def answers(spark):
    """Return model replies that cover edge cases.

    Reply 2 wins a timestamp tie with reply 1, snapshot 2's latest reply failed, and snapshot 3 has no screenshot.
    """
    entries = [("elm", "preflop", "BTN")] * 2 + [
        ("elm", "river", "BB"),
        ("ash", "preflop", "UTG"),
        ("Elm", "flop", "CO"),
    ]
    rows = [
        reply(1, 1, 181, ("elm", "flop", "BTN")),
        *[reply(2, 1, 181, *entries)] * 2,
        reply(3, 2, 184.5, entries[0]),
    ]
    rows += [
        reply(4, 2, 3600, text=None),
        reply(5, 3, 0, ("ash", "preflop", "SB")),
        reply(6, 4, 9),
    ]
    return table(spark, rows, schemas.MODEL_REPLIES)


def test_lookup_stage_stats(history, screenshots, answers):
    result_df = lookups.lookup_stage_stats(
        profiles.by_stage(history), replies.snapshot_opponents(answers, screenshots)
    )
    stats_df = result_df.select(
        "snapshot_id", "player", "stage", "n_hands", "n_raises", "per_raises_won"
    )
    assert_rows_equal(
        stats_df, [(1, "elm", "preflop", 1, 2, 1), (3, "ash", "preflop", 2, 0, None)]
    )


def test_lookup_reach_stats(history, screenshots, answers):
    stages_reached_df = profiles.stages_reached(profiles.player_hand_facts(history))
    result_df = lookups.lookup_reach_stats(
        stages_reached_df, replies.snapshot_opponents(answers, screenshots)
    )
    assert_rows_equal(
        result_df.select(
            "snapshot_id", "player", "seat", "max_stage", "hands_won", "stage"
        ),
        [
            (1, "elm", "BTN", "preflop", 1, "preflop"),
            (1, "elm", "BTN", "flop", 0, "preflop"),
            (1, "elm", "BB", None, 0, "river"),
            (3, "ash", "SB", "preflop", 0, "preflop"),
        ],
    )


def test_advice_chains_two_model_calls_and_preserves_counts_on_error(
    spark, history, answers, out
):
    base_request = {
        "hero": "ash",
        "player": "elm",
        "stage": "flop",
        "seat": "BTN",
        "play": "bet",
        "snapshot_id": 1,
    }
    overrides = [
        {},
        {"play": None},
        {"snapshot_id": 2, "play": None},
        {"snapshot_id": 77, "seat": None},
    ]
    requests_df = table(
        spark,
        [
            {**base_request, "request_id": n, **override}
            for n, override in enumerate(overrides)
        ]
        * 2,
        schemas.ADVICE_REQUESTS,
    )
    build_stages_reached(history, out)
    advice_df = coaching.advise_with_stats(
        requests_df,
        answers,
        Assistant(DigestModel()),
        out,
        out,
        "{n_plays}/{n_wins} {situation}",
    )
    assert_rows_equal(
        advice_df.drop("snapshot_id", "player"),
        [
            (0, 2, 2, 1, md5("A table. "), md5(f"2/1 {md5('A table. ')}"), None),
            (1, 2, 2, 1, None, None, "null_slot"),
            (2, 2, 2, 1, None, None, "no_description"),
            (3, 0, 0, 0, None, None, "no_description"),
        ],
    )


def test_as_of_stats_include_hand_from_exactly_five_minutes_after_start(
    spark, history, many_slices
):
    cases = [("BTN", 299.5), ("BTN", 300), ("BTN", 301), ("BB", 9999), (None, 9999)]
    rows = [
        {"request_id": n, "player": "elm", "seat": seat, "asked_at": at(t)}
        for n, (seat, t) in enumerate(cases)
    ]
    result_df = lookups.opponent_stats_as_of(
        table(spark, rows * 2, schemas.ADVICE_REQUESTS), history
    )
    stats_df = result_df.selectExpr(
        "* EXCEPT (last_played_at)",
        f"unix_seconds(last_played_at) - {int(at(0).timestamp())}",
    )
    assert_rows_equal(
        stats_df,
        [
            (0, 0, 0, 0, None),
            (1, 1, 2, 1, 0),
            (2, 2, 2, 1, 1),
            (3, 0, 0, 0, None),
            (4, 0, 0, 0, None),
        ],
    )


def test_screenshot_matches_lexicographically_largest_hand_id_within_180_seconds(
    history, screenshots, answers
):
    assert_rows_equal(
        lookups.align_screenshots_to_hands(screenshots, answers, history),
        [
            (1, "9", 180, 3, 2, 1),
            (2, None, None, 0, None, None),
            (4, None, None, 0, None, None),
        ],
    )


def test_fuzzy_name_matches_rank_by_edit_distance_then_hand_count_then_name(spark):
    known_names = ["Oak", "oak", "oaks", "oaks", "yew🂠", "É"]
    history_df = table(
        spark,
        [
            *(action(n, name) for n, name in enumerate(known_names)),
            action(9, "fir", seat=None),
        ],
        schemas.ACTION_LOG,
    )
    reply_row = reply(
        1,
        1,
        0,
        *(
            (name, None, None)
            for name in ["oak", " OAK ", "oakz", "yew", "é", "fir", "aok", None]
        ),
    )
    entries_df = replies.explode_reply_players(
        replies.decode_replies(table(spark, [reply_row], schemas.MODEL_REPLIES))
    )
    assert_rows_equal(
        names.match_misread_names(entries_df, history_df),
        [
            (" OAK ", "Oak", 0, 3),
            ("oakz", "oaks", 1, 3),
            ("yew", "yew🂠", 1, 1),
            ("é", "É", 1, 1),
            ("fir", None, None, 0),
            ("aok", None, None, 0),
        ],
    )


def test_reply_quality_interpolates_median_latency_and_splits_days_at_midnight(
    screenshots, answers
):
    assert_rows_equal(
        replies.reply_quality_by_day(answers, screenshots),
        [
            (date(2025, 1, 31), "readable", 5, 1, 2, 2.5),
            (date(2025, 2, 1), "no_reply", 1, 1, 0, 3419.5),
        ],
    )
