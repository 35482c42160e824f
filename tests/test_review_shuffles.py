"""Test that a review shuffles each hand once and includes only the lines it needs. All hands are synthetic."""

import hashlib
import re
from unittest import mock

import pytest

from feltwork import schemas
from feltwork.operators import replay
from feltwork.operators.hands import parse_accepted_hands
from feltwork.operators.replay import hero_response_moves
from feltwork.session import setting
from tests.builders import at, hand, logs, table
from tests.compare import assert_rows_equal

PLAY_LINES = ("Dealt to birch [Jh Th]", "ash: bets $1", "birch: calls $1")
SHUFFLE_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def collect_moves_and_shuffle_metrics(hands_df, capsys) -> tuple[list, list[str]]:
    """Return the hero's response moves, and the size and row count of each shuffle in their query plan."""
    with mock.patch.object(
        replay, "materialize", create=True, side_effect=lambda df: (df.collect(), df)[1]
    ):
        moves_df = hero_response_moves(hands_df)
    moves = moves_df.collect()
    moves_df.explain("formatted")
    return moves, re.findall(
        r"ShuffleQueryStage.*Statistics\((.*)\)", capsys.readouterr().out
    )


@pytest.mark.parametrize("megabytes", [0, 4])
def test_deduplicates_and_repartitions_hands_in_one_shuffle(
    spark, out, capsys, megabytes
):
    log_texts = {
        str(i): hand(str(i % 4), *PLAY_LINES, "-" * (megabytes << 17) + str(i))
        for i in range(8)
    }
    logs(spark, **log_texts).write.parquet(out, compression="none")
    with setting(spark, SHUFFLE_CONFIG_KEYS[0], 2):
        moves, shuffle_metrics = collect_moves_and_shuffle_metrics(
            parse_accepted_hands(spark.read.parquet(out)), capsys
        )
        assert [spark.conf.get(key) for key in SHUFFLE_CONFIG_KEYS] == ["2", "true"]
    assert sorted(move.hand_id for move in moves) == list("0123")
    assert len(shuffle_metrics) == 1


def test_drops_summaries_and_in_file_duplicates_before_shuffle(spark, capsys):
    padding = "".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(500))
    duplicate_hands = [
        hand("1", *PLAY_LINES, "*** SUMMARY ***", f"Seat 1: {padding} folded"),
        *[hand("1", *PLAY_LINES)] * 5000,
    ]
    moves, shuffle_metrics = collect_moves_and_shuffle_metrics(
        parse_accepted_hands(logs(spark, a="\n\n\n".join(duplicate_hands))), capsys
    )
    assert len(moves) == 1
    assert re.fullmatch(r"sizeInBytes=[\d.]+ B, rowCount=1", shuffle_metrics[0])


def test_uses_first_occurrence_of_each_hand_with_malformed_input(spark):
    # Deliberately malformed: cards dealt on the header line, a blank line, and a seat listed after the summary.
    body_lines = (
        "",
        "elm: bets $1",
        "Uncalled bet ($0.25) returned to elm",
        "Total pot $9",
        "birch: folds",
        "*** SUMMARY ***",
    )
    malformed_hand = "Dealt to birch [2c 2d] " + hand(
        "01", *body_lines, "Seat 3: elm ($5 in chips)"
    )
    duplicate_hand = hand("1", *PLAY_LINES[:2], "birch: raises $1 to $2")
    first_file_text = "\n\n\n".join(
        [hand("1", *PLAY_LINES), duplicate_hand, hand("2"), malformed_hand]
    )
    files = [
        ("b", duplicate_hand),
        ("a", first_file_text),
        ("a", first_file_text),
        ("c", None),
        ("d", ""),
        ("e", "a note"),
        ("f", hand("2", *PLAY_LINES)),
    ]
    rows = [{"path": path, "modified": at(0), "text": text} for path, text in files]
    moves_df = hero_response_moves(
        parse_accepted_hands(table(spark, rows, schemas.HAND_LOGS))
    )
    assert_rows_equal(
        moves_df.selectExpr(
            "hand_id",
            "line_no",
            "verb",
            "opponent",
            "seat",
            "double(pot)",
            "hole_cards",
        ),
        [
            ("1", 6, "calls", "ash", "BTN", 1.0, "Jh Th"),
            ("01", 8, "folds", "elm", "BB", 0.75, "2c 2d"),
        ],
    )
    assert hero_response_moves(parse_accepted_hands(logs(spark))).isEmpty()
