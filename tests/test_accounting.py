"""Test accounting and card evaluation from raw log lines against hand-computed values and a plain Python replay."""

import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from feltwork.functions.poker import RANKS, STREETS, ACTION_VERBS
from feltwork.functions.showdown import SUITS, parse_card_mask, strength
from feltwork.operators.accounting import (
    audit_amounts,
    reconcile_pots,
    true_net_results,
)
from feltwork.operators.equity import showdown_equity
from feltwork.operators.hands import parse_accepted_hands, deduplicate_hands
from feltwork.operators.lines import explode_staged_lines
from feltwork.operators.replay import replay_decisions
from feltwork.sources.catalog import HAND_LOGS
from tests.builders import SIMPLE_HAND, hand, logs
from tests.compare import assert_rows_equal

CARDS = [rank + suit for rank in RANKS for suit in SUITS]


def round_to_cents(amount: str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def replay_hand(hand_id: str, text: str) -> list[tuple]:
    amount_pattern = r"\$(\d+(?:\.\d+)?)"
    body = list(enumerate(text.split("\n")))[2:]
    seats = [
        re.search(rf"Seat \d+: (.+) \({amount_pattern} in chips\)", line)
        for _, line in body
        if line.startswith("Seat ")
    ]
    stacks = {seat[1]: round_to_cents(seat[2]) for seat in reversed(seats) if seat}
    stage = "preflop"
    pot = 0
    board = None
    hole_cards = {}
    bets_by_stage = defaultdict(Counter)
    rows = []
    for line_no, line in body:
        if marker := re.match(
            r"\*\*\* (HOLE CARDS|FLOP|TURN|RIVER|SHOWDOWN|SUMMARY) \*\*\*", line
        ):
            stage = marker[1].lower().replace("hole cards", "preflop")
            board = (
                " ".join(re.findall(r"\[(.*?)\]", line)) or None
                if stage in STREETS[1:]
                else board
            )
        elif (
            not line.startswith("Seat ")
            and (action_match := re.match("(.+): (.+)", line))
            and action_match[1] in stacks
        ):
            name, street_bets, verb = (
                action_match[1],
                bets_by_stage[stage],
                action_match[2].split(" ")[0],
            )
            if stage in STREETS and verb in ACTION_VERBS:
                to_call = max(
                    min(
                        max(street_bets.values(), default=0) - street_bets[name],
                        stacks[name],
                    ),
                    0,
                )
                pot_odds = (
                    float(to_call / (pot + to_call))
                    if to_call > 0 and pot > 0
                    else None
                )
                rows.append(
                    (
                        hand_id,
                        line_no,
                        stage,
                        name,
                        verb,
                        pot,
                        stacks[name],
                        to_call,
                        pot_odds,
                        board,
                        hole_cards.get(name),
                    )
                )
            bet_match = re.match(
                rf"(?:posts small blind|posts big blind|calls|bets) {amount_pattern}",
                action_match[2],
            )
            if stage in STREETS and (
                bet_match
                or (
                    raise_match := re.match(
                        rf"raises {amount_pattern} to {amount_pattern}", action_match[2]
                    )
                )
            ):
                delta = (
                    round_to_cents(bet_match[1])
                    if bet_match
                    else round_to_cents(raise_match[2]) - street_bets[name]
                )
                pot, street_bets[name], stacks[name] = (
                    pot + delta,
                    street_bets[name] + delta,
                    stacks[name] - delta,
                )
        if (
            refund := re.fullmatch(
                rf"Uncalled bet \({amount_pattern}\) returned to (.+)", line
            )
        ) and refund[2] in stacks:
            pot, stacks[refund[2]] = pot - round_to_cents(refund[1]), stacks[
                refund[2]
            ] + round_to_cents(refund[1])
        hole_cards |= {
            name: dealt[1]
            for name in stacks
            if (dealt := re.match(rf"Dealt to {re.escape(name)} \[(.*?)\]", line))
        }
    return rows


def best_five(cards: list[str]) -> tuple:
    def score_hand(five_cards: tuple[str, ...]) -> tuple:
        counts, ranks = zip(
            *sorted(
                (
                    (n, r)
                    for r, n in Counter(
                        RANKS.index(card[0]) for card in five_cards
                    ).items()
                ),
                reverse=True,
            )
        )
        ranks = (3, 2, 1, 0, -1) if ranks == (12, 3, 2, 1, 0) else ranks
        is_straight = len(ranks) == 5 and ranks[0] - ranks[4] == 4
        is_flush = len({card[1] for card in five_cards}) == 1
        return (
            (5,)
            if is_straight and is_flush
            else (3, 1, 3) if is_flush else (3, 1, 2) if is_straight else counts
        ), ranks

    return max(map(score_hand, combinations(cards, 5)))


def test_reconcile_pots_rounds_each_amount_and_uses_first_summary(spark):
    def make_summary(*totals: str) -> list[str]:
        return [
            "*** SUMMARY ***",
            *(f"Total pot ${total} | Rake $0" for total in totals),
        ]

    half_cent_lines = [
        "*** SHOWDOWN ***",
        "ash collected $0.005 from pot",
        "ghost collected $0.005 from pot",
    ]
    hands = [
        hand("2", *half_cent_lines, *make_summary("0.01", "0.02")),
        hand("3", *make_summary("1")),
        hand("4", *make_summary("0")),
    ]
    text = "\n\n\n".join(
        [SIMPLE_HAND, *hands, hand("5", *half_cent_lines, "Total pot $0.02 | Rake $0")]
    )
    pots_df = reconcile_pots(
        explode_staged_lines(parse_accepted_hands(logs(spark, a=text)))
    )
    assert_rows_equal(
        pots_df.selectExpr("hand_no", "double(collected)", "double(gap)", "status"),
        [
            (0, 10.5, 0, "balanced"),
            (1, 0.02, -0.01, "unbalanced"),
            (2, 0, 1, "no_winner"),
            (3, 0, 0, "balanced"),
            (4, 0.02, None, "no_summary"),
        ],
    )


def test_replay_returns_game_state_before_each_flop_action(spark):
    flop_df = replay_decisions(
        parse_accepted_hands(logs(spark, a=SIMPLE_HAND, copy=SIMPLE_HAND))
    ).filter("stage = 'flop'")
    assert_rows_equal(
        flop_df.selectExpr(
            "verb",
            "double(pot)",
            "double(stack)",
            "double(to_call)",
            "pot_odds",
            "board",
            "hole_cards",
        ),
        [
            ("checks", 0.65, 6.85, 0, None, "9h 8c 2d", "Jh Th"),
            ("bets", 0.65, 15.45, 0, None, "9h 8c 2d", None),
            ("raises", 1.05, 6.85, 0.40, 0.40 / 1.45, "9h 8c 2d", "Jh Th"),
            ("calls", 2.15, 15.05, 0.70, 0.70 / 2.85, "9h 8c 2d", None),
        ],
    )


@pytest.mark.parametrize("folder", ["small_dir", "scrambled_dir"])
def test_replay_matches_reference_implementation(spark, request, folder):
    bracketed_name_lines = [
        "Dealt to a [b] [2c 2d] [x]",
        "ash: bets $9",
        "a [b]: calls $1",
        "ash: raises $1 to $0.50",
        "birch: folds",
    ]
    edge_case_hand = hand(
        "77777",
        *bracketed_name_lines,
        "Uncalled bet ($5) returned to ash",
        "ash: checks",
        "Seat 3: a [b] ($3 in chips)",
    )
    hands_df = parse_accepted_hands(
        HAND_LOGS.read(spark, request.getfixturevalue(folder)).unionByName(
            logs(spark, odd=edge_case_hand)
        )
    )
    expected = [
        row
        for hand_row in deduplicate_hands(hands_df).collect()
        for row in replay_hand(hand_row.hand_id, hand_row.hand_text)
    ]
    assert_rows_equal(replay_decisions(hands_df), expected)


def test_strength_matches_best_five_card_ranking():
    rng = random.Random(0)
    decks = [
        CARDS,
        CARDS[:16] + CARDS[-4:],
        CARDS[-24:],
        [card for card in CARDS if card[1] in "cd"],
    ]
    hands = [rng.sample(deck, 7) for deck in decks for _ in range(1000)]
    score_pairs = sorted(
        set(
            zip(
                map(best_five, hands),
                strength(
                    np.array([parse_card_mask(" ".join(cards)) for cards in hands])
                ),
            )
        )
    )
    assert all(
        weaker[0] < stronger[0] and weaker[1] < stronger[1]
        for weaker, stronger in zip(score_pairs, score_pairs[1:])
    )
    assert len({score[0] for score, _ in score_pairs}) == 9


def test_showdown_equity_by_street(spark):
    def make_showdown_hand(hand_id: str, board: str, *show_lines: str) -> str:
        return hand(
            hand_id,
            "*** SHOWDOWN ***",
            *show_lines,
            "*** SUMMARY ***",
            f"Board [{board}]",
        )

    def compute_flop_equity() -> float:
        runouts = combinations(
            sorted(set(CARDS) - {"Jh", "Th", "Ac", "Ad", "9h", "8c", "2d"}), 2
        )
        scores = [
            [
                best_five([*cards, "9h", "8c", "2d", *runout])
                for cards in (["Jh", "Th"], ["Ac", "Ad"])
            ]
            for runout in runouts
        ]
        return np.mean([(draw > aces) + (draw == aces) / 2 for draw, aces in scores])

    split_pot_hand = make_showdown_hand(
        "2",
        "As Ks Qs Js Ts",
        "ash: shows [2c 3d]",
        "ash: shows [As Ad]",
        "rail: shows [2d 3c] (a flush)",
    )
    invalid_hands = [
        make_showdown_hand("3", "As Ks Qs Js Ts", "ash: shows [2c 3d]"),
        split_pot_hand.replace("#2", "#4").replace("2d 3c", "2d Ts"),
    ]
    actual = showdown_equity(
        parse_accepted_hands(
            logs(spark, a="\n\n\n".join([SIMPLE_HAND, split_pot_hand, *invalid_hands]))
        )
    ).collect()
    flop_equity = compute_flop_equity()
    expected_postflop = [
        ("birch", flop_equity, 1, 1),
        ("elm", 1 - flop_equity, 0, 0),
        ("ash", 0.5, 0.5, 0.5),
        ("rail", 0.5, 0.5, 0.5),
    ]
    assert_rows_equal([(row.player, *row[-3:]) for row in actual], expected_postflop)
    preflop_equity = {row.player: row.equity_preflop for row in actual}
    assert preflop_equity == pytest.approx(
        {"birch": 0.217, "elm": 0.783, "ash": 0.5, "rail": 0.5}, abs=0.012
    )


def test_amount_overflow_is_reported_without_affecting_other_hands(spark):
    # The amounts are deliberately corrupt: one cent above the largest representable value.
    oversized = f"${10**16}"
    max_amount = Decimal(10**16) - Decimal("0.01")
    showdown_marker = "*** SHOWDOWN ***"
    bodies = {
        "1": [f'birch: said, "{oversized}"'],
        "2": [
            f"birch: raises $1 to {oversized}",
            "*** SUMMARY ***",
            f"Total pot {oversized} | Rake $0",
        ],
        "3": [showdown_marker, f"birch collected {oversized} from pot"],
        "4": [f"Seat 3: cedar ({oversized} in chips)", "cedar: folds"],
        "5": [f"birch: calls ${max_amount}"],
    }
    hands_df = parse_accepted_hands(
        logs(
            spark,
            **{
                hand_id: hand(hand_id, "ash: bets $1", *body)
                for hand_id, body in bodies.items()
            },
        )
    )
    assert_rows_equal(
        audit_amounts(hands_df).drop("path", "hand_no"),
        [
            ("1", 3, 2, 0, None, True, True),
            ("2", 4, 2, 1, 5, False, False),
            ("3", 4, 2, 1, 6, False, True),
            ("4", 4, 2, 1, 5, True, False),
            ("5", 4, max_amount, 0, None, True, True),
        ],
    )
    expected_results = [("ash", 3, -3), ("birch", 3, -max_amount), ("cedar", 1, 0)]
    assert_rows_equal(
        true_net_results(hands_df).select("player", "n_hands", "net"), expected_results
    )
    assert sorted(row.hand_id for row in replay_decisions(hands_df).collect()) == [
        "1",
        "3",
        "5",
        "5",
    ]
    too_large_df = reconcile_pots(explode_staged_lines(hands_df)).filter(
        "status = 'too_large'"
    )
    assert_rows_equal(
        too_large_df.select("hand_id", "rake", "collected", "gap"),
        [("2", 0, 0, None), ("3", None, None, None)],
    )
    with pytest.raises(PySparkException, match="is too large"):
        replay_decisions(hands_df, strict=True).collect()
