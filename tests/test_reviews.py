"""Test model reviews of logged hands. The hands and model responses are synthetic."""

import hashlib
import json
import uuid
from collections import defaultdict

from feltwork import schemas
from feltwork.functions.poker import ACTION_VERBS
from feltwork.operators.inference import Assistant
from feltwork.plans.profiles import build_stages_reached
from feltwork.plans.reviews import review_log_folder
from feltwork.queries import coaching, hands, profiles
from feltwork.sources.catalog import read_template
from tests.builders import SIMPLE_HAND, action, table
from tests.compare import assert_rows_equal


def test_reviews_every_hero_response_in_logged_hands(spark, small_dir):
    seats = {}
    player_stats = defaultdict(lambda: (0, 0, 0))
    moves_by_hand = defaultdict(list)
    expected = []
    for row in sorted(hands.parse_rosters(spark, small_dir).collect()):
        seats.setdefault((row.hand_id, row.player), row.seat)
    for row in profiles.stages_reached(spark, small_dir).collect():
        counts = zip(
            player_stats[row.player, row.seat],
            (row.stage_reached, row.n_raises, row.hands_won),
        )
        player_stats[row.player, row.seat] = tuple(map(sum, counts))
    template = read_template(spark, small_dir, "stats_advice")
    for move in sorted(
        hands.replay_decisions(spark, small_dir).collect(), key=lambda row: row.line_no
    ):
        opponent_moves = [
            prior
            for prior in moves_by_hand[move.hand_id]
            if prior.player != move.player and prior.verb != "folds"
        ]
        moves_by_hand[move.hand_id].append(move)
        if opponent_moves and move.hole_cards is not None:
            opponent_key = (
                opponent_moves[-1].player,
                seats[move.hand_id, opponent_moves[-1].player],
            )
            amounts_text = f"pot {move.pot:.2f}; stack {move.stack:.2f}; to call {move.to_call:.2f}"
            opponent_fields = (
                *opponent_key,
                opponent_moves[-1].verb,
                *player_stats[opponent_key],
            )
            template_vars = dict(
                zip(
                    ["player", "seat", "play", "n_plays", "n_raises", "n_wins"],
                    opponent_fields,
                )
            )
            template_vars |= {"hero": move.player, "stage": move.stage}
            prompt = template.replace(
                "{situation}",
                f"cards {move.hole_cards}; board {move.board or ''}; {amounts_text}",
            )
            digest = hashlib.md5(prompt.format(**template_vars).encode()).hexdigest()
            advised_verb = ACTION_VERBS[int(digest[0], 16) % 5]
            hero_fields = move.hand_id, move.line_no, move.player, move.stage, move.verb
            expected.append(
                (
                    *hero_fields,
                    *opponent_fields,
                    f"{digest} {advised_verb}",
                    advised_verb == move.verb,
                )
            )
    assert len(expected) > 100
    assert_rows_equal(coaching.review_logged_hands(spark, small_dir), expected)


def test_keeps_failed_reviews_and_retries_only_failures_on_rerun(
    spark, tmp_path, raw, out
):
    def fake_client(call):
        prompt = json.loads(call["request"])["messages"][0]["content"][0]["text"]
        (tmp_path / f"{uuid.uuid4()}.prompt").write_text(prompt)
        if prompt.startswith("river"):
            raise TimeoutError
        return "A good player Calls.\n"

    (raw / "a").write_text(
        SIMPLE_HAND.replace("birch: bets $1.60", "birch: checks\nbirch: bets $1.60")
    )
    build_stages_reached(
        table(spark, [action(1, "elm", action="raises")], schemas.ACTION_LOG), out
    )
    for _ in range(2):
        reviews_df = review_log_folder(
            spark,
            raw,
            Assistant(lambda: fake_client),
            out,
            out,
            "{stage} {play} {situation}",
        )
    assert_rows_equal(
        reviews_df.select("hero", "opponent", "seat", "n_raises").distinct(),
        [("birch", "elm", "BTN", 1)],
    )
    assert reviews_df.orderBy("line_no").select(
        "stage", "verb", "play", "agrees", "error"
    ).collect() == [
        ("preflop", "calls", "raises", True, None),
        ("flop", "checks", "raises", False, None),
        ("flop", "raises", "bets", False, None),
        ("turn", "checks", "calls", False, None),
        ("turn", "bets", "calls", False, None),
        ("river", "bets", "calls", None, "model_failed"),
    ]
    prompts = sorted(
        prompt_file.read_text() for prompt_file in tmp_path.glob("*.prompt")
    )
    assert [prompt.split()[0] for prompt in prompts] == [
        "flop",
        "flop",
        "preflop",
        "river",
        "river",
        "turn",
    ]
    assert (
        prompts[2]
        == "preflop raises cards Jh Th; board ; pot 0.45; stack 7.05; to call 0.20"
    )
