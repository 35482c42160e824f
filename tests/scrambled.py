"""Generate a full set of small random tables, using few distinct values to force nulls, ties, duplicates and near matches.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq

from feltwork.functions.poker import POSITIONS, STREETS
from feltwork.sources import catalog
from tests.builders import action, make_arrow_table, at, box, make_detection, make_frame

PLAYER_NAMES = [
    "ash",
    "ash",
    "ash",
    "Ash",
    "ashh",
    "elm",
    "fir: tree",
    "o'ak",
    "{seat}",
    "yew\N{PLAYING CARD BACK}",
    "é",
    "",
]
MISREAD_NAMES = [" ASH ", "asx", "sh", "yew", "elmo", "e", "zzz"]
PLAYER_ACTIONS = [
    *(
        "folds",
        "checks",
        "calls $0.02",
        "calls $1",
        "bets $0.05",
        "bets $3",
        "bets $0.125",
        "bets $",
    ),
    *(
        "raises $0.75 to $1.25",
        "raises $2 to $3.25",
        "raises $1 to $4",
        "folds\t",
        "he raises, she folds $0.40",
    ),
    *(
        "posts big blind $0.02",
        "posts small blind $1",
        "shows [Ks 9d]",
        "shows [2c Ac] (x)",
        "shows [Qh Qd]",
        "mucks",
    ),
]
STAGE_MARKERS = [
    "HOLE CARDS",
    "FLOP",
    "FLOP",
    "TURN",
    "RIVER",
    "SHOWDOWN",
    "SHOWDOWN",
    "SHOW DOWN",
    "SUMMARY",
]
PROMPT_TEMPLATES = {
    "quick_advice": "Help {hero}, 100% \\ {hero}!",
    "describe_table": "Not {hero}: {'player': [...]}",
    "spot_question": "{hero}|{player}|{stage}|{seat}|{play}|{player} {} {{hero}}",
    "stats_advice": "{hero} {player} {stage} {seat} {play}\n{n_plays} {n_raises} {n_wins} {situation}",
    "opponent_advice": "{hero} {player} {stage} {seat}\n{n_plays} {n_raises} {n_wins} {situation}",
}


def _generate_timestamp(rng: Random) -> str:
    timestamp = at(
        rng.choice([0, 0, 0, 86_400 * 6, 86_400 * 7])
        + 300 * rng.randrange(30)
        + rng.choice([0, 0, 1])
    )
    formatted = f"{timestamp:%Y/%m/%d} {timestamp.hour}:{timestamp:%M:%S}{rng.choice(['', ' ET'])}"
    return rng.choice(
        [formatted] * 12 + ["2025/02/30 10:00:00", "2025/01/01 10:00:60", "soon"]
    )


def _generate_log_line(rng: Random) -> str:
    name = rng.choice(PLAYER_NAMES)
    return rng.choice(
        [
            *[f"{name}: {rng.choice(PLAYER_ACTIONS)}"] * 6,
            *[
                f"Seat {rng.randint(1, 9)}: {name} (${rng.choice(['2', '0.10', '7.555'])} in chips)"
            ]
            * 3,
            *[f"*** {rng.choice(STAGE_MARKERS)} ***{rng.choice(['', ' [a: b]'])}"] * 3,
            *[f"{name} collected ${rng.choice(['1', '0.16', '0.005', '0'])} from pot"]
            * 2,
            f"{name}: elm collected $0.05 today",
            f"Uncalled bet ($0.12) returned to {name}{rng.choice(['', '', ' '])}",
            f"Total pot ${rng.choice(['1', '0.16', '0'])} | Rake $0",
            f"Seat 2: {name} collected $1 (x)",
            rng.choice(["", " *** FLOP ***", ": ", "a\N{LINE SEPARATOR}b: c\x85"]),
        ]
    )


def _generate_log_file(rng: Random) -> str:
    hands = []
    for _ in range(rng.randrange(6)):
        header = (
            f"PokerStars Hand #{rng.choice(['', '0'])}{rng.randrange(45, 70)}: ($0.01/$0.02) - {_generate_timestamp(rng)}\n"
            f"Table '{rng.choice('AB')}' Seat #{rng.randint(1, 9)}"
        )
        header = header.replace(
            rng.choice(["Hand #", "($", " - ", "'", "Seat #", "\n", *"~" * 30]), ""
        )
        hands.append(
            "\n".join(
                [
                    header,
                    *(
                        _generate_log_line(rng)
                        for _ in range(rng.choice([0, 3, 25, 40]))
                    ),
                ]
            )
        )
    text = "".join(
        hand_text + rng.choice(["\n" * 2, "\n" * 3, "\n" * 3, "\n" * 7, "\xa0\n\n\n\t"])
        for hand_text in hands
    )
    return rng.choice(["", "\N{BYTE ORDER MARK}", " \n"]) + text.replace(
        "\n", rng.choice(["\n", "\r\n", "\r"])
    )


def _generate_actions(rng: Random) -> list[dict]:
    rows = []
    for hand_id in range(60):
        header = {
            "date_time": _generate_timestamp(rng),
            "stakes_bb": rng.choice(["0.02", "0.02", "10", "0", "x"]),
        }
        for _ in range(rng.choice([2, 10, 40])):
            winner = rng.choice([None] * 9 + ["ash"])
            overrides = rng.choice(
                [{}] * 15
                + [
                    {"date_time": _generate_timestamp(rng)},
                    {"table_name": "Other"},
                    {"stakes_bb": "0.01"},
                ]
            )
            row = action(
                hand_id,
                rng.choice([*PLAYER_NAMES, None, f"guest{hand_id // 2}"]),
                seat=rng.choice(["BTN", "BTN", "BTN", "SB", "CO", None]),
                chips_inicial=rng.choice([2.0, 2.0, 3.005, None]),
                chips=rng.choice([2.0, 1.9, -0.5, None]),
                stage=rng.choice(
                    [
                        *STREETS,
                        "preflop",
                        "preflop",
                        "flop",
                        "showdown",
                        "showdown",
                        "summary",
                    ]
                ),
                sequential_number=rng.randint(1, 6),
                action=None if winner else rng.choice(PLAYER_ACTIONS),
                winner=winner,
                chips_won=rng.choice(
                    [0.0, 0.3, 1.5] if winner else [None] * 30 + [1.0, -1.0]
                ),
                **{**header, **overrides},
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_reply(rng: Random) -> str | None:
    players = [
        rng.choice([*PLAYER_NAMES, None, *MISREAD_NAMES])
        for _ in range(rng.randrange(5))
    ]
    stages = [rng.choice([*STREETS, "preflop", "Flop", None]) for _ in players]
    seats = [rng.choice([*POSITIONS[:2], "BTN", "BTN", "CO", None]) for _ in players]
    by_column = {
        "player": players,
        "stage": stages,
        "seat": seats + rng.choice([[]] * 8 + [["BB"], [5]]),
        "pot": 3,
    }
    entries = zip(players, stages, seats)
    by_name = {
        str(name): {"game_phase": stage, "table_position": seat}
        for name, stage, seat in entries
    }
    serialize = rng.choice(
        [repr, json.dumps, lambda value: json.dumps(value, indent=1)]
    )
    payload = serialize(rng.choice([by_column, by_name]))
    valid_reply = f"Pot {rng.randrange(3)} {{hero}}\nplayer_info = {payload}{rng.choice(['', ' done'])}"
    return rng.choice(
        [valid_reply] * 12
        + [
            None,
            "No.",
            f"player_info = {payload}",
            valid_reply[:-9],
            valid_reply + " }",
        ]
    )


def _boxes(rng: Random) -> list[dict] | None:
    x1 = rng.choice([1.25, 2.0, 40.1] * 5 + [None, math.nan, math.inf])
    target = box(13, x1, 3.5, 300.0, 200.5, conf=rng.choice([0.5, 0.9, None, math.nan]))
    return rng.choice(
        [
            None,
            [],
            [],
            [target],
            [box(0), target, box(13)],
            [box(None), None],
            [box(62)] * 6,
        ]
    )


def _generate_frames(rng: Random) -> list[dict]:
    rows = []
    for stream_id, n_frames in enumerate([120, 9, 1, 14]):
        for frame_no in range(n_frames):
            image = np.full(
                (rng.choice([12, 12, 14]), 16, 3), rng.randrange(200), np.uint8
            )
            for channel in rng.choice([[1], [1], [1, 0], [], [], [0, 2], [1, 1]]):
                y, x = rng.randrange(10), rng.randrange(14)
                fill_colour = np.eye(3)[channel] * rng.choice([40, 41, 255])
                image[y : y + rng.randint(1, 6), x : x + rng.randint(1, 8)] = (
                    fill_colour
                )
            crop_coords = [
                rng.choice([-2.5, 0.5, 1.5]),
                rng.choice([0.0, 3.49]),
                rng.choice([9.0, 20.5]),
                13.0,
            ]
            crop_coords[rng.randrange(4)] = rng.choice(
                [1.0, 6.5, 6.5, None, math.nan, 9000.0, -1e300]
            )
            crop = rng.choice([None, dict(zip(["x1", "y1", "x2", "y2"], crop_coords))])
            with_alpha = {
                "channels": 4,
                "pixels": np.dstack([image[:, :, ::-1], image[:, :, :1]]).tobytes(),
            }
            overrides = rng.choice(
                [{}] * 9 + [with_alpha] * 3 + [{"pixels": None}, {"height": 0}]
            )
            rows += [
                make_frame(stream_id, 3 * frame_no, image, crop=crop, **overrides)
            ] * rng.choice([1, 1, 2])
    return rows


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 5)


def tables(seed: int) -> dict[catalog.TableSpec, list[dict]]:
    rng = Random(seed)
    files = [
        {
            "path": f"{rng.choice(['', '_', 'a '])}{n}.log",
            "modified": at(n % 3),
            "text": _generate_log_file(rng),
        }
        for n in range(24)
    ]
    paths = [file["path"] for file in files[:8]] + ["new", "newer"]
    updates = [
        {
            "update_id": n,
            "path": rng.choice(paths),
            "modified": at(rng.randrange(3)),
            "text": rng.choice([None, _generate_log_file(rng)]),
        }
        for n in range(16)
    ]
    manifest = [
        {
            "path": file["path"],
            "length": rng.choice([len(file["text"].encode())] * 4 + [None, 1]),
            "modified": at(0.5),
        }
        for file in files[4:]
    ]
    screenshots = [
        {
            "snapshot_id": n,
            "path": f"shot:{n}{rng.choice(['.png'] * 6 + ['.PNG', '.png.tmp'])}",
            "hero": rng.choice(["ash", "ash", "{seat}", None]),
            "taken_at": at(
                300 * rng.randrange(30) + rng.choice([0, 0.5, 180, 180.5, 181])
            ),
            "content": rng.choice([b"", b"same", rng.randbytes(200)]),
        }
        for n in range(50)
    ]
    replies = [
        {
            "reply_id": n,
            "snapshot_id": rng.randrange(55),
            "received_at": at(3540 + 30 * rng.randrange(6)),
            "reply": _generate_reply(rng),
        }
        for n in range(110)
    ]
    requests = [
        {
            "request_id": n,
            "snapshot_id": rng.choice([None, *range(55)]),
            "asked_at": at(
                rng.choice([3600, 3599.5, 3750, 300 * rng.randrange(30), 86_400 * 8])
            ),
            "hero": rng.choice(["ash"] * 9 + [None]),
            "player": rng.choice([*PLAYER_NAMES, None]),
            "stage": rng.choice([*STREETS, *STREETS, None]),
            "seat": rng.choice(["BTN"] * 6 + ["SB", "CO", None]),
            "play": rng.choice(["call", "$1 \\{hero}", "", "raise", "bet", None]),
        }
        for n in range(80)
    ]
    detections = [
        make_detection(
            stream_id, 2 * n, _boxes(rng), received=2 * n + rng.choice([0, 0, 0, 2, 9])
        )
        for stream_id, n_frames in enumerate([200, 30, 1, 7])
        for n in range(n_frames)
    ]
    return {
        catalog.HAND_LOGS: files,
        catalog.LOG_UPDATES: _add_duplicates(rng, updates),
        catalog.LOG_MANIFEST: [*manifest, {"path": "gone"}],
        catalog.ACTION_LOG: _generate_actions(rng),
        catalog.SCREENSHOTS: screenshots,
        catalog.MODEL_REPLIES: _add_duplicates(rng, replies),
        catalog.ADVICE_REQUESTS: _add_duplicates(rng, requests),
        catalog.PROMPT_TEMPLATES: [
            {"template_name": name, "template": text}
            for name, text in PROMPT_TEMPLATES.items()
        ],
        catalog.CAPTURE_STREAMS: [
            {"stream_id": n, "screen_width": 800 + n, "screen_height": 600}
            for n in (0, 3, 9)
        ],
        catalog.FRAME_DETECTIONS: _add_duplicates(rng, detections),
        catalog.SCREEN_FRAMES: _generate_frames(rng),
    }


def write_random_tables(output_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write the tables to ``output_dir`` as Parquet. If ``empty``, only the prompt templates table has rows."""
    for spec, rows in tables(seed).items():
        output_rows = [] if empty and spec is not catalog.PROMPT_TEMPLATES else rows
        Random(seed).shuffle(output_rows)
        pq.write_table(
            make_arrow_table(output_rows, spec.schema),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)
