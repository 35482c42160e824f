"""Builders for small test inputs. All hands, names and chat lines are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from feltwork import schemas

START_TIME = datetime(2025, 1, 31, 23, 0, tzinfo=timezone.utc)

SIMPLE_HAND = """\
PokerStars Hand #00000000001: Hold'em No Limit ($0.05/$0.10) - 2024/01/01 12:00:00
Table 'Plain' 6-max Seat #6 is the button
Seat 1: ash ($12.40 in chips)
Seat 2: birch ($7.15 in chips)
Seat 3: cedar ($10 in chips)
Seat 5: doum ($3.30 in chips)
Seat 6: elm ($15.75 in chips)
ash: posts small blind $0.05
birch: posts big blind $0.10
*** HOLE CARDS ***
Dealt to birch [Jh Th]
cedar: folds
elm: raises $0.20 to $0.30
ash: folds
birch: calls $0.20
*** FLOP *** [9h 8c 2d]
birch: checks
elm: bets $0.40
birch: raises $0.70 to $1.10
elm: calls $0.70
*** TURN *** [9h 8c 2d] [Qc]
birch: bets $1.60
elm: calls $1.60
*** RIVER *** [9h 8c 2d Qc] [5d]
birch: bets $2.50
elm: calls $2.50
*** SHOWDOWN ***
birch: shows [Jh Th]
elm: shows [Ac Ad]
birch collected $10.50 from pot
*** SUMMARY ***
Total pot $11.05 | Rake $0.55
Board [9h 8c 2d Qc 5d]"""

EDGE_CASE_HAND = """\
PokerStars Hand #00000000002: Hold'em No Limit ($0.25/$0.50) - 2024/01/01 12:05:00 ET
Table 'Edge' 9-max Seat #5 is the button
Seat 1: oak ($10 in chips)
Seat 5: red pine ($8.50 in chips)
Seat 7: yew ($6.25 in chips)
yew: posts small blind $0.25
oak: posts big blind $0.50
*** HOLE CARDS ***
red pine: raises $0.75 to $1.25
yew: calls $1
oak: raises $2 to $3.25
red pine: calls $2.00
yew: folds
*** FLOP *** [2c 7d Kh]
rail: nice: checks and calls $0.10
oak: bets $1.50
red pine: calls $1.50
*** SHOWDOWN ***
oak: shows [Ks Kd]
oak collected $6 from main pot
oak collected $4.25 from side pot
ghost collected $0.50 from pot
*** SUMMARY ***
Seat 1: oak won ($10.25)"""


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark, rows: list[dict], schema) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``schema``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def logs(spark, **texts: str) -> DataFrame:
    rows = [
        {"path": path, "modified": at(index), "text": text}
        for index, (path, text) in enumerate(texts.items())
    ]
    return table(spark, rows, schemas.HAND_LOGS)


def hand(
    hand_id: str,
    *body: str,
    time: str = "2024/01/01 12:00:00",
    table_name: str = "Plain",
) -> str:
    """Build a hand history with ash on the button and birch in the small blind."""
    header = [
        f"PokerStars Hand #{hand_id}: Hold'em No Limit ($0.01/$0.02) - {time}",
        f"Table '{table_name}' 6-max Seat #1 is the button",
        "Seat 1: ash ($2 in chips)",
        "Seat 2: birch ($2 in chips)",
    ]
    return "\n".join([*header, *body])


def action(hand_id, player: str | None, **overrides) -> dict:
    """Build a preflop action log row for a seated player, with ``overrides`` replacing the defaults."""
    header = {
        "stakes_sb": "0.01",
        "stakes_bb": "0.02",
        "date_time": "2025/01/01 12:00:00",
        "table_name": "Plain",
    }
    game_state = {
        "button_seat": "1",
        "seat": "BTN",
        "chips_inicial": 2.0,
        "chips": 2.0,
        "stage": "preflop",
        "pot": 0.0,
    }
    return {
        "hand_id": str(hand_id),
        "player": player,
        **header,
        **game_state,
        "sequential_number": 1,
        **overrides,
    }


def box(cls: int | None, x1=0.0, y1=0.0, x2=1.0, y2=1.0, conf=0.5) -> dict:
    return {"cls": cls, "conf": conf, "x1": x1, "y1": y1, "x2": x2, "y2": y2}


def make_detection(
    stream_id: int,
    frame_no: int,
    boxes: list[dict] | None,
    received: float | None = None,
) -> dict:
    timestamps = {
        "captured_at": at(frame_no),
        "received_at": at(frame_no if received is None else received),
    }
    return {"stream_id": stream_id, "frame_no": frame_no, **timestamps, "boxes": boxes}


def make_frame(stream_id: int, frame_no: int, image: np.ndarray, **overrides) -> dict:
    """Build a frame row from an RGB image, storing its pixels in BGR order."""
    shape = {"height": image.shape[0], "width": image.shape[1], "channels": 3}
    return {
        "stream_id": stream_id,
        "frame_no": frame_no,
        **shape,
        "pixels": image[:, :, ::-1].tobytes(),
        **overrides,
    }
