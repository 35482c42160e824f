"""Schemas for input tables and for the tables that jobs persist between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feltwork.errors import SchemaError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def enforce_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the columns of ``schema`` in order, or raise a ``SchemaError`` that lists every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{name} does not have its declared schema: {'; '.join(mismatches)}"
        )
    return df if df.columns == schema.names else df.select(*schema.names)


HAND_LOGS = build_schema(path=STRING, modified=TIMESTAMP, text=STRING)
LOG_UPDATES = build_schema(build_schema(update_id=LONG), HAND_LOGS)
LOG_MANIFEST = build_schema(path=STRING, length=LONG, modified=TIMESTAMP)
REJECTED_HANDS = build_schema(path=STRING, hand_no=INT, reason=STRING, hand_text=STRING)

HEADER = build_schema(
    hand_id=STRING,
    stakes_sb=STRING,
    stakes_bb=STRING,
    date_time=STRING,
    table_name=STRING,
    button_seat=STRING,
)
ACTION_LOG = build_schema(
    HEADER,
    seat=STRING,
    player=STRING,
    chips_inicial=DOUBLE,
    chips=DOUBLE,
    stage=STRING,
    pot=DOUBLE,
    sequential_number=LONG,
    hand=STRING,
    action=STRING,
    winner=STRING,
    chips_won=DOUBLE,
)
SOURCED_LOG = build_schema(
    build_schema(path=STRING, hand_no=INT, row_no=INT), ACTION_LOG
)

STAGES_REACHED = build_schema(
    player=STRING,
    max_stage=STRING,
    seat=STRING,
    stage_reached=LONG,
    hands_won=LONG,
    hands_lost=LONG,
    hands_null=LONG,
    hands_folds=LONG,
    n_checks=LONG,
    n_calls=LONG,
    n_bets=LONG,
    n_raises=LONG,
)
BY_STAGE = build_schema(
    player=STRING,
    seat=STRING,
    stage=STRING,
    n_hands=LONG,
    n_folds=LONG,
    n_checks=LONG,
    n_calls=LONG,
    n_bets=LONG,
    n_raises=LONG,
    n_checks_won=LONG,
    n_calls_won=LONG,
    n_bets_won=LONG,
    n_raises_won=LONG,
    raises_per_hand=DOUBLE,
    per_raises_won=DOUBLE,
)

SCREENSHOTS = build_schema(
    snapshot_id=LONG, path=STRING, hero=STRING, taken_at=TIMESTAMP, content=BINARY
)
MODEL_REPLIES = build_schema(
    reply_id=LONG, snapshot_id=LONG, received_at=TIMESTAMP, reply=STRING
)
ADVICE_REQUESTS = build_schema(
    request_id=LONG,
    snapshot_id=LONG,
    asked_at=TIMESTAMP,
    hero=STRING,
    player=STRING,
    stage=STRING,
    seat=STRING,
    play=STRING,
)
PROMPT_TEMPLATES = build_schema(template_name=STRING, template=STRING)

FRAME_KEY = build_schema(stream_id=LONG, frame_no=LONG)
CORNERS = build_schema(x1=DOUBLE, y1=DOUBLE, x2=DOUBLE, y2=DOUBLE)
PIXEL_CORNERS = build_schema(x1=INT, y1=INT, x2=INT, y2=INT)
BOXES = ArrayType(build_schema(build_schema(cls=INT, conf=DOUBLE), CORNERS))
CAPTURE_STREAMS = build_schema(stream_id=LONG, screen_width=INT, screen_height=INT)
FRAME_DETECTIONS = build_schema(
    FRAME_KEY, captured_at=TIMESTAMP, received_at=TIMESTAMP, boxes=BOXES
)
SCREEN_FRAMES = build_schema(
    FRAME_KEY,
    height=INT,
    width=INT,
    channels=INT,
    pixels=BINARY,
    crop=CORNERS,
    has_table=INT,
)
TABLE_BOXES = build_schema(build_schema(label_id=LONG), FRAME_KEY, box=CORNERS)
REGIONS = build_schema(FRAME_KEY, build_schema(hit=BOOLEAN, misses=LONG), CORNERS)
PIXEL_REGIONS = build_schema(
    FRAME_KEY, build_schema(hit=BOOLEAN, misses=LONG), PIXEL_CORNERS
)
