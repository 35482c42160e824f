"""Track the card table's screen region across logged detections.

Box coordinates are relative to the current region, so the region's origin is the running sum of shifts since the table
was last lost, and the miss count is the running sum of misses since the last hit.

To parallelize very long streams, frames are grouped by frame number into bounded slices, which also deduplicates them.
A slice's effect on any tracker state (both miss count and origin) is aggregated into a summary equivalent to two steps.
Scanning those steps along the stream gives the state at each slice boundary, which is then used as the initial state
for that slice. The result is a single lazy plan that reads and shuffles the frames once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    when,
)

from feltwork.functions.times import seconds_between
from feltwork.models.detectors import TABLE_CLASS
from feltwork.operators.frames import FRAME_KEY_COLUMNS, has_corners, is_finite
from feltwork.operators.ordered import OrderedSequences
from feltwork.schemas import CAPTURE_STREAMS
from feltwork.sources.tables import create_local_df

# Padding in pixels applied to the box after a hit: the top-left offset, then the extra width and height.
LEAD, EXTRA_WIDTH, EXTRA_HEIGHT = 2, 3, 5

DEFAULT_SCREEN_SIZE = (1920, 1080)

STREAM_SEQUENCES = OrderedSequences(["stream_id"], ["frame_no"])

# Range of frame numbers per slice. Increase it if frame numbers are sparse, e.g. taken from a high-resolution clock.
FRAMES_PER_SLICE = 1 << 16

_MOTION_COLUMNS_SQL = "shift_x, shift_y, box_width, box_height"


@dataclass(frozen=True)
class Rules:
    """The class to track and the miss count at which the region resets to the full screen."""

    target_class: int = TABLE_CLASS
    max_misses: int = 5

    def __post_init__(self) -> None:
        if self.max_misses < 1:
            raise ValueError("max_misses must be at least 1")


def first_target_box(
    detections: DataFrame, target_class: int = TABLE_CLASS
) -> DataFrame:
    """Add a ``target`` column with the first box of ``target_class`` that has four finite corners, or null."""
    matching_boxes = F.filter(
        "boxes", lambda box: (box["cls"] == target_class) & has_corners(box)
    )
    return detections.withColumn("target", get(matching_boxes, 0))


def build_frame_steps(
    detections: DataFrame, target_class: int, *extra_columns: str
) -> DataFrame:
    """Convert each frame to a tracker step, dropping its boxes. Duplicate frames produce identical steps.

    A miss has a ``weight`` equal to its box count, with a minimum of 1. A hit shifts the region and sets its size.
    """
    return first_target_box(detections, target_class).selectExpr(
        *FRAME_KEY_COLUMNS,
        *extra_columns,
        "target IS NOT NULL AS hit",
        "bigint(if(target IS NULL, greatest(size(boxes), 1), 0)) AS weight",
        f"target.x1 - {LEAD} AS shift_x",
        f"target.y1 - {LEAD} AS shift_y",
        "target.x2 - target.x1 AS box_width",
        "target.y2 - target.y1 AS box_height",
    )


def build_resume_steps(regions: DataFrame) -> DataFrame:
    """Convert each tracked frame to a synthetic step (null ``hit``) that restores the tracker state after it."""
    return regions.select(
        *FRAME_KEY_COLUMNS,
        lit(None).cast("boolean").alias("hit"),
        col("misses").alias("weight"),
        col("x1").alias("shift_x"),
        col("y1").alias("shift_y"),
        (col("x2") - col("x1") - EXTRA_WIDTH).alias("box_width"),
        (col("y2") - col("y1") - EXTRA_HEIGHT).alias("box_height"),
    )


def drop_late_frames(steps: DataFrame) -> DataFrame:
    """Deduplicate frames and drop those whose ``received_at`` is after a higher-numbered frame in the same stream."""
    arrivals = OrderedSequences(["stream_id"], ["received_at", "frame_no"])
    with_max_frame = arrivals.running_max(
        arrivals.cut(steps.distinct()), {"highest": col("frame_no")}
    )
    return with_max_frame.filter(col("frame_no") == col("highest")).select(
        *steps.columns
    )


def _tracker_state_sql(
    partition_by: str, order_by: str, max_misses: int, *extra_columns: str
) -> str:
    """Build SQL pipe operators that compute the tracker state after each step, starting fresh in each partition.

    Shifts become running sums since the table was last lost, and the size is that of the latest box. Both are null
    while the table is lost, in which case the region is the full screen.
    """
    running_frame = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    group_window = f"(PARTITION BY {partition_by} {running_frame})"
    episode_window = f"(PARTITION BY {partition_by}, losses {running_frame})"
    return f"""
        |> EXTEND sum(weight) OVER {group_window} AS total
        |> EXTEND total - coalesce(max(if(hit IS false, NULL, total - weight)) OVER {group_window}, 0) AS misses
        |> EXTEND count_if(misses >= {max_misses}) OVER {group_window} AS losses
        |> SELECT {", ".join([partition_by, order_by, *extra_columns])}, hit, misses,
            sum(shift_x) OVER {episode_window} AS shift_x, sum(shift_y) OVER {episode_window} AS shift_y,
            last(box_width, true) OVER {episode_window} AS box_width, last(box_height, true) OVER {episode_window} AS box_height"""


def _slice_summary_sql(max_misses: int) -> str:
    """Build a SQL expression for the final state of a new tracker after applying a slice's ``steps``.

    ``lead`` is the total weight before the first hit (null if none), and ``lost`` is whether the table was ever lost.
    """
    misses = "step.weight + if(step.hit IS false, state.misses, 0)"

    def null_if_lost(name: str) -> str:
        return f"if({misses} < {max_misses}, state.{name}, NULL)"

    null_motion_columns = ", ".join(
        f"double(NULL) AS {name}" for name in _MOTION_COLUMNS_SQL.split(", ")
    )
    return f"""aggregate(steps, struct(bigint(NULL) AS lead, false AS lost, 0L AS misses, {null_motion_columns}),
        (state, step) -> struct(
            coalesce(state.lead, if(step.hit IS false, NULL, state.misses)),
            state.lost OR {misses} >= {max_misses},
            {misses},
            coalesce({null_if_lost("shift_x")} + coalesce(step.shift_x, 0D), step.shift_x),
            coalesce({null_if_lost("shift_y")} + coalesce(step.shift_y, 0D), step.shift_y),
            coalesce(step.box_width, {null_if_lost("box_width")}),
            coalesce(step.box_height, {null_if_lost("box_height")})))"""


def compute_tracker_states(
    steps: DataFrame,
    screens: DataFrame,
    max_misses: int,
    slice_frames: int = FRAMES_PER_SLICE,
) -> DataFrame:
    """Return the tracker state after each distinct hit or miss. Streams missing from ``screens`` use the default size.

    Each slice summary expands to at most two steps: the misses before the first hit (or enough to lose the table, if
    the slice ever loses it), then, if the slice has a hit, a resume step for its final state. The state at a slice
    boundary is also a resume step; its frame number is null, so it sorts first in the next slice. Screen sizes are
    joined to the boundaries rather than to individual frames.
    """
    width, height = DEFAULT_SCREEN_SIZE
    query = f"""
        WITH slices AS (
            SELECT stream_id, frame_no div {slice_frames:d} AS slice,
                sort_array(collect_set(struct(frame_no, hit, weight, {_MOTION_COLUMNS_SQL}))) AS steps
            FROM {{steps}} WHERE stream_id IS NOT NULL AND frame_no div {slice_frames:d} IS NOT NULL GROUP BY 1, 2),
        borders AS (
            FROM slices
            |> SELECT stream_id, slice, {_slice_summary_sql(max_misses)} AS summary
            |> SELECT stream_id, slice, summary.*
            |> SELECT stream_id, slice, stack(2,
                0, false, if(lead IS NULL, misses, if(lost, {max_misses}, lead)), NULL, NULL, NULL, NULL,
                1, NULL, if(lead IS NULL, NULL, misses), {_MOTION_COLUMNS_SQL}) AS (part, hit, weight, {_MOTION_COLUMNS_SQL})
            |> WHERE weight IS NOT NULL
            {_tracker_state_sql("stream_id", "slice, part", max_misses)}
            |> EXTEND lag(struct(bigint(NULL) AS frame_no, boolean(NULL) AS hit, misses AS weight, {_MOTION_COLUMNS_SQL}))
                OVER (PARTITION BY stream_id ORDER BY slice, part) AS resumed
            |> WHERE part = 0
            |> LEFT JOIN {{screens}} USING (stream_id)
            |> SELECT stream_id, slice, resumed, screen_width, screen_height)
        FROM slices LEFT JOIN borders USING (stream_id, slice)
        |> SELECT stream_id, slice, screen_width, screen_height,
            inline(if(resumed IS NULL, steps, concat(array(resumed), steps)))
        {_tracker_state_sql("stream_id, slice", "frame_no", max_misses, "screen_width", "screen_height")}
        |> WHERE hit IS NOT NULL
        |> SELECT stream_id, frame_no, hit, misses, coalesce(shift_x, 0) AS x1, coalesce(shift_y, 0) AS y1,
            coalesce(shift_x + box_width + {EXTRA_WIDTH}, screen_width, {width}) AS x2,
            coalesce(shift_y + box_height + {EXTRA_HEIGHT}, screen_height, {height}) AS y2"""
    # A micro-batch has its own session, whose SQL cannot reference another session's tables. The union rebinds screens to it.
    screen_sizes = create_local_df(steps.sparkSession, [], CAPTURE_STREAMS).union(
        screens.select(*CAPTURE_STREAMS.names)
    )
    return steps.sparkSession.sql(query, steps=steps, screens=screen_sizes)


def miss_streak(
    detections: DataFrame,
    target_class: int = TABLE_CLASS,
    slice_frames: int = FRAMES_PER_SLICE,
) -> DataFrame:
    """Return the ``hit`` flag and the ``misses`` since the last hit for each distinct frame."""
    empty_screens = create_local_df(detections.sparkSession, [], CAPTURE_STREAMS)
    return track_region(
        detections, empty_screens, Rules(target_class), slice_frames
    ).select(*FRAME_KEY_COLUMNS, "hit", "misses")


def track_region(
    detections: DataFrame,
    screens: DataFrame,
    rules: Rules = Rules(),
    slice_frames: int = FRAMES_PER_SLICE,
) -> DataFrame:
    """Return ``hit``, ``misses`` and the region after each distinct frame. The region is not clamped to the screen."""
    return compute_tracker_states(
        build_frame_steps(detections, rules.target_class),
        screens,
        rules.max_misses,
        slice_frames,
    )


def tracking_episodes(detections: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one row per tracking episode, which runs from a hit until the table is ``lost`` or the stream ends."""
    steps = build_frame_steps(
        detections, rules.target_class, "captured_at", "target.conf"
    )
    sliced = STREAM_SEQUENCES.cut(
        steps.select(
            *FRAME_KEY_COLUMNS, "captured_at", "conf", "hit", "weight"
        ).distinct()
    )
    streak_columns = {"misses": col("weight"), "any_hit": col("hit").cast("int")}
    streaks = STREAM_SEQUENCES.running_sum(sliced, streak_columns, restart=col("hit"))
    tracked_frames = streaks.filter(
        (col("any_hit") == 1) & (col("misses") - col("weight") < rules.max_misses)
    )
    lost_flag = (col("misses") >= rules.max_misses).cast("int")
    episode_no = (col("losses") - lost_flag + 1).cast("int").alias("episode_no")
    start_time = min_by("captured_at", "frame_no")
    end_time = max_by("captured_at", "frame_no")
    return (
        STREAM_SEQUENCES.running_sum(tracked_frames, {"losses": lost_flag})
        .groupBy("stream_id", episode_no)
        .agg(
            F.min("frame_no").alias("first_frame"),
            F.max("frame_no").alias("last_frame"),
            count("*").alias("n_frames"),
            count_if("hit").alias("n_hits"),
            (F.max(lost_flag) == 1).alias("lost"),
            seconds_between(start_time, end_time).alias("seconds"),
            avg(when(is_finite(col("conf")), col("conf"))).alias("mean_conf"),
        )
    )
