"""Closed-loop tracking over raw frames: each tracked region is used to crop the next frame before detection.

The loop is sequential, but a stream may be far too long for one task. Each stream is therefore split into slices that
run speculatively in parallel, each assuming that its initial region is the full frame. The initial state soon stops
mattering, because the tracker either locks on to the same box or loses the target and resets. A slice whose assumed
state differs from the actual final state of the previous slice is rerun, calling the detector only until it converges
with its earlier trace. If it never converges, later repair passes cover increasingly many slices. Repair stops when the
states match at every slice boundary, so the result is identical to a single sequential pass.

A detector that supports batching receives the next frame of many streams at once. If the batch has spare capacity, a
stream whose region has been stable also submits its following frames, speculatively cropped to that region. Detections
from a mispredicted crop are discarded. A stream's lookahead never exceeds the number of frames for which it has been
stable, so at most half of the detector's work is wasted.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, least, lit, struct
from pyspark.sql.types import ArrayType

from feltwork import schemas
from feltwork.functions.pixels import as_rgb, cut
from feltwork.models.batches import predict_all, supports_batching
from feltwork.models.detectors import Box, DetectFn, Detector
from feltwork.operators.frames import (
    DEFAULT_BATCH_FRAMES,
    CORNER_COLUMNS,
    FRAME_KEY_COLUMNS,
    is_valid_frame,
)
from feltwork.operators.ordered import SLICE_COLUMN
from feltwork.operators.tracking import (
    EXTRA_HEIGHT,
    EXTRA_WIDTH,
    LEAD,
    STREAM_SEQUENCES,
    Rules,
)
from feltwork.operators.workers import Record, batch_records, map_records
from feltwork.schemas import BINARY, BOOLEAN, INT, LONG, build_schema
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import create_local_df

# Tracker state is [x1, y1, x2, y2, misses]. Misses are capped at the limit, since higher counts behave the same.
_STATE_TYPE = ArrayType(INT)

# A seed is a row with no image that only initialises the tracker state for its stream.
_SEED_SCHEMA = build_schema(
    schemas.FRAME_KEY,
    build_schema(**{SLICE_COLUMN: INT}),
    is_seed=BOOLEAN,
    after=_STATE_TYPE,
)

# A run is one or more consecutive slices that a task tracks without resetting state. Its ID is its first slice's ID.
_RUN_SCHEMA = build_schema(**{SLICE_COLUMN: INT}, run=INT)
_RUN_GROWTH_FACTOR = 16

# Only a slice's first stream can have started in an earlier slice, so only its images are retained for reruns.
_TRACE_SCHEMA = build_schema(
    _SEED_SCHEMA,
    leads=BOOLEAN,
    before=_STATE_TYPE,
    hit=BOOLEAN,
    weight=LONG,
    height=INT,
    width=INT,
    pixels=BINARY,
)

# Maximum number of detector batches a task buffers at a time. It buffers fewer if the frames are large.
_MAX_BUFFERED_BATCHES = 32

_TrackFn = Callable[[Iterator[Record]], Iterator[Record]]


def _advance_state(
    state: list[int], frame: Record, boxes: Sequence[Box], rules: Rules
) -> Record:
    *region, misses = state
    for cls, _, *corners in boxes:
        if cls == rules.target_class and all(map(math.isfinite, corners)):
            left, top, right, bottom = map(round, corners)
            x = region[0] + left - LEAD
            y = region[1] + top - LEAD
            next_state = [
                x,
                y,
                x + right - left + EXTRA_WIDTH,
                y + bottom - top + EXTRA_HEIGHT,
                0,
            ]
            return {"before": state, "after": next_state, "hit": True, "weight": 0}
    miss_weight = max(len(boxes), 1)
    is_lost = misses + miss_weight >= rules.max_misses
    next_state = (
        [0, 0, frame["width"], frame["height"], rules.max_misses]
        if is_lost
        else [*region, misses + miss_weight]
    )
    return {"before": state, "after": next_state, "hit": False, "weight": miss_weight}


@dataclass
class _StreamTracker:
    """Tracker for one stream within a run.

    ``waiting`` queues the pending frames, ``state`` is the tracker state before them, and ``still`` counts the
    consecutive frames for which the region has not changed.
    """

    run: int
    stream_id: int
    leads: bool
    state: list[int] | None = None
    still: int = 0
    waiting: deque[Record] = field(default_factory=deque)

    def needs_boxes(self) -> bool:
        """Skip seeds and frames already traced from the same state, and return whether a frame needs detection."""
        while self.waiting:
            frame = self.waiting[0]
            if not frame["is_seed"]:
                self.state = self.state or [0, 0, frame["width"], frame["height"], 0]
                if frame.get("before") != self.state:
                    return True
            self.state = self.waiting.popleft()["after"]
        return False

    def take(
        self, frame: Record, region: list[int], boxes: Sequence[Box], rules: Rules
    ) -> None:
        """Apply the boxes detected in ``region`` to ``frame``, unless the tracker has moved and the crop is stale."""
        if frame is self.waiting[0] and region == self.state[:4]:
            frame.update(_advance_state(self.state, frame, boxes, rules))
            self.state = self.waiting.popleft()["after"]
            self.still = self.still + 1 if region == self.state[:4] else 0


def _process_pending_frames(
    trackers: deque[_StreamTracker], detect: DetectFn, rules: Rules, batch_size: int
) -> None:
    """Trace all pending frames, sending at most ``batch_size`` images per detector call."""
    while trackers:
        active_trackers = []
        while trackers and len(active_trackers) < batch_size:
            active_trackers += filter(_StreamTracker.needs_boxes, [trackers.popleft()])
        requests = [
            (tracker, frame, tracker.state[:4])
            for tracker in active_trackers
            for frame in islice(
                tracker.waiting,
                min(1 + tracker.still, batch_size // len(active_trackers)),
            )
        ]
        crops = [cut(as_rgb(frame), *region) for _, frame, region in requests]
        for (tracker, frame, region), boxes in zip(
            requests, predict_all(detect, crops) if crops else ()
        ):
            tracker.take(frame, region, boxes, rules)
        trackers.extend(active_trackers)


def follow_runs(
    detector: Detector, rules: Rules, batch_frames: int, frames: Iterator[Record]
) -> Iterator[Record]:
    """Yield a trace record per distinct frame in a partition. Input must be sorted by run, stream and frame number."""
    detect, tracker = detector(), None
    batch_size = batch_frames if supports_batching(detect) else 1
    distinct_frames = (
        next(duplicates)
        for _, duplicates in groupby(frames, itemgetter("run", *FRAME_KEY_COLUMNS))
    )
    for buffer in batch_records(distinct_frames, batch_size * _MAX_BUFFERED_BATCHES):
        trackers = deque()
        for (run, stream_id), stream_frames in groupby(
            buffer, itemgetter("run", "stream_id")
        ):
            is_new_run = tracker is None or tracker.run != run
            if is_new_run or tracker.stream_id != stream_id:
                tracker = _StreamTracker(run, stream_id, leads=is_new_run)
            for frame in stream_frames:
                frame.update(
                    leads=tracker.leads,
                    may_rerun=tracker.leads and "before" not in frame,
                )
                tracker.waiting.append(frame)
            trackers.append(tracker)
        _process_pending_frames(trackers, detect, rules, batch_size)
        yield from (
            frame if frame["may_rerun"] else {**frame, "pixels": None}
            for frame in buffer
        )


def _compute_trace(runs: DataFrame, follow: _TrackFn) -> DataFrame:
    return map_records(
        runs.sortWithinPartitions("run", *FRAME_KEY_COLUMNS), follow, _TRACE_SCHEMA
    )


def _collect_slice_boundaries(trace: DataFrame) -> dict[int, tuple[Row, Row]]:
    """Collect the first and last step of each slice to the driver. This is only two small rows per task."""
    step = struct(*FRAME_KEY_COLUMNS, "before", "after")
    boundaries = trace.groupBy(SLICE_COLUMN).agg(F.min(step), F.max(step))
    return {slice_id: (first, last) for slice_id, first, last in boundaries.collect()}


def _find_boundary_corrections(
    boundaries: dict[int, tuple[Row, Row]],
) -> dict[int, Row]:
    """Map each slice that did not start from the previous slice's final state to the previous slice's last step."""
    transitions = (
        (boundaries[previous_id][1], slice_id, boundaries[slice_id][0])
        for previous_id, slice_id in pairwise(sorted(boundaries))
    )
    return {
        slice_id: last
        for last, slice_id, first in transitions
        if last.stream_id == first.stream_id and last.after != first.before
    }


def _is_leading_stream(slice_ids: Iterable[int]) -> Column:
    return col("leads") & col(SLICE_COLUMN).isin(*slice_ids)


def _plan_reruns(
    boundaries: dict[int, tuple[Row, Row]], corrections: dict[int, Row], length: int
) -> list[tuple[int, int]]:
    """Return ``(slice, run)`` pairs for up to ``length`` slices from each correction that continue the same stream."""
    assignments, run, remaining = [], None, 0
    for slice_id in sorted(boundaries):
        if slice_id in corrections:
            run, remaining = slice_id, length
        if (
            remaining
            and boundaries[slice_id][0].stream_id == corrections[run].stream_id
        ):
            assignments.append((slice_id, run))
            remaining -= 1
    return assignments


def _repair_trace(speculative_trace: DataFrame, follow: _TrackFn) -> DataFrame:
    """Rerun slices until each starts from the previous slice's final state, and return the corrected trace."""
    spark = speculative_trace.sparkSession
    boundaries = _collect_slice_boundaries(speculative_trace)
    reruns = []
    latest_rerun = {}
    while corrections := _find_boundary_corrections(boundaries):
        seeds = [
            (last.stream_id, last.frame_no, slice_id, True, last.after)
            for slice_id, last in corrections.items()
        ]
        runs = _plan_reruns(boundaries, corrections, _RUN_GROWTH_FACTOR ** len(reruns))
        stale = speculative_trace.filter(_is_leading_stream(dict(runs))).unionByName(
            create_local_df(spark, seeds, _SEED_SCHEMA), True
        )
        partitioned = stale.join(
            broadcast(create_local_df(spark, runs, _RUN_SCHEMA)), SLICE_COLUMN
        ).repartition(2 * len(seeds) - 1, "run")
        reruns.append(
            materialize(_compute_trace(partitioned, follow).filter(~col("is_seed")))
        )
        for slice_id, (first, last) in _collect_slice_boundaries(reruns[-1]).items():
            old_last = boundaries[slice_id][1]
            boundaries[slice_id] = first, (
                last if last.stream_id == old_last.stream_id else old_last
            )
            latest_rerun[slice_id] = len(reruns) - 1
    repaired_parts = (
        rerun.filter(
            _is_leading_stream(
                slice_id for slice_id in latest_rerun if latest_rerun[slice_id] == index
            )
        )
        for index, rerun in enumerate(reruns)
    )
    return reduce(
        DataFrame.unionByName,
        repaired_parts,
        speculative_trace.filter(~_is_leading_stream(latest_rerun)),
    )


def _build_seed_states(regions: DataFrame, rules: Rules) -> DataFrame:
    state = array(*CORNER_COLUMNS, least("misses", lit(rules.max_misses)).cast("int"))
    seed_cols = {
        "is_seed": lit(True),
        "after": state,
        "hit": lit(False),
        "weight": col("misses"),
    }
    return regions.withColumns(seed_cols).select(*FRAME_KEY_COLUMNS, *seed_cols)


def track_table_in_frames(
    frames: DataFrame,
    detector: Detector,
    rules: Rules = Rules(),
    resume_from: DataFrame | None = None,
    batch_frames: int = DEFAULT_BATCH_FRAMES,
) -> DataFrame:
    """Return ``hit``, ``misses`` and the updated region, in integer pixels, for each distinct valid frame.

    ``resume_from`` may contain, for any stream, the last row of an earlier result whose frames all precede ``frames``.
    A detector that supports batching receives up to ``batch_frames`` images per call.
    """
    if batch_frames < 1:
        raise ValueError("batch_frames must be at least 1")
    follow = partial(follow_runs, detector, rules, batch_frames)
    inputs = frames.filter(is_valid_frame()).select(
        *FRAME_KEY_COLUMNS, "height", "width", "pixels", lit(False).alias("is_seed")
    )
    if resume_from is not None:
        inputs = inputs.unionByName(
            _build_seed_states(resume_from, rules), allowMissingColumns=True
        )
    speculative_trace = materialize(
        _compute_trace(
            STREAM_SEQUENCES.spread(inputs).withColumn("run", col(SLICE_COLUMN)), follow
        )
    )
    trace = STREAM_SEQUENCES.mark_spanning(_repair_trace(speculative_trace, follow))
    with_misses = STREAM_SEQUENCES.running_sum(
        trace, {"misses": col("weight")}, restart=col("hit")
    )
    region_cols = (
        col("after")[index].alias(corner) for index, corner in enumerate(CORNER_COLUMNS)
    )
    return with_misses.filter(~col("is_seed")).select(
        *FRAME_KEY_COLUMNS, "hit", "misses", *region_cols
    )
