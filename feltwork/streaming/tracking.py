"""Real-time region tracking across multiple screen streams.

Each stream's state is its latest tracked row, stored in a table with no expiry. Every micro-batch resumes the batch
trackers from that row, so a stream that dominates a batch is still distributed across the cluster; keyed state would
restrict it to a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from feltwork import schemas
from feltwork.models.detectors import Detector
from feltwork.operators.closed_loop import track_table_in_frames
from feltwork.operators.frames import invalid_frames
from feltwork.operators.inference import Assistant
from feltwork.operators.joins import skew_join
from feltwork.operators.prompts import with_image_data_url
from feltwork.operators.ranking import first_per_key
from feltwork.operators.shots import (
    CROP_DIGEST_SCHEMA,
    CROP_SCHEMA,
    filter_changed_crops,
    extract_table_crops,
)
from feltwork.operators.tracking import (
    Rules,
    drop_late_frames,
    compute_tracker_states,
    build_frame_steps,
    build_resume_steps,
)
from feltwork.plans import templates
from feltwork.plans.answers import query_model
from feltwork.schemas import STRING, build_schema
from feltwork.sources.catalog import TableSpec
from feltwork.sources.paths import join
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import Table
from feltwork.streaming.runner import start

REGIONS = TableSpec("regions", schemas.REGIONS)
FRAME_REGIONS = TableSpec("frame_regions", schemas.PIXEL_REGIONS)
TABLE_SHOTS = TableSpec("table_shots", CROP_SCHEMA)
LAST_SHOTS = TableSpec("last_shots", CROP_DIGEST_SCHEMA, key=("stream_id",))
LIVE_ADVICE = TableSpec(
    "live_advice",
    build_schema(schemas.FRAME_KEY, schemas.PIXEL_CORNERS, advice=STRING, error=STRING),
)


def _append_tracked_regions(
    frames: DataFrame,
    label: str,
    regions: Table,
    track: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Append ``track(new_frames, states)`` to ``regions``, then upsert each stream's latest row as its new state."""
    state_table = Table(
        regions.spark, f"{regions.path}_latest", regions.schema, key=("stream_id",)
    )
    if not regions.holds(label):
        states = state_table.read_or_empty().join(
            frames.select("stream_id").distinct(), "stream_id", "left_semi"
        )
        states = materialize(states) if state_table.exists() else states
        high_water_marks = states.select("stream_id", col("frame_no").alias("reached"))
        is_new = coalesce(col("frame_no") > col("reached"), lit(True))
        new_frames = (
            skew_join(frames, high_water_marks, ["stream_id"], "left")
            .filter(is_new)
            .drop("reached")
        )
        regions.append(track(new_frames, states), label)
    state_table.upsert(
        first_per_key(regions.appended(label), ["stream_id"], [desc("frame_no")]), label
    )


def track_region_stream(
    detections: DataFrame,
    screens: DataFrame,
    table_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Append the tracked region after each logged frame to ``regions``, dropping late, out-of-order frames."""

    def track(steps: DataFrame, states: DataFrame) -> DataFrame:
        on_time_steps = drop_late_frames(steps).drop("received_at")
        return compute_tracker_states(
            on_time_steps.unionByName(build_resume_steps(states)),
            screens,
            rules.max_misses,
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        steps = build_frame_steps(batch, rules.target_class, "received_at")
        _append_tracked_regions(
            steps, label, REGIONS.at(batch.sparkSession, table_dir), track
        )

    return start(detections, write_batch, table_dir, REGIONS.name, every)


def _track_frames_batch(
    batch: DataFrame, label: str, detector: Detector, table_dir: str, rules: Rules
) -> None:
    def track(new_frames: DataFrame, states: DataFrame) -> DataFrame:
        return track_table_in_frames(new_frames, detector, rules, resume_from=states)

    spark = batch.sparkSession
    invalid_df = invalid_frames(batch)
    Table(spark, join(table_dir, "invalid_frames"), invalid_df.schema).append(
        invalid_df, label
    )
    _append_tracked_regions(batch, label, FRAME_REGIONS.at(spark, table_dir), track)


def track_frames_stream(
    frames: DataFrame,
    detector: Detector,
    table_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Run the crop, detect and track loop on raw frames, appending to ``frame_regions`` and ``invalid_frames``."""
    write_batch = partial(
        _track_frames_batch, detector=detector, table_dir=table_dir, rules=rules
    )
    return start(frames, write_batch, table_dir, FRAME_REGIONS.name, every)


def start_live_advice_stream(
    frames: DataFrame,
    detector: Detector,
    inference_config: Assistant,
    hero: str,
    table_dir: str,
    template: str = templates.QUICK_ADVICE,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Track frames like ``track_frames_stream`` and query the model for a move whenever the table crop changes.

    Crops are written to ``table_shots`` as PNGs. The advice, or the error from a failed call, goes to ``live_advice``.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        regions_table, crops_table, latest_crops_table, advice_table = (
            spec.at(batch.sparkSession, table_dir)
            for spec in (FRAME_REGIONS, TABLE_SHOTS, LAST_SHOTS, LIVE_ADVICE)
        )
        _track_frames_batch(batch, label, detector, table_dir, rules)
        if not crops_table.holds(label):
            crops = materialize(
                extract_table_crops(batch, regions_table.appended(label))
            )
            crops_table.append(
                filter_changed_crops(crops, latest_crops_table.read_or_empty()), label
            )
        latest_crops_table.upsert(
            first_per_key(
                crops_table.appended(label), ["stream_id"], [desc("frame_no")]
            ),
            label,
        )
        if not advice_table.holds(label):
            images = (
                with_image_data_url(crops_table.appended(label))
                .drop("content")
                .withColumn("hero", lit(hero))
            )
            responses = query_model(
                images, template, inference_config, join(table_dir, "live_answers")
            )
            advice_table.append(responses.withColumnRenamed("reply", "advice"), label)

    return start(frames, write_batch, table_dir, FRAME_REGIONS.name, every)
