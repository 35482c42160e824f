"""Command-line interface for the jobs. See ``python -m feltwork --help``."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feltwork import schemas
from feltwork.errors import FeltworkError
from feltwork.models.chat import DigestModel, HostedModel
from feltwork.models.detectors import ColourDetector, Detector, OnnxDetector
from feltwork.operators.inference import Assistant
from feltwork.operators.profiles import table_shapes
from feltwork.operators.tracking import Rules
from feltwork.plans import (
    coaching,
    deliveries,
    file_changes,
    ingest,
    profiles,
    reviews,
    training,
    vision,
)
from feltwork.queries import coaching as coaching_queries
from feltwork.queries import hands, maintenance, players, predictions, screens
from feltwork.queries import profiles as profile_queries
from feltwork.session import build_session
from feltwork.sources import catalog, folders, paths
from feltwork.sources.tables import (
    create_local_df,
    list_superseded_folders,
    write_table,
)
from feltwork.streaming import logs as log_streams
from feltwork.streaming import tracking as live
from feltwork.streaming.growing import idle_for
from feltwork.streaming.runner import watch_logs, read_parquet_stream

QUERIES = {
    name: function
    for module in (
        hands,
        maintenance,
        profile_queries,
        players,
        coaching_queries,
        screens,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
DELIVERY_JOBS = {
    "append": deliveries.append_hand_logs,
    "merge": deliveries.merge_new_hands,
    "by-stage": deliveries.update_by_stage,
}
_PLAY_OPTION_HELP = {
    "player": "the opponent",
    "stage": "the street",
    "seat": "the opponent's position",
    "play": "what the opponent did",
    "situation": "the table, in your own words",
}
STREAM_JOBS = {
    "action-log": log_streams.ingest_stream,
    "by-stage": log_streams.stream_by_stage,
    "unique-hands": log_streams.stream_unique_hands,
    "table-activity": log_streams.stream_table_activity,
    "sessions": log_streams.stream_player_sessions,
}


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse a folder of hand histories into the action log."""
    actions = ingest.ingest_hand_logs(
        spark, options.log_dir, options.table_dir, options.strict
    )
    return table_shapes({"action_log": actions})


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the action log only if the folder has changed or the log is missing."""
    rebuilt = ingest.refresh_history(
        spark, options.log_dir, options.table_dir, options.strict
    )
    print("Rebuilt the action log." if rebuilt else "The action log is up to date.")


def _manifest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the file manifest and count new, modified and deleted files."""
    return (
        ingest.update_manifest(spark, options.log_dir, options.table_dir)
        .groupBy("status")
        .count()
    )


def _sync(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally sync a log that records each row's source file, parsing only changed files."""
    return table_shapes(
        {
            "sourced_log": file_changes.sync_log_folder(
                spark, options.log_dir, options.table_dir
            )
        }
    )


def _deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a folder of new files into the stored tables, idempotently per delivery name."""
    DELIVERY_JOBS[options.job](
        folders.read_log_pieces(spark, options.log_dir), options.table_dir, options.name
    )
    return table_shapes(
        {"action_log": catalog.ACTION_LOG.read(spark, options.table_dir)}
    )


def _profiles(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build both player profiles from the stored action log."""
    return profiles.publish_profiles(spark, options.table_dir)


def _logs_to_profiles(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the action log and build both player profiles."""
    return profiles.logs_to_profiles(
        spark, options.log_dir, options.table_dir, options.strict, options.export_dir
    )


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of both stored profiles."""
    for name, preview_df in profiles.preview_profiles(spark, options.table_dir).items():
        print(name)
        preview_df.show(truncate=False)


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate the action log and write it partitioned by day."""
    actions = catalog.ACTION_LOG.read(spark, options.table_dir)
    return profiles.compact_action_log(actions, options.table_dir).orderBy("day")


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the action log and both profiles as plain Parquet at fixed paths for external tools."""
    return profiles.export_plain_tables(
        spark, options.table_dir, options.export_dir
    ).orderBy("name", "column_no")


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that no table references, one per line, for a retention job to delete."""
    for folder in list_superseded_folders(spark, options.table_dir):
        print(folder)


def _build_assistant(options: Namespace) -> Assistant:
    model = (
        DigestModel()
        if options.dry_run
        else HostedModel(options.url, options.key_variable)
    )
    return Assistant(
        model, options.model_name, tasks=options.tasks, threads=options.threads
    )


def _load_coaching_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Assistant]:
    return folders.to_screenshots(
        folders.read_screenshots(spark, options.picture_dir), options.hero
    ), _build_assistant(options)


def _advise_play(spark: SparkSession, options: Namespace) -> None:
    """Get advice on a single user-specified play, using the opponent's stored profile."""
    play_fields = {
        name: getattr(options, name) for name in ("hero", *_PLAY_OPTION_HELP)
    }
    schema = schemas.build_schema(
        request_id=schemas.LONG,
        snapshot_id=schemas.LONG,
        **dict.fromkeys(play_fields, schemas.STRING),
    )
    play_df = create_local_df(spark, [(0, 0, *play_fields.values())], schema)
    output_dir = paths.join(options.table_dir, "stated_plays")
    advice = coaching.advise_plays(
        play_df, _build_assistant(options), options.table_dir, output_dir
    ).first()
    if advice.error:
        raise FeltworkError(f"there is no advice: {advice.error}")
    print(
        f"{advice.player}: {advice.n_plays} hands, {advice.n_raises} raises, {advice.n_wins} wins"
    )
    print(advice.optimal_move)


def _advise(spark: SparkSession, options: Namespace) -> DataFrame:
    """Get a model's recommended move for every screenshot in a folder."""
    return coaching.advise_screenshots(
        *_load_coaching_inputs(spark, options), options.table_dir
    )


def _coach(spark: SparkSession, options: Namespace) -> DataFrame:
    """Describe every screenshot with a model, then get advice against each opponent using their stored profile."""
    screenshots, inference_config = _load_coaching_inputs(spark, options)
    return coaching.coach_from_screenshots(
        screenshots,
        inference_config,
        inference_config,
        options.table_dir,
        options.table_dir,
    )


def _review(spark: SparkSession, options: Namespace) -> DataFrame:
    """Review every logged response to an opponent's move with a model, and show where the model disagrees."""
    table_dir = options.table_dir
    return reviews.review_log_folder(
        spark, options.log_dir, _build_assistant(options), table_dir, table_dir
    ).filter("NOT agrees")


def _build_detector(spark: SparkSession, options: Namespace) -> Detector:
    base_detector = OnnxDetector(options.onnx) if options.onnx else ColourDetector()
    return (
        training.load_tuned_detector(spark, base_detector, options.table_dir)
        if getattr(options, "tuned", False)
        else base_detector
    )


def _detect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a detector on every recorded frame and store the bounding boxes."""
    frames = catalog.SCREEN_FRAMES.read(spark, options.table_dir)
    return vision.store_frame_boxes(
        frames, _build_detector(spark, options), options.table_dir
    )


def _tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fine-tune a detector on labels and annotated boxes to identify the card table and locate its corners."""
    frames = catalog.SCREEN_FRAMES.read(spark, options.table_dir)
    ground_truth = catalog.TABLE_BOXES.at(spark, options.table_dir).read_or_empty()
    training.finetune_table_detector(
        frames, ground_truth, options.table_dir, _build_detector(spark, options)
    )
    return training.DETECTOR_REPORT.read(spark, options.table_dir)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate each detector class against the ground-truth table boxes, highest average precision first."""
    frames, ground_truth = (
        spec.read(spark, options.table_dir)
        for spec in (catalog.SCREEN_FRAMES, catalog.TABLE_BOXES)
    )
    scores = vision.store_detector_scores(
        frames, ground_truth, _build_detector(spark, options), options.table_dir
    )
    return scores.orderBy("iou_pct", scores.average_precision.desc())


def _track(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track the card table across the logged detections."""
    detections = catalog.FRAME_DETECTIONS.read(spark, options.table_dir)
    screen_sizes = catalog.CAPTURE_STREAMS.at(spark, options.table_dir).read_or_empty()
    return vision.store_regions(
        detections,
        screen_sizes,
        options.table_dir,
        Rules(options.target_class, options.max_misses),
    )


def _track_frames(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the crop, detect and track loop over the recorded frames."""
    frames = catalog.SCREEN_FRAMES.read(spark, options.table_dir)
    tracking_config = Rules(options.target_class, options.max_misses)
    return vision.store_frame_regions(
        frames, _build_detector(spark, options), options.table_dir, tracking_config
    )


def _load_live_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Detector]:
    return read_parquet_stream(
        spark, options.frame_dir, schemas.SCREEN_FRAMES
    ), _build_detector(spark, options)


def _track_live(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the crop, detect and track loop on a stream of frames."""
    tracking_config = Rules(options.target_class, options.max_misses)
    live.track_frames_stream(
        *_load_live_inputs(spark, options),
        options.table_dir,
        tracking_config,
        options.every,
    ).awaitTermination()
    return live.FRAME_REGIONS.at(spark, options.table_dir).read_or_empty()


def _coach_live(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track the card table in a stream of frames, and request a move whenever its image changes."""
    stream_args = (
        *_load_live_inputs(spark, options),
        _build_assistant(options),
        options.hero,
        options.table_dir,
    )
    tracking_config = Rules(options.target_class, options.max_misses)
    live.start_live_advice_stream(
        *stream_args, rules=tracking_config, every=options.every
    ).awaitTermination()
    return live.LIVE_ADVICE.at(spark, options.table_dir).read_or_empty()


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as log files arrive."""
    files = watch_logs(
        spark, options.log_dir, options.files_per_batch, options.skip_uploads
    )
    STREAM_JOBS[options.job](
        files, options.table_dir, every=options.every
    ).awaitTermination()


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Tail log files that the poker client is still writing, and store each hand as soon as it is complete."""
    closed = (
        options.closed
        if options.closed_after is None
        else idle_for(options.closed_after)
    )
    dirs = options.log_dir, options.table_dir
    log_streams.tail_log_files(
        spark, *dirs, closed, options.every, options.rotating
    ).awaitTermination()


def _set_aside(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the files quarantined by a log stream, starting with those not recovered automatically."""
    return log_streams.review_set_aside(
        spark, options.table_dir, options.stream
    ).orderBy("recovered", "path")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a table folder."""
    result = QUERIES[options.name](spark, options.table_dir)
    return write_table(result, options.output) if options.output else result


def _logs_options(parser: ArgumentParser) -> None:
    parser.add_argument("log_dir", help="a flat folder of hand-history files")


def _tables_options(parser: ArgumentParser) -> None:
    parser.add_argument("table_dir", help="the folder that holds the tables")


def _strict_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="stop at a hand with a broken header"
    )


def _delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--name", required=True, help="a name that is applied only once"
    )
    parser.add_argument("--job", choices=DELIVERY_JOBS, default="append")


def _export_options(parser: ArgumentParser) -> None:
    parser.add_argument("export_dir", help="the folder that other tools read")


def _also_export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export-dir", help="also publish all three tables there as plain Parquet"
    )


def _every_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute', rather than catch up once",
    )


def _watch_options(parser: ArgumentParser) -> None:
    parser.add_argument("--job", choices=STREAM_JOBS, default="action-log")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--skip-uploads",
        action="store_true",
        help="leave names that start with . or _ alone",
    )


def _follow_options(parser: ArgumentParser) -> None:
    closed_group = parser.add_mutually_exclusive_group()
    closed_group.add_argument(
        "--closed",
        action="store_true",
        help="the client is done, so every last hand is finished",
    )
    closed_group.add_argument(
        "--closed-after",
        type=int,
        metavar="SECONDS",
        help="the same for a file this long unchanged",
    )
    parser.add_argument(
        "--rotating",
        action="store_true",
        help="read a file anew when the client starts it anew",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stream",
        default="action_log",
        help="the table that the stream keeps, such as followed_log",
    )


def _live_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "frame_dir", help="a folder in which Parquet files of screen frames arrive"
    )
    for add_options in (
        _every_options,
        _rules_options,
        _detector_options,
        _tuned_options,
    ):
        add_options(parser)


def _pictures_options(parser: ArgumentParser) -> None:
    parser.add_argument("picture_dir", help="a flat folder of PNG screenshots")


def _play_options(parser: ArgumentParser) -> None:
    for name, help_text in _PLAY_OPTION_HELP.items():
        parser.add_argument(f"--{name}", required=True, help=help_text)


def _coach_options(parser: ArgumentParser) -> None:
    parser.add_argument("--hero", required=True, help="the player being coached")
    _model_options(parser)


def _model_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--url", help="a chat-completions endpoint")
    backend_group.add_argument(
        "--dry-run",
        action="store_true",
        help="answer with digests instead of calling a model",
    )
    parser.add_argument(
        "--key-variable",
        help="the environment variable that holds the key on the executors",
    )
    parser.add_argument("--model-name", default=Assistant.model_name)
    parser.add_argument("--tasks", type=int, help="tasks that call the model at once")
    parser.add_argument(
        "--threads",
        type=int,
        default=Assistant.threads,
        help="calls in flight per task",
    )


def _detector_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--onnx", help="a detection network to use instead of the colour detector"
    )


def _tuned_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tuned", action="store_true", help="apply what the tune command has learned"
    )


def _rules_options(parser: ArgumentParser) -> None:
    parser.add_argument("--target-class", type=int, default=Rules.target_class)
    parser.add_argument("--max-misses", type=int, default=Rules.max_misses)


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of {', '.join(QUERIES)}"
    )
    parser.add_argument(
        "--output", help="store the whole result as a table at this path"
    )


_COMMANDS: dict[str, tuple[Callable, ...]] = {
    "ingest": (_ingest, _logs_options, _tables_options, _strict_options),
    "refresh": (_refresh, _logs_options, _tables_options, _strict_options),
    "manifest": (_manifest, _logs_options, _tables_options),
    "sync": (_sync, _logs_options, _tables_options),
    "deliver": (_deliver, _logs_options, _tables_options, _delivery_options),
    "watch": (_watch, _logs_options, _tables_options, _watch_options, _every_options),
    "follow": (
        _follow,
        _logs_options,
        _tables_options,
        _follow_options,
        _every_options,
    ),
    "set-aside": (_set_aside, _tables_options, _stream_options),
    "profiles": (_profiles, _tables_options),
    "logs-to-profiles": (
        _logs_to_profiles,
        _logs_options,
        _tables_options,
        _strict_options,
        _also_export_options,
    ),
    "preview": (_preview, _tables_options),
    "compact": (_compact, _tables_options),
    "export": (_export, _tables_options, _export_options),
    "superseded": (_superseded, _tables_options),
    "advise": (_advise, _pictures_options, _tables_options, _coach_options),
    "advise-play": (_advise_play, _tables_options, _play_options, _coach_options),
    "coach": (_coach, _pictures_options, _tables_options, _coach_options),
    "coach-live": (_coach_live, _live_options, _tables_options, _coach_options),
    "review": (_review, _logs_options, _tables_options, _model_options),
    "detect": (_detect, _tables_options, _detector_options, _tuned_options),
    "score": (_score, _tables_options, _detector_options, _tuned_options),
    "tune": (_tune, _tables_options, _detector_options),
    "track": (_track, _tables_options, _rules_options),
    "track-frames": (
        _track_frames,
        _tables_options,
        _rules_options,
        _detector_options,
        _tuned_options,
    ),
    "track-live": (_track_live, _live_options, _tables_options),
    "query": (_query, _query_options, _tables_options),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="feltwork",
        description="Poker hand histories, coaching and table tracking on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except FeltworkError as error:
        print(f"feltwork: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=80)
    return 0
