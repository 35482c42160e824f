"""Queries over screenshots, model replies and advice requests.

No hosted model is called here: descriptions are replayed from ``model_replies``, and every other reply is a
hash of its prompt. The jobs in ``feltwork.plans.coaching`` accept a real model through the same parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feltwork.models.chat import DigestModel, MoveDigestModel, ReplayModel
from feltwork.operators import lookups, names, prompts, replies
from feltwork.operators.inference import Assistant
from feltwork.plans import coaching, profiles, reviews
from feltwork.sources.catalog import (
    ACTION_LOG,
    ADVICE_REQUESTS,
    HAND_LOGS,
    MODEL_REPLIES,
    SCREENSHOTS,
    read_template,
)
from feltwork.sources.scratch import new_temp_path

# MIME type declared when submitting screenshots, regardless of their actual image format.
SCREENSHOT_MEDIA_TYPE = "image/jpeg"

DRY_RUN_ASSISTANT = Assistant(DigestModel(), media_type=SCREENSHOT_MEDIA_TYPE)
REPLAY_ASSISTANT = Assistant(
    ReplayModel(), media_type=SCREENSHOT_MEDIA_TYPE, context=(ReplayModel.column,)
)


def _screenshots_with_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_replies = replies.latest_replies(MODEL_REPLIES.read(spark, data_dir))
    recorded_replies = latest_replies.select(
        "snapshot_id", col("reply").alias(ReplayModel.column)
    )
    return SCREENSHOTS.read(spark, data_dir).join(
        recorded_replies, "snapshot_id", "left"
    )


def _load_decoded_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.decode_replies(MODEL_REPLIES.read(spark, data_dir).distinct())


def _load_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.snapshot_opponents(
        MODEL_REPLIES.read(spark, data_dir), SCREENSHOTS.read(spark, data_dir)
    )


def build_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat request from each PNG screenshot and its prompt, ready for batch submission."""
    images = prompts.with_image_data_url(
        prompts.filter_png(SCREENSHOTS.read(spark, data_dir)), SCREENSHOT_MEDIA_TYPE
    )
    with_prompts = prompts.render_prompt(
        images, read_template(spark, data_dir, "quick_advice")
    )
    return prompts.build_chat_request(with_prompts).select(
        "snapshot_id", "data_url", "prompt", "request"
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each distinct advice request, or list the placeholders with missing values."""
    requests = ADVICE_REQUESTS.read(spark, data_dir).distinct()
    with_prompts = prompts.render_prompt(
        requests, read_template(spark, data_dir, "spot_question")
    )
    return with_prompts.select("request_id", "prompt", "missing")


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reply or an error for each distinct advice request, using a stub model that fails 1 in 16 calls."""
    flaky_config = Assistant(DigestModel(fail_on="0"))
    template = read_template(spark, data_dir, "spot_question")
    requests = ADVICE_REQUESTS.read(spark, data_dir)
    return coaching.answer_requests(
        requests, flaky_config, new_temp_path(spark, "advice"), template
    )


def split_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct reply into its situation and payload, with any parse error in ``fault``."""
    return _load_decoded_replies(spark, data_dir).select(
        "reply_id", "snapshot_id", "situation", "payload", "fault"
    )


def decode_reply_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players listed in each valid reply. Malformed replies are stored with their parse error."""
    return coaching.store_reply_players(
        MODEL_REPLIES.read(spark, data_dir), new_temp_path(spark, "replies")
    )


def players_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract players from replies whose payload is a map keyed by player name."""
    return replies.players_from_map(_load_decoded_replies(spark, data_dir))


def players_from_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract players from replies whose payload has one array per column."""
    return replies.players_from_columns(_load_decoded_replies(spark, data_dir))


def select_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player listed for a snapshot as a valid opponent, or give the reason for exclusion."""
    return replies.select_opponents(
        MODEL_REPLIES.read(spark, data_dir), SCREENSHOTS.read(spark, data_dir)
    )


def reply_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily reply success rate, error breakdown and latency."""
    return replies.reply_quality_by_day(
        MODEL_REPLIES.read(spark, data_dir), SCREENSHOTS.read(spark, data_dir)
    )


def lookup_stage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot's opponents to their stored stats for that position and street."""
    by_stage = profiles.build_by_stage(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "profiles")
    )
    return lookups.lookup_stage_stats(by_stage, _load_opponents(spark, data_dir))


def lookup_reach_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot's opponents to their stats on streets reached from that position."""
    stages_reached = profiles.build_stages_reached(
        ACTION_LOG.read(spark, data_dir), new_temp_path(spark, "profiles")
    )
    return lookups.lookup_reach_stats(stages_reached, _load_opponents(spark, data_dir))


def opponent_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time stats for each request's opponent, as of the request time."""
    return lookups.opponent_stats_as_of(
        ADVICE_REQUESTS.read(spark, data_dir), ACTION_LOG.read(spark, data_dir)
    )


def match_misread_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each name the model misread to a known player."""
    reply_players = replies.explode_reply_players(
        _load_decoded_replies(spark, data_dir)
    )
    return names.match_misread_names(reply_players, ACTION_LOG.read(spark, data_dir))


def align_screenshots_to_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each screenshot to a logged hand and count the extracted players and seats that the log confirms."""
    tables = (
        spec.read(spark, data_dir) for spec in (SCREENSHOTS, MODEL_REPLIES, ACTION_LOG)
    )
    return lookups.align_screenshots_to_hands(*tables)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the situation and opponents for each PNG screenshot."""
    screenshots = _screenshots_with_replies(spark, data_dir)
    template = read_template(spark, data_dir, "describe_table")
    return coaching.describe_tables(
        screenshots, REPLAY_ASSISTANT, new_temp_path(spark, "advice"), template
    )


def advise_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each distinct request using its table description and the opponent's stats."""
    work_dir = new_temp_path(spark, "advice")
    template = read_template(spark, data_dir, "stats_advice")
    profiles.build_stages_reached(ACTION_LOG.read(spark, data_dir), work_dir)
    requests = ADVICE_REQUESTS.read(spark, data_dir)
    descriptions = MODEL_REPLIES.read(spark, data_dir)
    return coaching.advise_with_stats(
        requests, descriptions, DRY_RUN_ASSISTANT, work_dir, work_dir, template
    )


def coach_from_screenshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate advice for playing against each known opponent in each PNG screenshot."""
    work_dir = new_temp_path(spark, "advice")
    screenshots = _screenshots_with_replies(spark, data_dir)
    templates = (
        read_template(spark, data_dir, name)
        for name in ("describe_table", "opponent_advice")
    )
    profiles.publish_profiles(spark, data_dir, work_dir)
    return coaching.coach_from_screenshots(
        screenshots, REPLAY_ASSISTANT, DRY_RUN_ASSISTANT, work_dir, work_dir, *templates
    ).drop("error")


def review_logged_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response to an opponent's action in ``hand_logs``, the model's suggestion, and whether they match."""
    work_dir = new_temp_path(spark, "advice")
    template = read_template(spark, data_dir, "stats_advice")
    profiles.build_stages_reached(ACTION_LOG.read(spark, data_dir), work_dir)
    logs = HAND_LOGS.read(spark, data_dir)
    inference_config = Assistant(MoveDigestModel())
    return reviews.review_hands(
        logs, inference_config, work_dir, work_dir, template
    ).drop("error")
