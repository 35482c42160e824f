"""Batch coaching jobs that generate advice from screenshots and requests using a language model and player profiles.

Every job caches the raw model responses before using them, so a rerun only sends requests that have no reply yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    inline_outer,
    lit,
    when,
)

from feltwork.errors import RejectedRecordError
from feltwork.operators.inference import Assistant
from feltwork.operators.joins import skew_join
from feltwork.operators.lookups import (
    PLAYER_SEAT_KEY,
    SEAT_RECORD_COLUMNS,
    seat_records,
)
from feltwork.operators.prompts import with_image_data_url, filter_png
from feltwork.operators.replies import (
    ENTRY_FIELDS,
    latest_replies,
    decode_replies,
    explode_reply_players,
    usable_opponents,
)
from feltwork.plans import templates
from feltwork.plans.answers import query_model
from feltwork.sources.catalog import BY_STAGE, STAGES_REACHED
from feltwork.sources.paths import join
from feltwork.sources.scratch import scratch_scope
from feltwork.sources.tables import write_table

_REQUEST_FIELDS = ("hero", "player", "stage", "seat", "play")


def _encode_screenshots(screenshots: DataFrame, config: Assistant) -> DataFrame:
    encoded = with_image_data_url(filter_png(screenshots), config.media_type)
    return encoded.select("snapshot_id", "path", "hero", "data_url", *config.context)


def screenshot_advice(
    screenshots: DataFrame, config: Assistant, table_dir: str, template: str
) -> DataFrame:
    """Return ``(snapshot_id, path, advice, error)`` per PNG. Identical image and prompt pairs share one model call."""
    responses = query_model(
        _encode_screenshots(screenshots, config),
        template,
        config,
        join(table_dir, "screenshot_answers"),
    )
    return responses.select(
        "snapshot_id", "path", col("reply").alias("advice"), "error"
    )


def advise_screenshots(
    screenshots: DataFrame,
    config: Assistant,
    table_dir: str,
    template: str = templates.QUICK_ADVICE,
) -> DataFrame:
    """Ask the model what is missing and which move to make for each ``(snapshot_id, path, hero, content)`` row."""
    with scratch_scope(screenshots.sparkSession):
        advice = screenshot_advice(screenshots, config, table_dir, template)
        return write_table(advice, join(table_dir, "screenshot_advice"))


def answer_requests(
    requests: DataFrame, config: Assistant, table_dir: str, template: str
) -> DataFrame:
    """Render ``template`` for each distinct advice request and return the model's ``reply`` or an ``error``."""
    with scratch_scope(requests.sparkSession):
        responses = query_model(
            requests.distinct(),
            template,
            config,
            join(table_dir, "request_answers"),
            ("request_id",),
        )
        return write_table(
            responses.select("request_id", "reply", "error"),
            join(table_dir, "request_replies"),
        )


def store_reply_players(
    replies: DataFrame, table_dir: str, strict: bool = False
) -> DataFrame:
    """Decode the distinct replies into ``decoded_replies``, and return one row per listed player.

    Malformed replies are also written to ``unreadable_replies`` with their ``fault``. If ``strict``, they fail the job.
    """
    decoded = write_table(
        decode_replies(replies.distinct()), join(table_dir, "decoded_replies")
    )
    malformed = decoded.filter(col("fault").isNotNull()).select(
        *replies.columns, "fault"
    )
    malformed = write_table(malformed, join(table_dir, "unreadable_replies"))
    if strict and (reply := malformed.select("reply_id", "fault").first()):
        raise RejectedRecordError(
            f"reply {reply.reply_id} is unreadable: {reply.fault}"
        )
    return explode_reply_players(decoded)


def store_descriptions(
    screenshots: DataFrame,
    config: Assistant,
    table_dir: str,
    template: str,
    list_players: bool = True,
) -> DataFrame:
    """Overwrite ``table_descriptions`` with one row per PNG: a ``situation`` and ``opponents``, or an ``error``."""
    with scratch_scope(screenshots.sparkSession):
        images = _encode_screenshots(screenshots, config)
        responses = query_model(
            images,
            template,
            config,
            join(table_dir, "description_answers"),
            ("snapshot_id",),
        )
        if list_players:
            error = coalesce("error", "fault")
            opponents = usable_opponents(col("entries"), col("hero"))
            output_columns = {
                "situation": when(error.isNull(), col("situation")),
                "opponents": opponents,
                "error": error,
            }
            responses = decode_replies(responses)
        else:
            null_opponents = lit(None).cast(
                "array<struct<player: string, stage: string, seat: string>>"
            )
            output_columns = {
                "situation": col("reply"),
                "opponents": null_opponents,
                "error": col("error"),
            }
        descriptions = responses.withColumns(output_columns).select(
            "snapshot_id", "path", "hero", *output_columns
        )
        return write_table(descriptions, join(table_dir, "table_descriptions"))


def describe_tables(
    screenshots: DataFrame,
    config: Assistant,
    table_dir: str,
    template: str | None = None,
    list_players: bool = True,
) -> DataFrame:
    """Return one row per screenshot and usable opponent, or a single row for a screenshot with an error or no opponents.

    If ``list_players`` is false, the model is asked only for a description and its full reply is the situation.
    """
    template = template or (
        templates.DESCRIBE_TABLE if list_players else templates.DESCRIBE_ONLY
    )
    descriptions = store_descriptions(
        screenshots, config, table_dir, template, list_players
    )
    return descriptions.select(
        "snapshot_id", "situation", inline_outer("opponents"), "error"
    )


def _restate_and_advise(
    prompt_inputs: DataFrame,
    key: tuple[str, ...],
    config: Assistant,
    template: str,
    table_dir: str,
    cache_name: str,
) -> DataFrame:
    """Ask the model to restate each snapshot's ``situation``, then request a move based on the restatement.

    Adds ``current_situation``, ``optimal_move`` and the ``error`` of whichever call failed first.
    """
    restated = query_model(
        prompt_inputs,
        templates.RESTATE,
        config,
        join(table_dir, "restatement_answers"),
        ("snapshot_id",),
    )
    advice_inputs = restated.drop("situation").withColumnsRenamed(
        {"reply": "situation", "error": "first_error"}
    )
    responses = query_model(
        advice_inputs.filter(col("first_error").isNull()),
        template,
        config,
        join(table_dir, cache_name),
        key,
    )
    results = responses.unionByName(
        advice_inputs.filter(col("first_error").isNotNull()), allowMissingColumns=True
    )
    error = coalesce("first_error", "error")
    current_situation = when(error.isNull(), col("situation"))
    return results.withColumns(
        {
            "current_situation": current_situation,
            "optimal_move": col("reply"),
            "error": error,
        }
    )


def advise_with_stats(
    requests: DataFrame,
    replies: DataFrame,
    config: Assistant,
    profile_dir: str,
    table_dir: str,
    template: str = templates.STATS_ADVICE,
) -> DataFrame:
    """Generate advice for each distinct request from its snapshot's latest description and the opponent's stats."""
    valid_replies = decode_replies(latest_replies(replies)).filter(
        col("fault").isNull()
    )
    plays = skew_join(
        requests.distinct(),
        valid_replies.select("snapshot_id", "situation"),
        ["snapshot_id"],
        "left",
    )
    return advise_plays(plays, config, profile_dir, table_dir, template)


def advise_plays(
    plays: DataFrame,
    config: Assistant,
    profile_dir: str,
    table_dir: str,
    template: str = templates.STATS_ADVICE,
) -> DataFrame:
    """Generate advice for requests that already include a ``situation``, using the opponent's stored stats."""
    spark = plays.sparkSession
    seat_stats = seat_records(STAGES_REACHED.read(spark, profile_dir))
    enriched = skew_join(plays, seat_stats, PLAYER_SEAT_KEY, "left").fillna(
        0, list(SEAT_RECORD_COLUMNS)
    )
    has_null_field = greatest(*(col(name).isNull() for name in _REQUEST_FIELDS))
    validation_error = when(col("situation").isNull(), "no_description").when(
        has_null_field, "null_slot"
    )
    prompt_inputs = enriched.withColumns(
        {
            "obstacle": validation_error,
            "situation": when(validation_error.isNull(), col("situation")),
        }
    )
    with scratch_scope(spark):
        responses = _restate_and_advise(
            prompt_inputs,
            ("request_id",),
            config,
            template,
            table_dir,
            "request_advice_answers",
        )
        advice = responses.select(
            "request_id",
            "snapshot_id",
            "player",
            *SEAT_RECORD_COLUMNS,
            "current_situation",
            "optimal_move",
            coalesce("obstacle", "error").alias("error"),
        )
        return write_table(advice, join(table_dir, "request_advice"))


def coach_from_screenshots(
    screenshots: DataFrame,
    describe_config: Assistant,
    advice_config: Assistant,
    profile_dir: str,
    table_dir: str,
    describe_template: str = templates.DESCRIBE_TABLE,
    advice_template: str = templates.OPPONENT_ADVICE,
) -> DataFrame:
    """Describe each screenshot, then generate advice against every opponent who has stored stats for their seat.

    Screenshots without a valid description are written to ``undescribed_screenshots``.
    """
    spark = screenshots.sparkSession
    seat_stats = seat_records(STAGES_REACHED.read(spark, profile_dir))
    raise_rates = BY_STAGE.read(spark, profile_dir).select(
        *ENTRY_FIELDS, "raises_per_hand"
    )
    descriptions = store_descriptions(
        screenshots, describe_config, table_dir, describe_template
    )
    failed_descriptions = descriptions.filter(col("error").isNotNull()).select(
        "snapshot_id", "path", "error"
    )
    write_table(failed_descriptions, join(table_dir, "undescribed_screenshots"))

    opponents = descriptions.select(
        "snapshot_id", "hero", "situation", inline("opponents")
    )
    prompt_inputs = skew_join(
        skew_join(opponents, seat_stats, PLAYER_SEAT_KEY),
        raise_rates,
        ENTRY_FIELDS,
        "left",
    )
    key = ("snapshot_id", *ENTRY_FIELDS)
    with scratch_scope(spark):
        responses = _restate_and_advise(
            prompt_inputs,
            key,
            advice_config,
            advice_template,
            table_dir,
            "opponent_advice_answers",
        )
        advice = responses.select(
            *key,
            *SEAT_RECORD_COLUMNS,
            "raises_per_hand",
            "current_situation",
            "optimal_move",
            "error",
        )
        return write_table(advice, join(table_dir, "opponent_advice"))
