"""Review archived hands with a model to find the moves that it would have played differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    regexp_extract,
    reverse,
)

from feltwork.operators.hands import parse_accepted_hands
from feltwork.operators.inference import Assistant
from feltwork.operators.joins import skew_join
from feltwork.operators.lookups import (
    PLAYER_SEAT_KEY,
    SEAT_RECORD_COLUMNS,
    seat_records,
)
from feltwork.operators.replay import hero_response_moves
from feltwork.plans import templates
from feltwork.plans.answers import query_model
from feltwork.sources.catalog import STAGES_REACHED
from feltwork.sources.folders import read_log_pieces
from feltwork.sources.paths import join
from feltwork.sources.scratch import scratch_scope
from feltwork.sources.tables import write_table

_SITUATION_FORMAT = "cards %s; board %s; pot %s; stack %s; to call %s"


def review_hands(
    logs: DataFrame,
    config: Assistant,
    profile_dir: str,
    table_dir: str,
    template: str = templates.REVIEW,
) -> DataFrame:
    """Overwrite ``reviewed_moves`` with the ``hero_response_moves``, the model's ``advice`` and an ``agrees`` flag.

    The prompt includes the actual table state and the opponent's stored stats for their seat. The model agrees if the
    last word of its reply matches the move played, ignoring case and trailing punctuation. Failed calls have an
    ``error`` instead. Identical prompts share one call, and a rerun only makes calls that have no cached reply.
    """
    spark = logs.sparkSession
    seat_stats = seat_records(STAGES_REACHED.read(spark, profile_dir))
    amounts = (col(name).cast("string") for name in ("pot", "stack", "to_call"))
    situation = format_string(
        _SITUATION_FORMAT, "hole_cards", coalesce("board", lit("")), *amounts
    ).alias("situation")
    with scratch_scope(spark):
        moves = hero_response_moves(parse_accepted_hands(logs)).withColumnRenamed(
            "opponent", "player"
        )
        enriched = skew_join(moves, seat_stats, PLAYER_SEAT_KEY, "left").fillna(
            0, list(SEAT_RECORD_COLUMNS)
        )
        prompt_inputs = enriched.select(
            "hand_id",
            "line_no",
            "hero",
            "stage",
            "verb",
            *PLAYER_SEAT_KEY,
            "play",
            *SEAT_RECORD_COLUMNS,
            situation,
        )
        responses = query_model(
            prompt_inputs, template, config, join(table_dir, "review_answers")
        )
        last_word = lower(
            reverse(regexp_extract(reverse("reply"), r"[\p{L}\p{N}]+", 0))
        )
        agrees = (last_word == col("verb")).alias("agrees")
        reviewed = responses.select(
            *prompt_inputs.columns[:-1], col("reply").alias("advice"), agrees, "error"
        )
        return write_table(
            reviewed.withColumnRenamed("player", "opponent"),
            join(table_dir, "reviewed_moves"),
        )


def review_log_folder(
    spark: SparkSession,
    log_dir: str,
    config: Assistant,
    profile_dir: str,
    table_dir: str,
    template: str = templates.REVIEW,
) -> DataFrame:
    """Run ``review_hands`` on all files in ``log_dir``."""
    with scratch_scope(spark):
        return review_hands(
            read_log_pieces(spark, log_dir), config, profile_dir, table_dir, template
        )
