"""Streaming jobs that maintain tables from incoming log files.

Files can arrive arbitrarily late, so there is no watermark. State is stored in Parquet tables rather than in keyed
state, which lets each batch be pre-aggregated within its tasks before the shuffle and read only the relevant part of
the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, md5
from pyspark.sql.streaming import StreamingQuery

from feltwork.operators import increments
from feltwork.operators.action_log import build_action_log, sourced_log
from feltwork.operators.hands import parse_accepted_hands
from feltwork.operators.ranking import first_per_key
from feltwork.operators.sessions import SESSION_GAP_SECONDS, presences
from feltwork.plans.deliveries import append_hand_logs, update_by_stage
from feltwork.plans.ingest import validate_hands
from feltwork.schemas import (
    ACTION_LOG,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from feltwork.sources.catalog import REJECTED_HANDS, TableSpec
from feltwork.sources.scratch import materialize
from feltwork.streaming.growing import TailingLogSource
from feltwork.streaming.ledger import FileLedger
from feltwork.streaming.runner import Source, start, watch_logs

_TABLE_HOUR_KEY = build_schema(table_name=STRING, hour_start=TIMESTAMP)

FOLLOWED_LOG = TableSpec(
    "followed_log",
    build_schema(
        build_schema(path=STRING, hand_no=INT, row_no=INT, round_no=INT), ACTION_LOG
    ),
)
UNIQUE_HANDS = TableSpec(
    "unique_hands",
    build_schema(
        text_md5=STRING,
        hand_id=STRING,
        table_name=STRING,
        date_time=STRING,
        n_lines=INT,
        path=STRING,
        hand_text=STRING,
    ),
)
TABLE_VISITS = TableSpec(
    "table_visits",
    build_schema(
        _TABLE_HOUR_KEY,
        hand_id=STRING,
        player=STRING,
        saw_flop=BOOLEAN,
        largest_win=DOUBLE,
    ),
)
TABLE_ACTIVITY = TableSpec(
    "table_activity",
    build_schema(
        _TABLE_HOUR_KEY, n_hands=LONG, n_flops=LONG, n_players=LONG, largest_win=DOUBLE
    ),
    key=("table_name", "hour_start"),
)
PRESENCES = TableSpec(
    "presences",
    build_schema(player=STRING, played_at=TIMESTAMP, hand_id=STRING, table_name=STRING),
)
PLAYER_SESSIONS = TableSpec(
    "player_sessions",
    build_schema(
        player=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        n_hands=LONG,
        n_tables=LONG,
    ),
    key=("player", "started_at"),
)


def ingest_stream(
    logs: Source, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each new file's rows to ``action_log`` and its invalid hands to ``rejected_hands``."""
    return start(
        logs,
        lambda batch, label: append_hand_logs(batch, table_dir, label),
        table_dir,
        "action_log",
        every,
    )


def tail_log_files(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    closed: Column | bool = False,
    every: str | None = None,
    rotating: bool = False,
) -> StreamingQuery:
    """Append each hand to ``followed_log`` as soon as it is complete, while the poker client is still writing its file.

    Each row includes its source file, its position in that file and the ``round_no`` of the read that stored it.
    Invalid hands go to ``rejected_hands`` once complete. See ``TailingLogSource`` for ``closed`` and ``rotating``; it
    can also be used as the source of the other jobs.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        if first_row := batch.select("round_no").first():
            accepted, rejected = validate_hands(batch)
            actions = sourced_log(accepted).withColumn(
                "round_no", lit(first_row.round_no)
            )
            REJECTED_HANDS.at(batch.sparkSession, table_dir).append(rejected, label)
            FOLLOWED_LOG.at(batch.sparkSession, table_dir).append(actions, label)

    return start(
        TailingLogSource(spark, log_dir, closed, rotating=rotating),
        write_batch,
        table_dir,
        FOLLOWED_LOG.name,
        every,
    )


def review_set_aside(
    spark: SparkSession,
    table_dir: str,
    stream_name: str = "action_log",
    tailing: bool = False,
) -> DataFrame:
    """Return the files quarantined by the stream that writes the table ``stream_name``, with their recovery status.

    Does not need the log folder and can be called while the stream is running. See ``FileLedger.review_set_aside``
    for the columns. Set ``tailing`` if a stream other than ``followed_log`` uses ``TailingLogSource`` as its source.
    """
    source_factory = (
        TailingLogSource if tailing or stream_name == FOLLOWED_LOG.name else watch_logs
    )
    return FileLedger(
        source_factory(spark, ""), table_dir, stream_name
    ).review_set_aside()


def stream_by_stage(
    logs: Source, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest like ``ingest_stream`` and keep ``by_stage`` consistent with a full rebuild. Run only one of the two."""
    return start(
        logs,
        lambda batch, label: update_by_stage(batch, table_dir, label),
        table_dir,
        "action_log",
        every,
    )


def stream_unique_hands(
    logs: Source, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append accepted hands to ``unique_hands``, deduplicating by exact text across all batches."""

    def write_batch(batch: DataFrame, label: str) -> None:
        table = UNIQUE_HANDS.at(batch.sparkSession, table_dir)
        hands = (
            parse_accepted_hands(batch)
            .withColumn("text_md5", md5("hand_text"))
            .select(*table.schema.names)
        )
        deduplicated = materialize(first_per_key(hands, ["text_md5"], ["path"]))
        existing = increments.filter_to_batch_range(
            table.read_or_empty(), deduplicated, "hand_id"
        )
        duplicates = existing.join(deduplicated, "text_md5", "left_semi")
        table.append(deduplicated.join(duplicates, "text_md5", "left_anti"), label)

    return start(logs, write_batch, table_dir, UNIQUE_HANDS.name, every)


def stream_table_activity(
    logs: Source, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``table_activity``: exact hand, flop and player counts and the largest win per table and hour."""

    def write_batch(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        visits_table = TABLE_VISITS.at(spark, table_dir).append(
            increments.table_visits(build_action_log(batch)), label
        )
        hourly_updates = increments.table_activity_changes(
            visits_table.read(), visits_table.appended(label)
        )
        TABLE_ACTIVITY.at(spark, table_dir).upsert(hourly_updates, label)

    return start(logs, write_batch, table_dir, TABLE_ACTIVITY.name, every)


def stream_player_sessions(
    logs: Source,
    table_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``player_sessions``, replacing sessions that a later file extends or merges."""

    def write_batch(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        presences_table = PRESENCES.at(spark, table_dir).append(
            presences(parse_accepted_hands(batch)), label
        )
        sessions_table = PLAYER_SESSIONS.at(spark, table_dir)
        new_presences = presences_table.appended(label)
        affected = materialize(
            increments.find_affected_sessions(
                sessions_table.read_or_empty(), new_presences, gap_seconds
            )
        )
        updates = increments.session_changes(
            presences_table.read(), new_presences, affected, gap_seconds
        )
        sessions_table.upsert(updates, label, cleared=affected)

    return start(logs, write_batch, table_dir, PLAYER_SESSIONS.name, every)
