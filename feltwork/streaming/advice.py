"""Streaming coaching jobs: enrich requests, join them to replies, and generate advice for new screenshots."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from feltwork.functions.times import add_seconds, time_bucket_index, seconds_between
from feltwork.operators.inference import Assistant
from feltwork.operators.lookups import attach_stage_stats
from feltwork.plans import templates
from feltwork.plans.coaching import screenshot_advice
from feltwork.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from feltwork.sources.catalog import BY_STAGE, TableSpec
from feltwork.sources.paths import join
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import Table
from feltwork.streaming.runner import Source, state_store_partitions, start

_REQUEST_PAIR_SCHEMA = build_schema(
    request_id=LONG, reply_id=LONG, snapshot_id=LONG, wait_seconds=DOUBLE
)

REQUEST_STATS = TableSpec(
    "request_stats",
    build_schema(
        build_schema(
            request_id=LONG, player=STRING, seat=STRING, stage=STRING, known=BOOLEAN
        ),
        build_schema(
            n_hands=LONG,
            n_folds=LONG,
            n_raises=LONG,
            raises_per_hand=DOUBLE,
            per_raises_won=DOUBLE,
        ),
    ),
)
REQUEST_PAIRS = TableSpec("request_pairs", _REQUEST_PAIR_SCHEMA)
UNANSWERED_REQUESTS = TableSpec(
    "unanswered_requests", _REQUEST_PAIR_SCHEMA, key=("request_id",)
)


def _deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate the stream by ``key``, no matter how late a duplicate arrives.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each task's Arrow batches.
    """
    selected_df = stream_df.select(key, *columns)
    column_names = [key, *columns]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                column_names, use_threads=False
            ).aggregate([]).to_batches()

    return selected_df.mapInArrow(
        deduplicate_batches, selected_df.schema
    ).dropDuplicates([key])


def stream_opponent_lookup(
    requests_df: DataFrame,
    profile_dir: str,
    table_dir: str,
    state_partitions: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new request to ``request_stats``, enriched with the opponent's profile stats at processing time."""
    spark = requests_df.sparkSession

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Stateful queries run without AQE. Use the caller's session, which has it and so can split a skewed join key.
        enriched_df = attach_stage_stats(
            materialize(batch_df, spark), BY_STAGE.read(spark, profile_dir)
        )
        REQUEST_STATS.at(spark, table_dir).append(enriched_df, label)

    deduped_df = _deduplicate_stream(requests_df, "request_id", *BY_STAGE.key)
    with state_store_partitions(spark, state_partitions):
        return start(
            deduped_df, write_batch, table_dir, REQUEST_STATS.name, trigger_interval
        )


def _pairs(
    requests_df: DataFrame, replies_df: DataFrame, window_seconds: int, num_salts: int
) -> DataFrame:
    """Join the streams on snapshot, time bucket and two salts to spread a hot snapshot across state store keys."""

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(f"{side}_salt", pmod(F.hash(f"{side}_id"), lit(num_salts)))
        return df.withColumn(f"{other_side}_salt", explode(lit(list(range(num_salts)))))

    bucket_seconds = max(2 * window_seconds, 1)
    first_bucket, last_bucket = (
        time_bucket_index(add_seconds("received_at", offset), bucket_seconds)
        for offset in (-window_seconds, window_seconds)
    )
    salted_requests_df = add_salts(
        requests_df.withColumn("period", time_bucket_index("asked_at", bucket_seconds)),
        "request",
        "reply",
    )
    salted_replies_df = add_salts(
        replies_df.withColumn("period", explode(sequence(first_bucket, last_bucket))),
        "reply",
        "request",
    )
    joined_df = salted_requests_df.join(
        salted_replies_df, ["snapshot_id", "period", "request_salt", "reply_salt"]
    )
    candidates_df = joined_df.withColumn(
        "wait_seconds", seconds_between("asked_at", "received_at")
    )
    return candidates_df.filter(F.abs("wait_seconds") <= window_seconds).select(
        *_REQUEST_PAIR_SCHEMA.names
    )


def stream_request_reply_join(
    requests_df: DataFrame,
    replies_df: DataFrame,
    table_dir: str,
    window_seconds: int = 60,
    num_salts: int = 4,
    state_partitions: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to ``request_pairs`` each request and reply with the same snapshot and at most ``window_seconds`` apart.

    A request stays in ``unanswered_requests`` from its arrival until its first match, however late that is. To limit
    skew, the requests and replies of each snapshot and time bucket are salted across ``num_salts`` by ``num_salts``
    join keys, so each key holds only a fraction of either side.
    """
    spark = requests_df.sparkSession
    deduped_requests_df = _deduplicate_stream(
        requests_df, "request_id", "snapshot_id", "asked_at"
    )
    deduped_replies_df = _deduplicate_stream(
        replies_df.filter(col("reply").isNotNull()),
        "reply_id",
        "snapshot_id",
        "received_at",
    )
    pairs_df = _pairs(
        deduped_requests_df, deduped_replies_df, window_seconds, num_salts
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events_df = materialize(batch_df, spark)
        matched_df = events_df.filter(col("reply_id").isNotNull())
        answered_ids_df = matched_df.select("request_id").distinct()
        REQUEST_PAIRS.at(spark, table_dir).append(matched_df, label)
        unanswered_df = events_df.join(answered_ids_df, "request_id", "left_anti")
        UNANSWERED_REQUESTS.at(spark, table_dir).upsert(
            unanswered_df, label, cleared=answered_ids_df
        )

    requests_and_pairs_df = pairs_df.unionByName(
        deduped_requests_df.drop("asked_at"), allowMissingColumns=True
    )
    with state_store_partitions(spark, state_partitions):
        return start(
            requests_and_pairs_df,
            write_batch,
            table_dir,
            REQUEST_PAIRS.name,
            trigger_interval,
        )


def stream_advise_screenshots(
    screenshots: Source,
    inference_config: Assistant,
    table_dir: str,
    template: str = templates.QUICK_ADVICE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append advice or an error for each new PNG to ``screenshot_advice``, never repeating inference for an image."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        schema = build_schema(
            batch_df.select("snapshot_id", "path").schema, advice=STRING, error=STRING
        )
        advice_table = Table(
            batch_df.sparkSession, join(table_dir, "screenshot_advice"), schema
        )
        if not advice_table.holds(label):
            advice_table.append(
                screenshot_advice(batch_df, inference_config, table_dir, template),
                label,
            )

    return start(
        screenshots, write_batch, table_dir, "screenshot_advice", trigger_interval
    )
