"""Streaming source for a folder in which files arrive fully written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from feltwork.schemas import LOG_MANIFEST, LONG, build_schema
from feltwork.sources.folders import list_log_files
from feltwork.sources.scratch import materialize_with_count
from feltwork.streaming.ledger import FolderSource, BatchResult, length_mismatch_reason


@dataclass(frozen=True)
class WatchedFolder(FolderSource):
    """Ingest each file ending in ``suffix`` from a flat folder exactly once, regardless of its name or size.

    ``read`` loads the files in a listing, omitting any that cannot be read as listed. Such a file is quarantined, the
    batch continues without it, and the next poll enqueues it again. A file whose length changes after ingestion is
    also quarantined, but is not re-read because its rows are already stored; use ``TailingLogSource`` for such files.
    With ``skip_uploads``, names starting with ``.`` or ``_`` are treated as in-progress uploads and ignored.
    """

    spark: SparkSession
    folder: str
    read: Callable[[DataFrame], DataFrame]
    files_per_batch: int | None = None
    skip_uploads: bool = False
    suffix: str = ""

    known_schema = build_schema(LOG_MANIFEST, stored_bytes=LONG)

    def look(self, state_df: DataFrame) -> DataFrame:
        listing_df = list_log_files(self.spark, self.folder).filter(
            col("path").endswith(self.suffix)
        )
        if self.skip_uploads:
            listing_df = listing_df.filter(~col("path").rlike(r"^[._]|\._COPYING_$"))
        return listing_df.withColumn("closed", lit(True))

    def due(self, entries_df: DataFrame, state_df: DataFrame) -> DataFrame:
        previous_df = state_df.select(
            "path", col("length").alias("known_length"), "stored_bytes"
        )
        joined_df = entries_df.join(previous_df, "path", "left")
        return joined_df.filter(~col("length").eqNullSafe(col("known_length"))).fillna(
            {"stored_bytes": 0}
        )

    def fetch(self, pending_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return self.read(pending_df.filter(col("stored_bytes") == 0))

    def settle(self, pending_df: DataFrame, fetched_df: DataFrame) -> BatchResult:
        is_ingested = col("taken")
        stored_bytes = col("stored_bytes")
        flagged_df = pending_df.join(
            fetched_df.select("path", lit(True).alias("taken")).distinct(),
            "path",
            "left",
        )
        files_df, n_skipped = materialize_with_count(
            flagged_df, when(is_ingested.isNull(), 1)
        )
        quarantine_df = None
        if n_skipped:
            listing_df = list_log_files(pending_df.sparkSession, self.folder).select(
                "path", col("length").alias("found_length")
            )
            expected_length = when(stored_bytes > 0, col("known_length")).otherwise(
                col("length")
            )
            skipped_df = (
                files_df.filter(is_ingested.isNull())
                .join(listing_df, "path", "left")
                .withColumn("expected_length", expected_length)
            )
            quarantine_df = skipped_df.withColumn(
                "reason", coalesce(length_mismatch_reason(), lit("unreadable"))
            )
        state_df = files_df.filter(is_ingested | (stored_bytes > 0))
        state_df = state_df.withColumn(
            "stored_bytes", when(is_ingested, col("length")).otherwise(stored_bytes)
        )
        return BatchResult(fetched_df, quarantine_df, state_df)

    def standing(self, quarantine_record: Column) -> dict[str, Column]:
        stored_bytes = col("stored_bytes")
        return {
            "stored_bytes": stored_bytes,
            "recovered": (quarantine_record.stored_bytes == 0)
            & (stored_bytes == col("length")),
        }
