"""Streaming source that tails log files while the poker client is still writing them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    decode,
    length,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    struct,
    substr,
    substring,
    when,
)

from feltwork.functions.times import add_seconds
from feltwork.operators.hands import complete_hands_prefix, split_hand_texts
from feltwork.schemas import BOOLEAN, INT, LOG_MANIFEST, LONG, STRING, build_schema
from feltwork.sources.folders import fetch_files, list_log_files
from feltwork.sources.log_pieces import decode_content
from feltwork.sources.scans import MAX_WHOLE_FILE_BYTES, FileChangePolicy
from feltwork.sources.scratch import materialize_with_count
from feltwork.streaming.ledger import FolderSource, BatchResult, length_mismatch_reason

# Per-file progress: the bytes and hands ingested so far, and the digest of those bytes.
_PROGRESS_SCHEMA = build_schema(
    stored_bytes=LONG, n_hands=INT, digest=STRING, round_no=INT
)


def idle_for(seconds: int) -> Column:
    """Return a ``closed`` condition that is true once a file has not been modified for ``seconds``."""
    return add_seconds("modified", seconds) <= current_timestamp()


@dataclass(frozen=True, eq=False)
class TailingLogSource(FolderSource):
    """Emit each complete hand in a folder's log files exactly once, in chunks like those of ``read_log_pieces``.

    A hand is complete once it is followed by three line endings or its file is ``closed``. ``closed`` is either a
    boolean for all files or a condition on ``path``, ``length`` and ``modified``, such as ``idle_for``. An incomplete
    hand is withheld, even if it is cut off mid-line or mid-character. Each batch that detects a change is one read
    round, and its chunks carry that ``round_no``. Closing a fully ingested file has no effect, so it is not re-read.

    A file is quarantined if it ``vanished``, ``shrank``, or was ``rewritten`` so that it no longer starts with the
    ingested bytes. Ingestion resumes from the saved offset once that prefix matches again. To verify the prefix, a
    changed file is read from the beginning, but only its new hands are parsed. A file that cannot be opened counts as
    vanished until it is readable, and a file over 2 GB is quarantined as ``too_large``.

    Set ``rotating`` if the client truncates and reuses its log files. A file that no longer starts with the ingested
    bytes is then read from the beginning, and hand numbering continues from the earlier hands, so file and hand
    number remain a unique key. The file is recorded as ``rotated`` with the ``stored_bytes`` of its previous content;
    any remainder of that content was an incomplete hand. A file read while it is being overwritten with a copy of
    itself also looks rotated, and its hands are emitted again.
    """

    spark: SparkSession
    folder: str
    closed: Column | bool = False
    files_per_batch: int | None = None
    rotating: bool = False

    known_schema = build_schema(LOG_MANIFEST, closed=BOOLEAN, progress=_PROGRESS_SCHEMA)

    def look(self, state_df: DataFrame) -> DataFrame:
        listing_df = list_log_files(self.spark, self.folder).withColumn(
            "closed", lit(self.closed)
        )
        return listing_df.join(state_df.select("path"), "path", "full").fillna(
            {"closed": False}
        )

    def due(self, entries_df: DataFrame, state_df: DataFrame) -> DataFrame:
        previous_df = state_df.select(
            "path", struct("length", "modified", "closed").alias("before"), "progress"
        )
        unchanged = [
            col(name).eqNullSafe(col("before")[name]) for name in ("length", "modified")
        ]
        has_pending_bytes = ~col("length").eqNullSafe(col("progress.stored_bytes"))
        newly_closed = col("closed") & ~col("before.closed") & has_pending_bytes
        return entries_df.join(previous_df, "path", "left").filter(
            ~(unchanged[0] & unchanged[1]) | newly_closed
        )

    def fetch(self, pending_df: DataFrame, state_df: DataFrame) -> DataFrame:
        round_no = 1 + (state_df.agg(F.max("progress.round_no")).first()[0] or 0)
        contents_df = fetch_files(
            pending_df.dropna(subset="length"), self.folder, FileChangePolicy.READ
        ).select("path", "content")
        content, start, end, found_length = map(
            col, ("content", "start", "end", "found_length")
        )
        files_df = contents_df.join(pending_df, "path").withColumns(
            {
                "found_length": octet_length(content).cast("long"),
                "start": coalesce("progress.stored_bytes", lit(0)),
                "first_hand_no": coalesce("progress.n_hands", lit(0)),
            }
        )

        def hash_prefix(n_bytes: Column) -> Column:
            return sha2(substring(content, 1, n_bytes), 256)

        # A file that has grown since it was listed as closed is still being written.
        is_closed = col("closed") & (found_length == col("length"))
        # Latin-1 maps each byte to one character, so lengths are in bytes and a partial multi-byte character is safe.
        complete_bytes = length(
            complete_hands_prefix(decode(substr(content, start + 1), "ISO-8859-1"))
        )
        prefix_matches = (start == 0) | (hash_prefix(start) == col("progress.digest"))
        files_df = files_df.withColumns({"closed": is_closed, "intact": prefix_matches})
        is_rotated, is_rewritten = (
            ~col("intact") & lit(enabled)
            for enabled in (self.rotating, not self.rotating)
        )
        files_df = files_df.withColumn("start", when(is_rotated, 0).otherwise(start))
        files_df = files_df.withColumn(
            "end",
            when(is_rewritten, start)
            .when(is_closed, found_length)
            .otherwise(start + complete_bytes),
        )
        chunks_df = files_df.withColumns(
            {
                "digest": when(end > start, hash_prefix(end)).otherwise(
                    col("progress.digest")
                ),
                "content": substring(content, start + 1, end - start),
                "round_no": lit(round_no),
            }
        )
        n_hands = (col("first_hand_no") + size(split_hand_texts("text"))).alias(
            "n_hands"
        )
        new_progress = struct(
            end.alias("stored_bytes"), n_hands, "digest", "round_no"
        ).alias("reached")
        read_status = struct("found_length", "closed", "intact", new_progress).alias(
            "read"
        )
        return decode_content(chunks_df).select(
            "path", "modified", "text", "first_hand_no", "round_no", read_status
        )

    def settle(self, pending_df: DataFrame, fetched_df: DataFrame) -> BatchResult:
        is_unread = col("read").isNull()
        is_too_large = col("length") > MAX_WHOLE_FILE_BYTES
        found_length = coalesce("read.found_length", when(is_too_large, col("length")))
        is_rotated = ~col("read.intact") & lit(self.rotating)
        stored_bytes = when(~is_rotated, col("read.reached.stored_bytes"))
        files_df = pending_df.join(
            fetched_df.select("path", "read"), "path", "left"
        ).withColumns(
            {
                "stored_bytes": coalesce(stored_bytes, "progress.stored_bytes", lit(0)),
                "expected_length": coalesce(
                    "before.length", when(is_unread, col("length"))
                ),
                "found_length": found_length,
                "length": found_length,
                "modified": when(found_length.isNotNull(), col("modified")),
                "closed": coalesce("read.closed", "closed"),
                "progress": coalesce("read.reached", "progress"),
            }
        )
        fallback_reason = when(is_unread, "too_large").when(
            ~col("read.intact"), "rewritten"
        )
        reason = coalesce(
            when(is_rotated, "rotated"),
            nullif(length_mismatch_reason(), lit("grew")),
            fallback_reason,
        )
        files_df, n_quarantined = materialize_with_count(
            files_df.withColumn("reason", reason), "reason"
        )
        quarantine_df = files_df.dropna(subset="reason") if n_quarantined else None
        return BatchResult(
            fetched_df.filter(col("text") != "").drop("read"), quarantine_df, files_df
        )

    def standing(self, quarantine_record: Column) -> dict[str, Column]:
        # Any change implies recovery: a file that changed but was still unusable would have a newer quarantine record.
        stored_bytes = col("progress.stored_bytes")
        has_changed = ~col("length").eqNullSafe(quarantine_record.found_length) | (
            stored_bytes > quarantine_record.stored_bytes
        )
        return {
            "stored_bytes": stored_bytes,
            "recovered": (quarantine_record.reason == "rotated") | has_changed,
        }
