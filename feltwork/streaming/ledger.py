"""Streaming ingestion from a folder whose files may change or disappear at any time.

Spark's file source skips some file names, keeps all the others in memory and never revisits a file. Instead, each poll
of the folder enqueues the files that need processing as entries in a ledger, and the stream reads that ledger. A batch
of entries is then consumed in an order that is safe to interrupt at any point:

1. The file contents are read once and staged, so a replay sees the same bytes even if the files have since changed.
2. The job writes its rows, and files that could not be ingested go to the quarantine table ``<stream>_set_aside``.
3. The file state table is updated. This commits the batch, and anything it does not cover is enqueued again by the
   next poll.

Only the state table, which is compacted as it grows, is ever compared with the folder. Duplicate ledger entries are
harmless, and consumed entries can be deleted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, desc, struct, when
from pyspark.sql.types import StructType

from feltwork.operators.ranking import first_per_key
from feltwork.schemas import (
    BOOLEAN,
    LOG_MANIFEST,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from feltwork.sources import paths
from feltwork.sources.catalog import TableSpec
from feltwork.sources.scratch import materialize_with_count, scratch_scope
from feltwork.sources.tables import CHECKPOINTS_DIR, Table, new_label

BatchWriter = Callable[[DataFrame, str], object]

LEDGER_SCHEMA = build_schema(LOG_MANIFEST, closed=BOOLEAN, listed_at=TIMESTAMP)
_QUARANTINE_SCHEMA = build_schema(
    path=STRING,
    reason=STRING,
    expected_length=LONG,
    found_length=LONG,
    stored_bytes=LONG,
    noticed_at=TIMESTAMP,
)


def quarantine_table_spec(stream_name: str) -> TableSpec:
    """Return the spec of the table of files a stream could not ingest as expected, with the bytes stored for each."""
    return TableSpec(f"{stream_name}_set_aside", _QUARANTINE_SCHEMA)


def length_mismatch_reason() -> Column:
    """Return the quarantine ``reason`` from comparing ``found_length`` to ``expected_length``; null if they match."""
    found_length = col("found_length")
    expected_length = col("expected_length")
    return (
        when(found_length.isNull(), "vanished")
        .when(found_length < expected_length, "shrank")
        .when(found_length > expected_length, "grew")
    )


class BatchResult(NamedTuple):
    """The result of one batch: the ``rows`` for the job, any files to quarantine, and the file state updates."""

    rows: DataFrame
    set_aside: DataFrame | None
    known: DataFrame


class FolderSource(ABC):
    """Base class for folder-based stream sources. Each file's state is a ``known_schema`` row keyed by ``path``."""

    known_schema: ClassVar[StructType]
    spark: SparkSession
    files_per_batch: int | None

    @abstractmethod
    def look(self, state_df: DataFrame) -> DataFrame:
        """List the current ``(path, length, modified, closed)`` of each file."""

    @abstractmethod
    def due(self, entries_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the entries for new or changed files, with any extra columns that ``fetch`` and ``settle`` need."""

    @abstractmethod
    def fetch(self, pending_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Read the pending files. Called once per batch."""

    @abstractmethod
    def settle(self, pending_df: DataFrame, fetched_df: DataFrame) -> BatchResult:
        """Determine the output rows, quarantine records and state updates for the pending files."""

    @abstractmethod
    def standing(self, quarantine_record: Column) -> dict[str, Column]:
        """Return columns for a file's ``stored_bytes`` and whether it has ``recovered`` since ``quarantine_record``."""


@dataclass(frozen=True)
class FileLedger:
    """The ledger and file state of the stream ``name``, stored next to its checkpoint in ``table_dir``."""

    source: FolderSource
    table_dir: str
    name: str

    @property
    def entry_dir(self) -> str:
        """The directory that holds the ledger entries as plain Parquet."""
        return self._beside_checkpoint("ledger")

    def announce(self) -> None:
        """Poll the folder and append a ledger entry for each file that needs processing."""
        spark = self.source.spark
        filesystem, hadoop_path = paths.get_fs_and_path(spark, self.entry_dir)
        filesystem.mkdirs(hadoop_path)
        with scratch_scope(spark):
            state_df = self._known(spark).read_or_empty()
            listing_df = self.source.look(state_df).withColumn(
                "listed_at", current_timestamp()
            )
            entries_df, n_entries = materialize_with_count(
                self.source.due(listing_df, state_df).select(*LEDGER_SCHEMA.names)
            )
            if n_entries:
                writer = entries_df.write.option(
                    "maxRecordsPerFile", self.source.files_per_batch or 0
                )
                writer.parquet(self.entry_dir, mode="append")

    def consume(
        self, entries_df: DataFrame, label: str, write_batch: BatchWriter
    ) -> None:
        """Read the files in a batch of entries and pass their rows to ``write_batch``, unless already committed."""
        spark = entries_df.sparkSession
        state_table = self._known(spark)
        if state_table.holds(label):
            return
        state_df = state_table.read_or_empty()
        latest_df = first_per_key(entries_df, ["path"], [desc("listed_at")])
        pending_df, n_pending = materialize_with_count(
            self.source.due(latest_df, state_df)
        )
        if not n_pending:
            return
        with self._set_down(
            spark, label, lambda: self.source.fetch(pending_df, state_df)
        ) as fetched_df:
            result = self.source.settle(pending_df, fetched_df)
            write_batch(result.rows, label)
            if result.set_aside is not None:
                quarantine_df = result.set_aside.withColumn(
                    "noticed_at", current_timestamp()
                )
                quarantine_table_spec(self.name).at(spark, self.table_dir).append(
                    quarantine_df, label
                )
            state_table.upsert(result.known, label)

    def review_set_aside(self) -> DataFrame:
        """Return one row per file that was ever quarantined, to identify those that still need manual attention.

        Each row has ``n_times``, ``first_noticed`` and ``last_noticed``, the latest ``reason`` and ``found_length``,
        the current ``stored_bytes``, and whether the stream has ``recovered`` the file automatically.
        """
        spark = self.source.spark
        latest_record = col("noted")
        quarantine_df = (
            quarantine_table_spec(self.name).at(spark, self.table_dir).read_or_empty()
        )
        files_df = quarantine_df.groupBy("path").agg(
            count("*").alias("n_times"),
            F.min("noticed_at").alias("first_noticed"),
            F.max(struct("noticed_at", "reason", "found_length", "stored_bytes")).alias(
                "noted"
            ),
        )
        status_df = files_df.join(
            self._known(spark).read_or_empty(), "path", "left"
        ).withColumns(self.source.standing(latest_record))
        latest_cols = (
            latest_record.noticed_at.alias("last_noticed"),
            "noted.reason",
            "noted.found_length",
        )
        report_df = status_df.select(
            "path",
            "n_times",
            "first_noticed",
            *latest_cols,
            "stored_bytes",
            "recovered",
        )
        return report_df.fillna({"stored_bytes": 0, "recovered": False})

    def _beside_checkpoint(self, suffix: str) -> str:
        return paths.join(self.table_dir, CHECKPOINTS_DIR, f"{self.name}_{suffix}")

    def _known(self, spark: SparkSession) -> Table:
        return Table(
            spark,
            self._beside_checkpoint("files"),
            self.source.known_schema,
            key=("path",),
        )

    @contextmanager
    def _set_down(
        self, spark: SparkSession, label: str, fetch: Callable[[], DataFrame]
    ) -> Iterator[DataFrame]:
        """Stage and yield the batch's first complete read. Delete it afterwards, unless an earlier run left it."""
        staging_dir = paths.join(self._beside_checkpoint("reads"), label)
        is_first_attempt = not paths.exists(spark, staging_dir)
        attempts = (
            []
            if is_first_attempt
            else paths.list_subdirs_containing(spark, staging_dir, "_SUCCESS")
        )
        reader = spark.read
        if not attempts:
            fetched_df, attempts = fetch(), [new_label()]
            writer = fetched_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(paths.join(staging_dir, attempts[0]))
            reader = reader.schema(fetched_df.schema)
        yield reader.parquet(paths.join(staging_dir, attempts[0]))
        if is_first_attempt:
            filesystem, hadoop_path = paths.get_fs_and_path(spark, staging_dir)
            filesystem.delete(hadoop_path, True)
