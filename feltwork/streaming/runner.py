"""Streaming folder sources and a ``foreachBatch`` runner for exactly-once writes."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feltwork.session import setting
from feltwork.sources import folders, paths
from feltwork.sources.scans import FileChangePolicy
from feltwork.sources.scratch import scratch_scope
from feltwork.sources.tables import CHECKPOINTS_DIR, batch_label
from feltwork.streaming.arrivals import WatchedFolder
from feltwork.streaming.ledger import (
    LEDGER_SCHEMA,
    FolderSource,
    FileLedger,
    BatchWriter,
)

Source = DataFrame | FolderSource

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def watch_logs(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    skip_uploads: bool = False,
    piece_bytes: int = folders.PIECE_BYTES,
) -> WatchedFolder:
    """Return a source of the log files arriving in ``folder``, read the same way as in ``read_log_pieces``."""

    def read_files(listing: DataFrame) -> DataFrame:
        return folders.fetch_log_pieces(
            listing, folder, piece_bytes, FileChangePolicy.SKIP
        )

    return WatchedFolder(spark, folder, read_files, files_per_batch, skip_uploads)


def read_screenshot_stream(
    spark: SparkSession,
    folder: str,
    hero: str,
    files_per_batch: int | None = None,
    skip_uploads: bool = False,
) -> WatchedFolder:
    """Return a source that reads PNG files arriving in ``folder`` as screenshots of the player ``hero``."""

    def read_files(listing: DataFrame) -> DataFrame:
        return folders.to_screenshots(
            folders.fetch_screenshots(listing, folder, FileChangePolicy.SKIP), hero
        )

    return WatchedFolder(
        spark,
        folder,
        read_files,
        files_per_batch,
        skip_uploads,
        folders.SCREENSHOT_SUFFIX,
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def start(
    source: Source,
    write_batch: BatchWriter,
    table_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, label)`` for each micro-batch, checkpointing under ``table_dir``.

    A batch replayed after a restart keeps its label, so labelled writes are idempotent. If ``every`` is a trigger
    interval, such as ``"1 minute"``, the query keeps running; otherwise it stops after processing the available data.
    """
    checkpoint_dir = paths.join(table_dir, CHECKPOINTS_DIR, name)
    if isinstance(source, FolderSource):
        source, write_batch = _build_ledger_stream(
            FileLedger(source, table_dir, name), write_batch, keep_looking=bool(every)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            write_batch(batch, batch_label(query_id, batch_id))

    writer = source.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def _build_ledger_stream(
    ledger: FileLedger, write_batch: BatchWriter, keep_looking: bool
) -> tuple[DataFrame, BatchWriter]:
    """Return the ledger entry stream and its batch writer. A heartbeat lets every trigger poll for new files."""
    spark = ledger.source.spark
    has_batch_limit = bool(ledger.source.files_per_batch)
    ledger.announce()
    entry_stream = read_parquet_stream(
        spark, ledger.entry_dir, LEDGER_SCHEMA, 1 if has_batch_limit else None
    )
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )

    def fetch_and_write(batch: DataFrame, label: str) -> None:
        entries = batch.filter(col("path").isNotNull()).select(*LEDGER_SCHEMA.names)
        is_idle = entries.isEmpty()
        if not is_idle:
            ledger.consume(entries, label, write_batch)
        if keep_looking and (is_idle or not has_batch_limit):
            ledger.announce()

    return (
        entry_stream.unionByName(heartbeat.select("value"), allowMissingColumns=True),
        fetch_and_write,
    )


def state_store_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Set the state store partition count for queries first started in this block. Defaults to one per core.

    The count is fixed for the lifetime of the checkpoint and every batch commits every partition, so the shuffle
    partition count used for the session's batch jobs would be far too high.
    """
    return setting(
        spark,
        "spark.sql.shuffle.partitions",
        num_partitions or spark.sparkContext.defaultParallelism,
    )
