"""Compare a directory listing with the manifest of a previous run. Both have columns ``(path, length, modified)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    octet_length,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from feltwork import schemas
from feltwork.operators.ranking import first_per_key


def describe_files(logs: DataFrame) -> DataFrame:
    """Build a file listing from ``(path, modified, text)`` rows.

    Chunked input already carries each file's ``length`` and is deduplicated to one row per file.
    """
    if "length" in logs.columns:
        return logs.select(*schemas.LOG_MANIFEST.names).distinct()
    return logs.select(
        "path", octet_length("text").cast("bigint").alias("length"), "modified"
    )


def find_new_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the listed files whose path is not in the manifest."""
    return listing.join(manifest, "path", "left_anti")


def compare_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every path in either input with its ``status``: new, removed, changed or unchanged.

    ``length`` and ``modified`` come from the listing. Null values in the manifest never match.
    """
    current = listing.alias("now")
    previous = manifest.alias("before")
    column_matches = {
        name: col(f"now.{name}") == col(f"before.{name}")
        for name in schemas.LOG_MANIFEST.names
    }
    status = (
        when(col("before.path").isNull(), "new")
        .when(col("now.path").isNull(), "removed")
        .when(column_matches["length"] & column_matches["modified"], "unchanged")
        .otherwise("changed")
    )
    return current.join(previous, column_matches["path"], "full").select(
        coalesce("now.path", "before.path").alias("path"),
        status.alias("status"),
        "now.length",
        "now.modified",
    )


def reconcile_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Run ``compare_files`` with timestamps truncated to seconds, since precision varies between storage systems."""
    truncated_modified = timestamp_seconds(unix_seconds("modified"))
    return compare_files(
        listing.withColumn("modified", truncated_modified),
        manifest.withColumn("modified", truncated_modified),
    )


def last_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per path by ``modified``, then ``update_id``. A null ``text`` marks a deleted file."""
    return first_per_key(updates, ["path"], [desc("modified"), desc("update_id")])


def filter_newer_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the updates that are newer than the ``applied`` version of their path, or whose path has none."""
    version = struct("modified", "update_id")
    applied_versions = applied.select(
        col("path").alias("applied_path"), version.alias("applied_version")
    )
    is_stale = (col("path") == col("applied_path")) & (
        version <= col("applied_version")
    )
    return updates.join(applied_versions, is_stale, "left_anti")
