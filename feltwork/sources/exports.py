"""Export plain Parquet to a fixed path for external consumers.

Spark's overwrite mode deletes the existing data before writing. Instead, Spark writes to a hidden staging directory
next to the target, where its output committer isolates failed and duplicate task attempts, and the output is renamed
into place only once complete. The previous export is archived intact in a sibling ``_superseded`` directory, as a
fallback for readers until a retention job removes it.

The target path does not exist between the two renames; if the job dies at that point, rerun it to recover. Object
stores implement rename as a copy, so their readers should wait for the job to finish.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feltwork.errors import FeltworkError
from feltwork.sources import paths

SUPERSEDED_DIR = "_superseded"

_PART_FILE_PATTERN = re.compile(r"export-\d+.*\.parquet")
# Some readers treat every file in a directory as Parquet, so disable checksum files and the success marker.
_WRITE_OPTIONS = {
    **paths.NO_CHECKSUM_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "mapreduce.output.basename": "export",
}


def export_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with a flat set of Parquet files containing ``df``, and return the exported data."""
    return export_parquet_tables(df.sparkSession, {folder: df})[0]


def export_parquet_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    derive: Callable[..., Mapping[str, DataFrame]] | None = None,
) -> list[DataFrame]:
    """Export several tables like ``export_parquet``, staging all of them before replacing any target.

    If a target cannot be replaced, all are rolled back to their previous exports, so a failure never leaves tables from
    different runs. Raises ``FeltworkError`` if a target contains anything other than a previous export.

    ``derive`` receives the staged ``tables``, which avoids recomputing them, and returns additional tables to export.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_paths = {}

    def stage_tables(pending_tables: Mapping[str, DataFrame]) -> None:
        for folder in pending_tables:
            if not all(
                map(_PART_FILE_PATTERN.fullmatch, paths.children(spark, folder))
            ):
                raise FeltworkError(
                    f"{folder} holds something other than an earlier export"
                )
        for folder, df in pending_tables.items():
            parent, _, name = paths.qualify_path(spark, folder).rpartition("/")
            staging_paths[folder] = paths.join(parent, f"_draft-{run_id}", name)
            df.write.options(**_WRITE_OPTIONS).parquet(staging_paths[folder])

    try:
        stage_tables(tables)
        if derive:
            staged_dfs = (
                spark.read.schema(df.schema).parquet(staging_paths[folder])
                for folder, df in tables.items()
            )
            stage_tables(derive(*staged_dfs))
        _commit_staged_exports(spark, staging_paths, run_id)
    finally:
        for staging_path in staging_paths.values():
            fs, hadoop_path = paths.get_fs_and_path(spark, staging_path)
            fs.delete(hadoop_path.getParent(), True)
    return [spark.read.parquet(folder) for folder in staging_paths]


def _commit_staged_exports(
    spark: SparkSession, staging_paths: Mapping[str, str], run_id: str
) -> None:
    """Rename each staged export into place. On failure, roll back the completed renames in reverse order."""
    with ExitStack() as rollback_stack:

        def move_with_rollback(path: str, target: str) -> None:
            paths.move(spark, path, target)
            rollback_stack.callback(paths.move, spark, target, path)

        for folder, staging_path in staging_paths.items():
            if paths.exists(spark, folder):
                parent, _, name = paths.qualify_path(spark, folder).rpartition("/")
                move_with_rollback(
                    folder, paths.join(parent, SUPERSEDED_DIR, run_id, name)
                )
            move_with_rollback(staging_path, folder)
        rollback_stack.pop_all()
