"""Read flat directories of log files or screenshots from any file system that Spark supports.

The ``path`` column holds the file name relative to the directory. Hidden and empty files are included. The ``read_``
functions read a whole directory, while the ``fetch_`` functions read the files in a ``(path, length, modified)``
manifest. Both plan one page of files at a time, and neither uses Python workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feltwork import schemas
from feltwork.sources.listing import ListedFile, iter_listed_files, pages, walk
from feltwork.sources.log_pieces import PIECE_BYTES, decode_content, log_pieces
from feltwork.sources.scans import FolderReader, FileChangePolicy
from feltwork.sources.scratch import materialize, union_incrementally
from feltwork.sources.tables import create_local_df

SCREENSHOT_SUFFIX = ".png"


def _read_paginated(
    files: Iterable[ListedFile], read_page: Callable[[list[ListedFile]], DataFrame]
) -> DataFrame:
    page_iter = pages(files)
    return union_incrementally(map(read_page, chain([next(page_iter, [])], page_iter)))


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized ``(path, length, modified)`` manifest of the files directly under ``folder``."""
    return materialize(
        _read_paginated(
            walk(spark, folder),
            lambda page: create_local_df(spark, page, schemas.LOG_MANIFEST),
        )
    )


def fetch_files(
    manifest_df: DataFrame,
    folder: str,
    on_change: FileChangePolicy = FileChangePolicy.FAIL,
) -> DataFrame:
    """Read each file in the manifest into a single ``(path, length, modified, content)`` row."""
    return _read_paginated(
        iter_listed_files(manifest_df),
        FolderReader(manifest_df.sparkSession, folder, on_change).whole_files,
    )


def read_hand_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a log directory into a ``(path, modified, text)`` row, regardless of name or extension.

    Spark limits a single value to 2 GB, so the jobs use ``read_log_pieces`` instead.
    """
    return decode_content(
        _read_paginated(walk(spark, folder), FolderReader(spark, folder).whole_files)
    ).drop("length")


def read_log_pieces(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read log files of any size as pieces of up to roughly ``piece_bytes``, split on hand boundaries.

    Each row has the source file's ``path``, ``length`` and ``modified``, the piece's ``text``, and ``first_hand_no``,
    the offset of its first hand within the file.
    """
    return _read_paginated(
        walk(spark, folder),
        partial(log_pieces, FolderReader(spark, folder), piece_bytes),
    )


def fetch_log_pieces(
    manifest_df: DataFrame,
    folder: str,
    piece_bytes: int = PIECE_BYTES,
    on_change: FileChangePolicy = FileChangePolicy.FAIL,
) -> DataFrame:
    """Like ``read_log_pieces``, but read only the files in the manifest."""
    reader = FolderReader(manifest_df.sparkSession, folder, on_change)
    return _read_paginated(
        iter_listed_files(manifest_df), partial(log_pieces, reader, piece_bytes)
    )


def read_screenshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.png`` files (case-sensitive) in ``folder`` as ``(path, content)`` rows."""
    png_files = (
        file for file in walk(spark, folder) if file.path.endswith(SCREENSHOT_SUFFIX)
    )
    return _read_paginated(png_files, FolderReader(spark, folder).whole_files).select(
        "path", "content"
    )


def fetch_screenshots(
    manifest_df: DataFrame,
    folder: str,
    on_change: FileChangePolicy = FileChangePolicy.FAIL,
) -> DataFrame:
    """Like ``read_screenshots``, but read only the files in the manifest."""
    png_manifest_df = manifest_df.filter(col("path").endswith(SCREENSHOT_SUFFIX))
    return fetch_files(png_manifest_df, folder, on_change).select("path", "content")


def to_screenshots(images_df: DataFrame, hero: str) -> DataFrame:
    """Convert a player's ``(path, content)`` images to screenshot rows for the coaching jobs, keyed by file name."""
    return images_df.select(
        col("path").alias("snapshot_id"), "path", lit(hero).alias("hero"), "content"
    )
