"""Read an explicit list of files with Spark's built-in file sources, in the JVM and through Hadoop.

These sources skip names starting with ``_`` or ``.`` even when explicitly requested, and the text source decompresses
files based on their extension. Spark also makes an extra pass over the whole list for every name that looks like a glob
pattern, even with globbing disabled. Such files are therefore opened under numeric aliases, using a ViewFs mount table
that is defined only in the options of that read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    substring_index,
    when,
)

from feltwork import schemas
from feltwork.session import setting
from feltwork.sources import paths
from feltwork.sources.listing import ListedFile, pages, filter_existing_files
from feltwork.sources.tables import empty_table, create_local_df

FILE_CONTENT_SCHEMA = schemas.build_schema(schemas.LOG_MANIFEST, content=schemas.BINARY)
# Spark's size limit for a single value, less some headroom for the rest of the row.
MAX_WHOLE_FILE_BYTES = 2_000_000_000

# Target bytes per task and estimated cost of opening a file. Spark's 4 MB open cost would give small logs tiny tasks.
_TASK_BYTES, _OPEN_COST_BYTES = 64 << 20, 64 << 10
_ALIASED_LISTING_SCHEMA = schemas.build_schema(
    schemas.LOG_MANIFEST, opened_as=schemas.STRING
)
# Disable globbing and partition discovery so that names like ``logs[1]`` and ``year=2024`` are treated literally.
_NO_GLOB_OPTIONS = {"__globPaths__": False, "recursiveFileLookup": True}
_GLOB_CHARS = frozenset("*?[]{}\\")
_MOUNT_TABLE = "feltwork-listed"
# Opening a file initializes its entire mount table, so limit the number of entries per table.
_FILES_PER_MOUNT_TABLE = 256


class FileChangePolicy(Enum):
    """How to handle a file that is missing, unreadable or has changed size between listing and reading."""

    FAIL = "the read fails"
    SKIP = "it gives no row"
    READ = "it is read as it now is, if it can be"


def apply_change_policy(
    df: DataFrame, is_unchanged: Column, column: str, on_change: FileChangePolicy
) -> DataFrame:
    """Apply ``on_change`` to rows where ``is_unchanged`` is false. ``FAIL`` raises only when ``column`` is evaluated."""
    if on_change is FileChangePolicy.FAIL:
        error_expr = raise_error(
            concat("path", lit(" is no longer the file that was listed"))
        )
        return df.withColumn(
            column, when(is_unchanged, col(column)).otherwise(error_expr)
        )
    return df.filter(is_unchanged) if on_change is FileChangePolicy.SKIP else df


@dataclass(frozen=True)
class FolderReader:
    """Reads listed files from a single directory, one page at a time."""

    spark: SparkSession
    folder: str
    on_change: FileChangePolicy = FileChangePolicy.FAIL

    def whole_files(self, page: Sequence[ListedFile]) -> DataFrame:
        """Read each file into one ``FILE_CONTENT_SCHEMA`` row with its listing metadata and full binary content."""
        strict = self.on_change is FileChangePolicy.FAIL
        files_to_read = [
            file
            for file in page
            if file.length and (strict or file.length <= MAX_WHOLE_FILE_BYTES)
        ]
        direct_files, aliased_files = (
            [file for file in files_to_read if _needs_alias(file.path) == aliased]
            for aliased in (False, True)
        )
        columns = [substring_index("path", "/", -1).alias("opened_as"), col("content")]
        scans = [
            *self._scans(direct_files, "binaryFile", columns, False),
            *self._scans(aliased_files, "binaryFile", columns, True),
        ]
        if empty_file_rows := [(*file, b"") for file in page if not file.length]:
            scans.append(
                create_local_df(self.spark, empty_file_rows, FILE_CONTENT_SCHEMA)
            )
        files_df = (
            reduce(DataFrame.unionByName, scans)
            if scans
            else empty_table(self.spark, FILE_CONTENT_SCHEMA)
        )
        scan_cost_bytes = sum(file.length + _OPEN_COST_BYTES for file in page)
        files_df = files_df.coalesce(
            max(
                math.ceil(scan_cost_bytes / _TASK_BYTES),
                self.spark.sparkContext.defaultParallelism,
            )
        )
        return apply_change_policy(
            files_df,
            octet_length("content") == col("length"),
            "content",
            self.on_change,
        )

    def records(self, page: Sequence[ListedFile], delimiter: str) -> DataFrame | None:
        """Read delimited records as raw ``text``, with the block's ``start`` offset and the ``order`` within the block.

        Spark splits each file into blocks, and each task reads the records that start in its block. Returns None if
        there are no files to read.
        """
        columns = [
            col("_metadata.file_name").alias("opened_as"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("order"),
            col("value").alias("text"),
        ]
        scans = list(self._scans(page, "text", columns, True, lineSep=delimiter))
        return reduce(DataFrame.unionByName, scans) if scans else None

    def _scans(
        self,
        files: Sequence[ListedFile],
        source: str,
        columns: Sequence[Column],
        use_mount_table: bool,
        **options: str,
    ) -> Iterator[DataFrame]:
        """Yield scans that select ``columns``, replacing the ``opened_as`` join key with the file's listing metadata."""
        for batch in pages(
            files, _FILES_PER_MOUNT_TABLE if use_mount_table else len(files)
        ):
            names = [
                str(index) if use_mount_table else file.path
                for index, file in enumerate(batch)
            ]
            try:
                scan_df = self._load(
                    batch,
                    names,
                    use_mount_table,
                    self.spark.read.format(source).options(**options),
                )
            except AnalysisException:
                existing_files = filter_existing_files(self.spark, self.folder, batch)
                if self.on_change is FileChangePolicy.FAIL or existing_files == batch:
                    raise
                yield from self._scans(
                    existing_files, source, columns, use_mount_table, **options
                )
            else:
                manifest_df = create_local_df(
                    self.spark,
                    [(*file, name) for file, name in zip(batch, names)],
                    _ALIASED_LISTING_SCHEMA,
                )
                yield broadcast(manifest_df).join(
                    scan_df.select(*columns), "opened_as"
                ).drop("opened_as")

    def _load(
        self,
        files: Sequence[ListedFile],
        names: list[str],
        use_mount_table: bool,
        reader: DataFrameReader,
    ) -> DataFrame:
        root = paths.qualify_path(self.spark, self.folder)
        ignore_options = dict.fromkeys(
            ("ignoreMissingFiles", "ignoreCorruptFiles"),
            self.on_change is not FileChangePolicy.FAIL,
        )
        options = paths.NO_CHECKSUM_OPTIONS | _NO_GLOB_OPTIONS | ignore_options
        if use_mount_table:
            targets = (quote(paths.join(root, file.path), safe="/:@") for file in files)
            options |= {
                f"fs.viewfs.mounttable.{_MOUNT_TABLE}.link./{name}": target
                for name, target in zip(names, targets)
            }
            root = f"viewfs://{_MOUNT_TABLE}"
        parallelism = self.spark.sparkContext.defaultParallelism
        # Passing a Python list to ``load`` would make one Py4J call per file.
        java_paths = paths.to_java_strings(
            self.spark, [paths.join(root, name) for name in names]
        )
        with setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            return DataFrame(
                reader.options(**options)._jreader.load(java_paths), self.spark
            )


def _needs_alias(name: str) -> bool:
    return (
        name.startswith(("_", "."))
        or name.endswith("._COPYING_")
        or not _GLOB_CHARS.isdisjoint(name)
    )
