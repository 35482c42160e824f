"""Crash-safe Parquet tables with atomic, idempotent writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and a retried append duplicates rows. To
avoid both, each write goes to its own numbered folder and is committed only once Spark has written ``_SUCCESS`` there::

    action_log/00000001-full-initial/
    action_log/00000002-append-march/
    action_log/00000003-upsert-corrections/

A table consists of its last full write plus all later commits. An upsert stores only the keys it changes, so its cost
scales with the input rather than the table. A write is skipped if one of those commits already has its label, which
makes retries idempotent. Plain Parquet written by another tool, at the table path with or without a ``.parquet``
suffix, is treated as the first commit.

Small commits are compacted together as they accumulate, and the whole table is rewritten only once the deltas reach
half its size. A compacted folder covers all commits from the number in its name onward. It also stores a summary of
the commits applied so far, with a single high-water mark for all batches of a stream. Older folders therefore never
need to be opened again, and a replay is detected even after they are deleted.

A table supports one writer at a time. This module never deletes data; ``Table.superseded`` lists the folders that are
safe to delete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feltwork.errors import MissingInputError
from feltwork.operators.joins import flag_possible_members
from feltwork.operators.sizing import PARTITION_BYTES, estimate_source_bytes
from feltwork.schemas import BOOLEAN, INT, enforce_schema, build_schema
from feltwork.sources import paths

# Subdirectory for the checkpoints and state of the streams that write to a folder's tables.
CHECKPOINTS_DIR = "_checkpoints"
# Tables larger than this are pre-filtered before being joined to their upserted keys.
BROADCAST_THRESHOLD_BYTES = 16 << 20

_COMMIT_DIR_PATTERN = re.compile(
    r"(\d{8})-(full|append|upsert|fold|appends|upserts)-(.+)"
)
_BATCH_LABEL_PATTERN = re.compile(r"stream-([0-9a-f]{8})-batch-(\d+)")
_ONE_OFF_LABEL_PATTERN = re.compile(r"(?:.*~)?once-[0-9a-f]{12}")
_COMMIT_SUMMARY_FILE = "_applied.json"
_DELIVERED = ("full", "append", "upsert")
_WHOLE = ("full", "fold")
_REPLACING = ("upsert", "upserts")


class _Commit(NamedTuple):
    """A commit covering commit numbers ``first`` through ``number``. Compaction commits have no label."""

    number: int
    first: int
    kind: str
    label: str | None
    folder: str

    @property
    def version(self) -> str:
        return (
            f"{self.number}.{uuid.uuid5(uuid.NAMESPACE_OID, self.label or '').hex[:8]}"
        )


class _CommitSummary(NamedTuple):
    """Summary of the history before ``number``: incomplete writes, each stream's last batch ID, and other labels."""

    number: int
    abandoned: list[int]
    last_batches: dict[str, int]
    labels: list[str]

    def holds(self, label: str) -> bool:
        match = _BATCH_LABEL_PATTERN.fullmatch(label)
        return (
            int(match[2]) <= self.last_batches.get(match[1], -1)
            if match
            else label in self.labels
        )

    def including(self, commits: list[_Commit]) -> _CommitSummary:
        labels = [
            commit.label
            for commit in _data_commits(commits)
            if commit.label and commit.number > self.number
        ]
        batch_ids = {
            match[1]: int(match[2])
            for match in map(_BATCH_LABEL_PATTERN.fullmatch, labels)
            if match
        }
        custom_labels = [
            label
            for label in labels
            if not (
                _BATCH_LABEL_PATTERN.fullmatch(label)
                or _ONE_OFF_LABEL_PATTERN.fullmatch(label)
            )
        ]
        return _CommitSummary(
            commits[-1].number,
            self.abandoned,
            self.last_batches | batch_ids,
            self.labels + custom_labels,
        )


def new_label() -> str:
    """Generate a unique one-off label, which need not be tracked once its commit is compacted."""
    return f"once-{uuid.uuid4().hex[:12]}"


def batch_label(query_id: str, batch_id: int) -> str:
    """Return the commit label for a micro-batch. A stream must write its batches to a table in ascending order."""
    return f"stream-{query_id[:8]}-batch-{batch_id}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer can recognize as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as model weights, without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


@dataclass(frozen=True)
class Table:
    """A table at ``path``. Upserts match on ``key``, and every ``gather_after`` similar commits are compacted."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    gather_after: int = 16

    def __post_init__(self) -> None:
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read the table path {self.path} as a pattern"
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def labels(self) -> list[str | None]:
        """Return the labels of the commits behind the current rows, oldest first. Replacing the table resets them."""
        return [commit.label for commit in _data_commits(self._writes())]

    def holds(self, label: str) -> bool:
        """Return whether the commit with this label is part of the current rows, even if its folder was deleted."""
        commits, summary = self._history()
        return summary.holds(label) or any(
            commit.label == label for commit in _data_commits(commits)
        )

    def version(self, before: str | None = None) -> str:
        """Return the current version ID, or the one just before the commit labelled ``before``."""
        return next(
            (
                commit.version
                for commit in reversed(_data_commits(self._writes(before)))
            ),
            "none",
        )

    def check(self) -> None:
        """Raise ``SchemaError`` if the table is based on plain Parquet that does not match the declared schema."""
        self._base(_active_commits(self._writes()))

    def read(self) -> DataFrame:
        """Read the current rows, raising ``MissingInputError`` if the table does not exist."""
        commits = self._writes()
        if not commits:
            raise MissingInputError(f"there is no complete table at {self.path}")
        return self._rows(commits)

    def read_or_empty(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or those just before the commit labelled ``before``. A missing table is empty."""
        return self._rows(self._writes(before))

    def appended(self, label: str) -> DataFrame:
        """Return the rows that were appended under ``label``."""
        return self._rows(
            [
                c
                for c in _data_commits(self._writes())
                if (c.kind, c.label) == ("append", label)
            ]
        )

    def split_at(self, version: str) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows as of ``version`` and those appended since, or None if later changes are not append-only."""
        commits = self._writes()
        cutoff = {
            "none": -1,
            **{commit.version: commit.number for commit in _data_commits(commits)},
        }.get(version)
        if cutoff is None or any(
            c.kind in ("full", *_REPLACING) for c in commits if c.number > cutoff
        ):
            return None
        snapshot_df = self._rows(
            [commit for commit in commits if commit.number <= cutoff]
        )
        return snapshot_df, self._rows(
            [commit for commit in commits if commit.first > cutoff]
        )

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        """Overwrite the table with ``df``."""
        if label is None or not self.holds(label):
            self._write(
                enforce_schema(df, self.schema, self.path),
                "full",
                label or new_label(),
                partition_by,
            )
        return self

    def append(self, df: DataFrame, label: str) -> Table:
        """Append ``df``, unless the table already has a commit with this label."""
        return self._change(enforce_schema(df, self.schema, self.path), "append", label)

    def upsert(
        self, df: DataFrame, label: str | None = None, cleared: DataFrame | None = None
    ) -> Table:
        """Atomically delete the existing rows whose key occurs in ``df`` or ``cleared`` and insert ``df``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        changes_df = enforce_schema(df, self.schema, self.path)
        if cleared is not None:
            tombstones_df = cleared.select(*self.key, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._change(changes_df, "upsert", label or new_label())

    def superseded(self) -> list[str]:
        """List the folders made obsolete by a later overwrite or compaction, oldest first."""
        commits, summary = self._history()
        active = set(_active_commits(commits))
        cutoff = max([summary.number, *(c.number for c in commits if c.kind == "full")])
        return [
            commit.folder
            for commit in commits
            if 0 < commit.number < cutoff and commit not in active
        ]

    def _history(
        self, replaced_too: bool = False
    ) -> tuple[list[_Commit], _CommitSummary]:
        """Return the commits, oldest first, and the latest commit summary.

        Folders older than that summary or the last full write are not opened.
        """
        names = paths.children(self.spark, self.path)
        commits = []
        abandoned = []
        summary = _CommitSummary(0, [], {}, [])
        skip_checks = False
        for match in filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, reversed(names))):
            number = int(match[1])
            kind = match[2]
            label = unquote(match[3])
            folder = paths.join(self.path, match[0])
            if number in summary.abandoned or not (
                skip_checks or paths.exists(self.spark, paths.join(folder, "_SUCCESS"))
            ):
                abandoned.append(number)
                continue
            first = (
                0 if kind == "full" else number if kind in _DELIVERED else int(label)
            )
            commits.append(
                _Commit(
                    number, first, kind, label if kind in _DELIVERED else None, folder
                )
            )
            if not skip_checks and kind not in _DELIVERED:
                summary_json = paths.read_text(
                    self.spark, f"{folder}/{_COMMIT_SUMMARY_FILE}"
                )
                summary = (
                    _CommitSummary(**json.loads(summary_json))
                    if summary_json
                    else summary
                )
            skip_checks = (
                skip_checks
                or bool(summary.number)
                or (kind == "full" and not replaced_too)
            )
        if _plain_parquet_parts(names):
            commits.append(_Commit(0, 0, "full", None, self.path))
        elif paths.exists(self.spark, f"{self.path}.parquet"):
            commits.append(_Commit(0, 0, "full", None, f"{self.path}.parquet"))
        return commits[::-1], summary._replace(abandoned=abandoned)

    def _writes(self, before: str | None = None) -> list[_Commit]:
        commits = self._history(replaced_too=before is not None)[0]
        stop = next(
            (
                commit
                for commit in _data_commits(commits)
                if before is not None and commit.label == before
            ),
            None,
        )
        return commits[: commits.index(stop)] if stop else commits

    def _change(self, df: DataFrame, kind: str, label: str) -> Table:
        if not self.holds(label):
            self._tidy(_active_commits(self._writes()))
            self._write(df, kind, label)
        return self

    def _tidy(self, active: list[_Commit]) -> None:
        """Compact the latest commits once enough span a similar number of writes, limiting write amplification."""
        deltas = [commit for commit in active if commit.kind not in _WHOLE]
        spans = [commit.number - commit.first + 1 for commit in reversed(deltas)]
        tier_size = len(
            list(takewhile(lambda span: span < spans[0] * self.gather_after, spans))
        )
        if tier_size < self.gather_after:
            return
        delta_bytes, total_bytes = (
            sum(paths.size(self.spark, commit.folder) for commit in group)
            for group in (deltas, active)
        )
        if (
            any(commit.kind in _REPLACING for commit in deltas)
            and 2 * delta_bytes >= total_bytes - delta_bytes
        ):
            self._write(self._rows(active), "fold", "0")
            return
        tier = deltas[-tier_size:]
        df = self._surviving(self._scan(tier), tier).withColumn("_cleared", lit(False))
        kind = "appends"
        if any(commit.kind in _REPLACING for commit in tier):
            tombstones_df = self._latest_upserts(tier).withColumn("_cleared", lit(True))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
            kind = "upserts"
        self._write(df.hint("rebalance"), kind, str(tier[0].first))
        self._tidy(_active_commits(self._writes()))

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        dir_matches = filter(
            None,
            map(_COMMIT_DIR_PATTERN.fullmatch, paths.children(self.spark, self.path)),
        )
        number = 1 + max((int(match[1]) for match in dir_matches), default=0)
        if kind in ("append", "upsert") and self.key:
            df = df.withColumn("_write", lit(number))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = paths.join(self.path, f"{number:08d}-{kind}-{quote(label, safe='')}")
        # A row group cannot be split across tasks, so its size is the minimum input per task for later scans.
        writer.option("parquet.block.size", PARTITION_BYTES).parquet(
            folder, partitionBy=list(partition_by)
        )
        if kind not in _DELIVERED:
            commits, summary = self._history()
            paths.write_text_atomic(
                self.spark,
                f"{folder}/{_COMMIT_SUMMARY_FILE}",
                json.dumps(summary.including(commits)._asdict()),
            )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        """Read delta commits. ``_cleared`` is true for tombstones, false for compacted rows, which replace nothing."""
        delta_schema = build_schema(self.schema, _write=INT, _cleared=BOOLEAN)
        return self.spark.read.schema(delta_schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _base(self, active: list[_Commit]) -> DataFrame:
        if not active or active[0].kind not in _WHOLE:
            return empty_table(self.spark, self.schema)
        if active[0].number:
            return self.spark.read.schema(self.schema).parquet(active[0].folder)
        if active[0].folder != self.path:
            inferred_schema = _infer_schema_cached(
                self.spark,
                active[0].folder,
                paths.file_fingerprint(self.spark, active[0].folder) or new_label(),
            )
            return enforce_schema(
                self.spark.read.schema(inferred_schema).parquet(active[0].folder),
                self.schema,
                active[0].folder,
            )
        part_paths = [
            paths.join(self.path, name)
            for name in _plain_parquet_parts(paths.children(self.spark, self.path))
        ]
        reader = self.spark.read.option("basePath", self.path)
        # Partition values in directory names are untyped, so only the columns stored in the files are type-checked.
        data_df = self.spark.read.parquet(*part_paths, recursiveFileLookup=True)
        partition_cols = set(reader.parquet(*part_paths).columns) - set(data_df.columns)
        enforce_schema(
            data_df,
            StructType(
                [field for field in self.schema if field.name not in partition_cols]
            ),
            self.path,
        )
        return (
            reader.schema(self.schema).parquet(*part_paths).select(*self.schema.names)
        )

    def _latest_upserts(self, commits: list[_Commit]) -> DataFrame:
        upserts_df = self._scan(
            [commit for commit in commits if commit.kind in _REPLACING]
        )
        return (
            upserts_df.where("_cleared IS NOT false")
            .groupBy(*self.key)
            .agg(F.max("_write").alias("_write"))
        )

    def _surviving(self, df: DataFrame, commits: list[_Commit]) -> DataFrame:
        """Drop tombstones from ``df``, along with rows replaced by a later upsert in ``commits``.

        For a large table, a bitmap of the upserted keys selects the candidate rows, and only those are shuffled.
        """
        df = df.where("_cleared IS NOT true")
        if not any(commit.kind in _REPLACING for commit in commits[1:]):
            return df
        key_conditions = [
            col(f"stored.{name}").eqNullSafe(col(f"latest.{name}")) for name in self.key
        ]
        is_older = coalesce("stored._write", lit(0)) < col("latest._write")
        latest_df = self._latest_upserts(commits[1:]).alias("latest")

        def drop_replaced(stored_df: DataFrame) -> DataFrame:
            return stored_df.alias("stored").join(
                latest_df, [*key_conditions, is_older], "left_anti"
            )

        if (estimate_source_bytes(df) or 0) <= BROADCAST_THRESHOLD_BYTES:
            return drop_replaced(df)
        upserts = [commit for commit in commits[1:] if commit.kind in _REPLACING]
        flagged_df = flag_possible_members(
            df, self._scan(upserts), xxhash64(*self.key), "_likely"
        )
        is_candidate = col("_likely") & (
            coalesce("_write", lit(0)) < upserts[-1].number
        )
        return (
            drop_replaced(flagged_df.where(is_candidate))
            .unionByName(flagged_df.where(~is_candidate))
            .drop("_likely")
        )

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        active = _active_commits(commits)
        df = self._base(active)
        deltas = [commit for commit in active if commit.kind not in _WHOLE]
        if not deltas:
            return df
        df = df.unionByName(self._scan(deltas), allowMissingColumns=True)
        return self._surviving(df, active).drop("_write", "_cleared")


@lru_cache(maxsize=64)
def _infer_schema_cached(spark: SparkSession, path: str, stamp: str) -> StructType:
    """Infer the schema of plain Parquet. This runs a Spark job, so the result is cached until ``stamp`` changes."""
    return spark.read.parquet(path).schema


def _plain_parquet_parts(names: list[str]) -> list[str]:
    """Return the Parquet files and partition directories written by another tool."""
    candidates = (
        name
        for name in names
        if not _COMMIT_DIR_PATTERN.fullmatch(name) and not name.startswith(".")
    )
    return [name for name in candidates if name.endswith(".parquet") or "=" in name]


def _data_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the last full write and the appends and upserts after it, whether or not they have been compacted."""
    start = max(
        (index for index, commit in enumerate(commits) if commit.kind == "full"),
        default=0,
    )
    return [commit for commit in commits[start:] if commit.kind in _DELIVERED]


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later one."""
    active = []
    for commit in reversed(commits):
        if not active or commit.number < active[-1].first:
            active.append(commit)
    return active[::-1]


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a table with its declared schema, raising a clear error if it is missing or the schema does not match."""
    return Table(spark, str(path), schema).read()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return its stored rows."""
    return (
        Table(df.sparkSession, str(path), df.schema)
        .replace(df, partition_by=partition_by)
        .read()
    )


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List ``Table.superseded`` for every table in ``folder``, including the internal state tables of its streams."""
    parent_dirs = folder, paths.join(folder, CHECKPOINTS_DIR)
    table_paths = (
        paths.join(parent, name)
        for parent in parent_dirs
        for name in paths.children(spark, parent)
    )
    return [
        commit_dir
        for path in table_paths
        for commit_dir in Table(spark, path, StructType()).superseded()
    ]
