"""Materialize intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feltwork.errors import MissingInputError
from feltwork.session import setting
from feltwork.sources import paths

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feltwork-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return paths.join(
        get_checkpoint_dir(spark), f"feltwork-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    file_rows: int = 0,
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back, using the ``spark`` session if given.

    ``partition_by`` is the partition column, and ``file_rows`` is the maximum number of rows per file.

    This truncates lineage, evaluates expensive or non-deterministic work once and gives the optimizer accurate size
    statistics. The files are deleted when the enclosing ``scratch_scope`` exits or, without one, when the application
    exits. The upstream shuffle files are never read again, so Spark can clean them up immediately.
    """
    spark = spark or rows.sparkSession
    path = _scratch_path(spark)
    _write(rows, path, partition_by, file_rows)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, count_col: Column | str = "*"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count non-null ``count_col`` values, observed during the write to avoid an extra job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count(count_col).alias("n"))),
        observation.get["n"],
    )


def union_incrementally(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, materializing all but the last so that no query plan includes more than one."""
    dfs, path = iter(dfs), None
    current_df = next(dfs)
    for next_df in dfs:
        path = path or _scratch_path(current_df.sparkSession)
        _write(current_df, path)
        current_df = next_df
    return (
        current_df.unionByName(
            current_df.sparkSession.read.schema(current_df.schema).parquet(path)
        )
        if path
        else current_df
    )


def _scratch_path(spark: SparkSession) -> str:
    scope_dir = _scratch_scope.get()
    return (
        paths.join(scope_dir, uuid.uuid4().hex)
        if scope_dir
        else new_temp_path(spark, "scratch")
    )


def _write(
    rows: DataFrame, path: str, partition_by: str | None = None, file_rows: int = 0
) -> None:
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        options = {
            "maxRecordsPerFile": file_rows,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        rows.write.options(**options).parquet(path, "append", partition_by)
    if not _scratch_scope.get():
        fs, hadoop_path = paths.get_fs_and_path(rows.sparkSession, path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Direct ``materialize`` output within the block to a new temporary directory, and delete it on exit."""
    scope_dir = new_temp_path(spark, "scratch")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, hadoop_path = paths.get_fs_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables that it materialized."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())
