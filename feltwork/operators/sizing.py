"""Size shuffle partitions from source table sizes, for data that expands significantly after the shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from feltwork.session import setting
from feltwork.sources import paths

# Target compressed bytes per aggregation, join or sort task. This is about 800,000 rows of a stored action log.
PARTITION_BYTES = 8 << 20

_PARTITION_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_TASKS_PER_CORE = 64
_UNKNOWN_BYTES = 2**63 - 1


def estimate_source_bytes(rows: DataFrame) -> int | None:
    """Estimate the total stored size of the sources of ``rows`` without running a job, or None if any is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def _task_count(rows: DataFrame, task_bytes: int) -> int | None:
    """Return the task count at one task per ``task_bytes`` of source data, or None to defer to adaptive execution."""
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if source_bytes is None:
        return shuffle_partitions
    num_tasks = min(
        math.ceil(source_bytes / task_bytes),
        max(shuffle_partitions, cores * _MAX_TASKS_PER_CORE),
    )
    return num_tasks if num_tasks > min(cores, shuffle_partitions) else None


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], task_bytes: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, with one task per ``task_bytes`` of source data.

    Adaptive execution only sees compressed shuffle sizes and coalesces down to one partition per core, so it chooses
    the count only for small inputs. The count is capped at ``spark.sql.shuffle.partitions`` or 64 per core, whichever
    is greater. Sources of unknown size use ``spark.sql.shuffle.partitions``.
    """
    num_tasks = _task_count(rows, task_bytes)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


@contextmanager
def shuffles_by_size(rows: DataFrame, task_bytes: int) -> Iterator[None]:
    """Run every shuffle in the block with the partition count that ``repartition_by_size`` would use for ``rows``.

    Rows just grouped or ranked by the same keys are then already partitioned correctly, so Spark shuffles them once.
    """
    with ExitStack() as overrides:
        if num_tasks := _task_count(rows, task_bytes):
            overrides.enter_context(
                setting(rows.sparkSession, "spark.sql.shuffle.partitions", num_tasks)
            )
            overrides.enter_context(
                setting(
                    rows.sparkSession,
                    "spark.sql.adaptive.coalescePartitions.enabled",
                    "false",
                )
            )
        yield


@contextmanager
def small_partitions(rows: DataFrame) -> Iterator[None]:
    """Limit the scan and shuffle partitions of ``rows`` to about ``PARTITION_BYTES`` for jobs in the block.

    Unlike ``repartition_by_size``, this adds no shuffle, so map-side aggregation and skew join splitting still apply.
    Session settings that already give smaller partitions are kept, and nothing changes if ``rows`` fits in one partition.
    """
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    with ExitStack() as overrides:
        if source_bytes is None or source_bytes > PARTITION_BYTES:
            parse_bytes = paths.get_java_class(
                spark, "org.apache.spark.network.util.JavaUtils"
            ).byteStringAsBytes
            for conf_key in _PARTITION_SETTINGS:
                overrides.enter_context(
                    setting(
                        spark,
                        conf_key,
                        min(parse_bytes(spark.conf.get(conf_key)), PARTITION_BYTES),
                    )
                )
            # Adaptive execution can coalesce aggregation partitions but not split them, so start with enough.
            min_partitions = math.ceil(
                (source_bytes or 0) * _SHUFFLE_EXPANSION_FACTOR / PARTITION_BYTES
            )
            if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
                overrides.enter_context(
                    setting(spark, "spark.sql.shuffle.partitions", min_partitions)
                )
        yield


@contextmanager
def unpacked_files(spark: SparkSession) -> Iterator[None]:
    """Disable file bin-packing for scans in the block, so each task reads at most the output of one write task."""
    with setting(
        spark,
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    ):
        yield
