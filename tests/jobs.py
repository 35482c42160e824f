"""Context managers that measure the Spark jobs and I/O triggered by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from feltwork.sources import paths


@contextmanager
def counting_jobs(spark) -> Iterator[list[int]]:
    """Yield a list that, on exit, contains the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def counting_bytes(spark) -> Iterator[list[int]]:
    """Yield a list that, on exit, contains the number of bytes Hadoop read from local files during the block."""

    def get_total_bytes_read() -> int:
        statistics = paths.get_java_class(
            spark, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(
            fs_stats.getBytesRead()
            for fs_stats in statistics
            if fs_stats.getScheme() == "file"
        )

    baseline, bytes_read = get_total_bytes_read(), []
    yield bytes_read
    bytes_read.append(get_total_bytes_read() - baseline)
