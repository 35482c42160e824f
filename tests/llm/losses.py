"""Fault injection that simulates losing shuffle files to a worker failure while jobs are running."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def losing_shuffle_files(spark, every_seconds: float = 0.05) -> Iterator[None]:
    """Repeatedly notify the scheduler that the worker holding all shuffle files has been removed.

    Each job gets at most one injected failure, because Spark aborts a stage after several consecutive failures.
    """
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_failures() -> None:
        while not stop_event.wait(every_seconds):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                affected_job_ids.update(active_job_ids)
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids, "no job was running when files were to be lost"
