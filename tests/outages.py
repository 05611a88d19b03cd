"""Fault injection that simulates worker loss by discarding completed tasks' shuffle output while jobs run."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly report the only worker as removed, at most once per job so that no job exhausts its retries."""
    sc, stop_event = spark.sparkContext, Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        affected_jobs, failure_count = set(), 0
        while not stop_event.wait(0.05):
            active_jobs = {*sc.statusTracker().getActiveJobsIds()}
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                scheduler.workerRemoved("worker", host, "lost on purpose")
                affected_jobs = active_jobs | {*sc.statusTracker().getActiveJobsIds()}
                failure_count = failure_count + 1
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
