"""Fault injection helpers that simulate a crash before a commit, or worker loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from labtally.sinks.stored_table import StoredTable


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between the table's write and commit, and assert that the block raises it."""
    original_commit = StoredTable.commit

    def failing_commit(table: StoredTable, version) -> None:
        if table.folder.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        original_commit(table, version)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def losing_workers(spark: SparkSession, every_jobs: int = 3) -> Iterator[None]:
    """Report the only worker as lost to the scheduler every `every_jobs` jobs within the block.

    All shuffle output is then lost, so running stages fail and completed ones are recomputed.
    """
    sc, stop_event = spark._jsc.sc(), Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_losses(last_job_count: int) -> int:
        loss_count = 0
        while not stop_event.wait(0.01):
            if scheduler.numTotalJobs() >= last_job_count + every_jobs:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                last_job_count = scheduler.numTotalJobs()
                loss_count = loss_count + 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_worker_losses, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 0
