"""Fault injection helpers that simulate the shuffle output loss caused by executor failures."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_records

POLL_SECONDS = 0.002


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> None:
    """Assert that `build_df` returns the same rows with and without shuffle output loss."""
    expected = build_df().toArrow().to_pylist()
    assert expected
    with losing_shuffle_output(spark):
        assert_same_records(build_df().toArrow().to_pylist(), expected)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output while jobs are running, forcing Spark to recompute it.

    Each job loses its output at most once, because Spark aborts a stage after repeated failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()

    def inject_shuffle_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(POLL_SECONDS):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids |= active_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result(), "no job ran long enough to lose anything"
