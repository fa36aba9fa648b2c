"""Test that corpus jobs return the same rows when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from tablefit.llm import jobs
from tests.helpers import assert_same_rows


@contextmanager
def losing_shuffle_output(spark, losses: int = 3):
    """Simulate executor loss by unregistering all completed map outputs up to `losses` times."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(losses):
            if not stop_event.wait(0.7):
                tracker.removeOutputsOnExecutor("driver")

    fault_thread = threading.Thread(target=remove_map_outputs)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.language_scores,
        jobs.source_mix,
        jobs.token_index,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small, job):
    expected = job(spark, small).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, small), expected)
