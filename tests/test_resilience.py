"""Tests that job results are unchanged when cached blocks are lost and recomputed."""

import threading
from contextlib import contextmanager

import pytest

from tablefit.jobs import JOBS
from tests.helpers import assert_same_rows


@contextmanager
def losing_cached_blocks(spark):
    """Simulate executor loss by repeatedly evicting all cached blocks without unpersisting."""
    context = spark.sparkContext._jsc
    stop_event = threading.Event()

    def evict_blocks():
        while not stop_event.wait(0.2):
            for rdd_id in list(context.getPersistentRDDs()):
                context.sc().env().blockManager().master().removeRdd(rdd_id, True)

    eviction_thread = threading.Thread(target=evict_blocks)
    eviction_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        eviction_thread.join()


@pytest.mark.parametrize("name", ["tune_logistic", "tree_fit"])
def test_cached_block_loss_does_not_change_results(spark, odd, name):
    with losing_cached_blocks(spark):
        result_with_eviction = JOBS[name](spark, odd).toArrow()
    assert_same_rows(JOBS[name](spark, odd), result_with_eviction)
