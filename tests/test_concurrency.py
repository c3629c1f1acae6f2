import time
from threading import Barrier

import pytest

from tillbeat.concurrency import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")
    ) == ["first", "second"]


def test_exception_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed == ["slow"]


def test_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
