"""Run independent Spark jobs concurrently when each one alone would underutilize the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 6


def run_concurrently(*jobs: Callable[[], object]) -> list:
    """Return the jobs' results in input order. Jobs inherit the caller's job group and scratch scope."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
