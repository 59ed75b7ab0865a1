"""Helpers for running independent Spark jobs concurrently and isolating their failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Errors from bad data, bad queries or unreachable storage. Any other is a bug and aborts the run.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

MAX_CONCURRENT_JOBS = 8

_log = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Jobs inherit the caller's job group and tags.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_context(job), item) for item in items]
        return [future.result() for future in futures]


def log_failure(job_name: str, error: BaseException) -> str:
    """Log that ``job_name`` failed and return the error message without its stack trace."""
    error_text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    message = error_text.strip().partition("\n")[0] or type(error).__name__
    _log.warning("%s failed: %s", job_name, message)
    return message
