"""Concurrent execution and retries for Spark actions."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cardmill.errors import CardmillError

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so that small Spark jobs can use the task slots that large ones leave idle.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts for an idempotent write, and the delay between them."""

    attempts: int = 3
    pause_seconds: float = 0.0

    def run(self, action: Callable[[], Result]) -> Result:
        for attempt in range(1, self.attempts):
            try:
                return action()
            except CardmillError:
                raise
            except Exception as error:
                log.warning(
                    "attempt %d of %d failed: %s",
                    attempt,
                    self.attempts,
                    type(error).__name__,
                )
                time.sleep(self.pause_seconds)
        return action()
