"""Helpers for creating a SparkSession and running Spark actions."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library works with any session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site of every column expression slows down building large plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def run_in_background(
    spark: SparkSession, action: Callable[..., None], *arguments
) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it on exit.

    The body of the ``with`` block must not depend on the action.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
