"""Helpers for submitting independent Spark jobs concurrently to use otherwise idle cores."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    keys: Iterable[Key],
    action: Callable[[Key], Result],
    max_workers: int | None = None,
) -> dict[Key, Result]:
    """Run ``action`` for every key, at most ``max_workers`` at a time, and return the results in input order."""
    keys = list(keys)
    with ThreadPoolExecutor(max_workers or max(len(keys), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
