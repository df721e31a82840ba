"""Helpers for jobs that run once per crawl, such as writing each crawl's output directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CRAWLS = 10_000
_CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def collect_crawl_ids(df: DataFrame) -> list[str]:
    """Return the sorted distinct crawl ids. Crawls are roughly monthly, so exceeding `MAX_CRAWLS` is an error."""
    crawl_ids = sorted(
        row.crawl_id for row in df.select("crawl_id").distinct().take(MAX_CRAWLS + 1)
    )
    if len(crawl_ids) > MAX_CRAWLS:
        raise ValueError(f"More than {MAX_CRAWLS} crawl ids in one run")
    return crawl_ids


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
