"""Spark session setup.

Jobs run in any session and return the same rows in any time zone; these settings are for tuning only.
"""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("ringledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable, items: Collection
) -> list[Future]:
    """Run `func(item)` in one thread per item and return the completed futures in order. Meant for a few items."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap per item so that each thread has its own copy of the job group and other local properties.
        return [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
