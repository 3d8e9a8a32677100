"""Spark session defaults and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Results do not depend on these settings. Memory, executors and the number of shuffle partitions
# are left to the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark must split such a stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Waves with the same schema generate identical code. These let them reuse the compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "wagepanel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the defaults."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action for each item concurrently; return results keyed by item.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in dict.fromkeys(items)
        }
        return {item: future.result() for item, future in futures.items()}
