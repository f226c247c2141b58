"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# A load runs many short jobs, so planning and codegen overhead matters. Must be set at startup.
STARTUP_SETTINGS = {
    "spark.app.name": "spindlewatch",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings do not affect query results. Values passed to spark-submit take precedence.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session.

    Configure the master, memory and partitions through ``settings`` or spark-submit.
    """
    spark = SparkSession.builder.config(
        map=STARTUP_SETTINGS | (settings or {})
    ).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently to avoid waiting on each job's straggler tasks."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
