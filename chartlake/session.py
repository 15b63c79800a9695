"""SparkSession setup and concurrent execution of independent Spark jobs."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance and housekeeping settings; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response and document rows are about 100 KB each, too large for the default batch of 4096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Pack more of the small per-chart files into each task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These cannot be changed after the session has started.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every file and directory it creates.
_LOCAL_JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
]


def build_session(
    app_name: str = "chartlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: `settings`, spark-submit, `RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = builder.getOrCreate()
    # Settings from spark-submit are only visible once the session exists.
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return settings for local mode, where file and startup overhead dominate job runtime."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": " ".join(_LOCAL_JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently. All finish before the first error is raised."""
    # Create one decorator per task, since each thread needs its own copy of Spark's local properties.
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
