"""SparkSession builders with settings tuned for the jobs. The jobs also run in any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE splits skewed partitions (hot tables, high-volume days) in joins and before writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checks compress so well that 1 MB can take seconds to process, or write a file for every day.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Capturing the Python call site of every column takes longer than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Jobs share their initial stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of daily partitions on local disk is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # Without native libraries, Hadoop spawns a process for every file it creates; vfork is faster.
    "spark.driver.extraJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    ),
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to `spark-submit`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def local_session(
    app_name: str, cores: int = 8, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for experiments and tests. Assumes Linux."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        app_name, {**LOCAL_SETTINGS, **parallelism, **(overrides or {})}
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the `PYTHONPATH` of the session's Python workers.

    This is sufficient for a checkout on a single machine or a shared file system. Otherwise,
    install the package on the executors or pass it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parent.parent)
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])
