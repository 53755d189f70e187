"""Spark session setup and concurrent execution of independent jobs within a session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correctness: duplicate JSON keys take the last value, and a type mismatch does not null other fields.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.json.enablePartialResults": "true",
}

MAX_CONCURRENT_JOBS = 12

# Performance defaults for these jobs, applied only if the session has not already set a value.
TUNED_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which matching against a large dictionary could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Applied only to sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Payloads compress about 15x and are expensive to parse, so even a small split justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep per-posting streaming state on executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("demandlens").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuned defaults. Every reader in this library calls this on its session."""
    missing_defaults = {
        name: value
        for name, value in TUNED_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in {**missing_defaults, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs, up to `MAX_CONCURRENT_JOBS` at a time, and return their results in order.

    A failed job does not cancel the others; its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
