"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less times are interpreted in UTC, ANSI
# arithmetic stays on, and adaptive execution may re-plan joins, coalesce
# small shuffle partitions and split skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = 8, shuffle_partitions: int = 8, app: str = "playpulse", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming progress and lineage cuts live here.  The setting is read from
    the session (``spark.checkpoint.dir``, or the context's checkpoint
    folder); when neither is set, a folder inside the catalog's warehouse,
    which is shared storage as well, is used.  A job never invents a
    machine-local folder.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = f"{warehouse_root(spark)}/_checkpoints"
    return directory.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the session catalog's warehouse, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_id() -> str:
    """A fresh, sortable identifier for one write, used to version table folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


# Independent Spark jobs submitted together (for example the six mart builds).
DEFAULT_CONCURRENT_JOBS = 6


def run_concurrently(tasks: dict, parallelism: int = DEFAULT_CONCURRENT_JOBS) -> dict:
    """Run independent driver-side callables (each submitting its own Spark jobs) on a thread pool.

    Spark schedules the jobs of all threads on the same executors, so small
    stages of one job fill the cores another leaves idle.  Results come back
    by key; the first failure is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if parallelism <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
