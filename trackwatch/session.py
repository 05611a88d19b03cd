"""SparkSession setup and helpers for checkpointing, caching and partitioning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trackwatch.sources.files import Folder, escape_glob

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression costs more than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The services rerun more plans per cycle than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing an hour's worth of cycle directories is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}
# Row groups are not splittable, so use small ones to balance tasks when files are read back immediately.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 2**20}
_SINGLE_TASK_MAX_BYTES = 64 * 2**20
_SMALL_FILE_CONFIG = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, which does not affect results."""
    options = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName("trackwatch").config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/trackwatch-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory so that the result survives executor loss."""
    return _written(rows, new_scratch_path(rows.sparkSession, "checkpoint"))


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint that is deleted on exit, for recurring jobs in long-running services."""
    shared_dir = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    name = f"checkpoint-{uuid.uuid4().hex}"
    try:
        yield _written(rows, f"{shared_dir.path}/{name}")
    finally:
        shared_dir.remove(name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job. It tends to overestimate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``rows`` to write few files per partition. Spark splits partitions too large for one task."""
    if estimate_size_bytes(rows) > _SINGLE_TASK_MAX_BYTES:
        return rows.hint("rebalance", *partition_cols)
    # Rebalancing would coalesce a small input into one task, which would write all partitions sequentially.
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition file input across all cores if it has too few partitions. Use before expensive parsing."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to pack files by actual size, up to about 2,000 per task.

    Spark's default open cost is 4 MB per file, so it launches a task for every 32 files, however small they are.
    """
    original_config = {key: spark.conf.get(key) for key in _SMALL_FILE_CONFIG}
    try:
        for key, value in _SMALL_FILE_CONFIG.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on each item concurrently to use idle cores, and return the results. Jobs must be independent."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
