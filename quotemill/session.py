"""Spark session setup, partitioning helpers and shared storage for intermediate results."""

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_BYTES_PER_TASK = 4 << 20
_SMALL_FILE_COST = 16 << 10
# Rows buffered by an aggregation take roughly 20 times their Parquet size in memory.
_HELD_BYTES = 8 << 20
_SETTING_LOCK = threading.RLock()

_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. Results do not depend on the tuning."""
    builder = SparkSession.builder.appName("quotemill").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def unique_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the folder shared by all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so they survive executor loss.

    Upstream shuffle files are released immediately, so a long job only retains those of one step.
    """
    sc = rows.sparkSession.sparkContext
    folder = _get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    with _override_conf(rows.sparkSession, _SHUFFLE_CLEANUP, True):
        df = rows.select("*")
    return df.checkpoint()


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def partition_count(rows: DataFrame, tasks_per_core: int = 1) -> int:
    """Return a partition count that uses all cores and scales with estimated size, up to the configured count."""
    spark = rows.sparkSession
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    max_partitions = max(
        int(spark.conf.get(name) or 0)
        for name in (_SHUFFLE_PARTITIONS, _INITIAL_PARTITIONS)
    )
    if max_partitions <= min_partitions:
        return min_partitions
    return max(
        min_partitions, min(max_partitions, _estimated_bytes(rows) // _BYTES_PER_TASK)
    )


def spread(rows: DataFrame, *keys: str, tasks_per_core: int = 1) -> DataFrame:
    """Repartition by `keys` across all cores, for steps that are expensive relative to their input size.

    Adaptive query execution coalesces partitions by size unless the count is explicit.
    """
    return rows.repartition(partition_count(rows, tasks_per_core), *keys)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by `keys` so partitions fit in task memory, with no cap on their count."""
    return rows.repartition(
        max(partition_count(rows), _estimated_bytes(rows) // _HELD_BYTES), *keys
    )


def small_splits(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Temporarily cap file splits to fit in task memory. Streams started within the context keep the cap."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return _override_conf(
        spark, _MAX_PARTITION_BYTES, min(configured_bytes, _HELD_BYTES)
    )


@contextlib.contextmanager
def packed_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost (4 MB by default) to pack small files into tasks by actual size."""
    configured_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    with small_splits(spark), _override_conf(
        spark, _OPEN_COST, min(configured_bytes, _SMALL_FILE_COST)
    ):
        yield


def shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> contextlib.AbstractContextManager[None]:
    """Temporarily set the shuffle partition count. A stream keeps the count from its first start."""
    return _override_conf(spark, _SHUFFLE_PARTITIONS, num_partitions)


@contextlib.contextmanager
def _override_conf(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()
