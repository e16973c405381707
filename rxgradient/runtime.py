"""Spark session setup, shared scratch storage and concurrent execution of independent steps."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rxgradient.errors import JobError

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The tables compress about 20x, so even a small file or shuffle block justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, AQE runtime statistics are far more reliable than file size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Late data can update any month, so streaming state is never evicted; keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Covers five years of monthly partitions. A task that hits this limit sorts its remaining rows.
MAX_OPEN_FILES_PER_TASK = 64

# A row group is both an open Parquet file's write buffer and the smallest unit a task can read.
# Prescribing rows expand about 30x in memory, so Parquet's 128 MB default is too large.
ROW_GROUP_BYTES = 16 * 1024 * 1024

_active_overrides: list[tuple[SparkSession, str]] = []
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("rxgradient")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()

    # Streams keep one state store per shuffle partition; the default 200 is too many for local mode.
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one: on a cluster, a machine's own temporary folder would
    be invisible to the other executors and lost with the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="rxgradient-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/rxgradient/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but with accurate size statistics for a lookup table used in joins.

    A checkpoint inherits the planner's size estimate, which after a few joins is so inflated that
    Spark prefers to broadcast the other side. Checkpointing from a cache records the actual size.
    """
    cached_df = materialize(df).persist()
    try:
        cached_df.write.format("noop").mode("append").save()
        return materialize(cached_df.select("*"))
    finally:
        cached_df.unpersist()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, for large results that benefit from column pruning.

    Unlike a checkpoint, the files remain in the scratch directory until the storage expires them.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so partitioned writes keep one open file per partition.

    Otherwise each task first sorts all its rows, uncompressed, and spills what exceeds memory.
    """
    return _override_conf_if_unset(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES_PER_TASK
    )


def use_small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit input splits to about one row group, for steps that buffer all the rows they read."""
    return _override_conf_if_unset(
        spark, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES
    )


@contextmanager
def bounded_writes(spark: SparkSession) -> Iterator[None]:
    """Bound per-task memory in a partitioned write, regardless of the number of partitions.

    A task that hits the open file limit sorts its remaining rows, so input splits are kept small.
    """
    with use_concurrent_writers(spark), use_small_input_splits(spark):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each step needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def _override_conf_if_unset(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    """Temporarily set ``setting`` to ``value`` unless the session already configures it.

    Spark reads settings during both query planning and execution, so the override is
    reference-counted and unset only when the last overlapping step finishes.
    """
    override_key = (spark, setting)
    with _overrides_lock:
        should_override = (
            override_key in _active_overrides or spark.conf.get(setting, None) is None
        )
        if should_override:
            spark.conf.set(setting, value)
            _active_overrides.append(override_key)
    try:
        yield
    finally:
        if should_override:
            with _overrides_lock:
                _active_overrides.remove(override_key)
                if override_key not in _active_overrides:
                    spark.conf.unset(setting)
