"""Session settings, shared scratch space and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import operator
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.sources.filesystem import HadoopFileSystem, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 256
MAX_PENDING_JOBS = 16 * MAX_CONCURRENT_JOBS

# Let AQE coalesce the partitions of cached micro-batches to avoid writing many small files.
STREAM_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
# Keep keyed state off the heap in RocksDB, and checkpoint only each micro-batch's changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and graph iterations repeat the same plans, so cache their generated code,
    # including across sessions. The jobs add no JARs, so sessions need no isolated class loaders.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STREAM_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("fleetframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    original_conf = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        if not (
            current_dir and HadoopFileSystem(spark).lies_in(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise FleetError(
                "NO_SHARED_FOLDER", f"set {CHECKPOINT_DIR_KEY} to a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that selective reads scan less data."""
    path = new_scratch_path(df.sparkSession, "stored")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def evaluate(df: DataFrame) -> None:
    """Force evaluation of ``df`` to trigger side effects or errors, discarding the output."""
    df.write.format("noop").mode("append").save()


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame of literals from a few driver-side rows, such as a job's failures."""
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_literals = literals.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_literals))


def run_parallel_actions(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return run_concurrently(spark, operator.call, actions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return the results of :func:`map_concurrently` as a list."""
    return list(map_concurrently(spark, action, items))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    look_ahead: int = MAX_PENDING_JOBS,
) -> Iterator[Result]:
    """Apply a Spark action to each item concurrently, and yield the results in input order.

    Concurrency matches the cluster's core count, up to ``MAX_CONCURRENT_JOBS``, since an action
    may have only one task. Actions inherit the caller's job group and scheduler pool, so they are
    cancelled with the caller. At most ``look_ahead`` items are pending, regardless of input size.
    """
    max_workers = min(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS)
    with ThreadPoolExecutor(max_workers) as pool:
        pending = deque()
        for item in items:
            pending.append(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(pending) >= look_ahead:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)
