"""Scratch directories on shared cluster storage, and helpers for running Spark actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchframe.sources import folders

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BYTES = 2**31 - 1
_scoped_dirs: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pitchframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application or scope ends."""
    scratch_dir = folders.TemporaryFolder(
        spark, get_shared_dir(spark), f"pitchframe-{purpose}"
    )
    if (scope := _scoped_dirs.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    This prevents them from accumulating in jobs that process many batches.
    """
    created_dirs = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    spark = rows.sparkSession
    table_dir = create_scratch_dir(spark, "table")
    rows.write.mode("append").parquet(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least ``defaultParallelism`` partitions before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Disable the Arrow batch byte limit for this thread's jobs, unless the session sets one.

    Spark otherwise recomputes the batch size after each row, which dominates for narrow rows.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(_UNLIMITED_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
