"""Materialize intermediate tables to the cluster's shared storage to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitchframe.workspace import create_scratch_dir, scratch_scope

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when their query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python holds several copies of it outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


@contextmanager
def _use_low_resource_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk and memory use, skipping any already set."""
    unset_keys = [
        key for key in _LOW_RESOURCE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LOW_RESOURCE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _write(df: DataFrame, path: str) -> DataFrame:
    with _use_low_resource_settings(df.sparkSession):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it."""
    return _write(df, create_scratch_dir(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = create_scratch_dir(spark, "table")
    with scratch_scope():
        return _write(compute(), path)
