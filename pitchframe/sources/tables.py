"""Readers and writers for Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchframe.sources.folders import literal_path
from pitchframe.sources.schemas import SCHEMAS
from pitchframe.workspace import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def store_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet table and return a scan of the written data."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite multiple Parquet tables concurrently, each in a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(store_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
