"""Helpers for building small tables and comparing results."""

import itertools
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchframe.plans import sql
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import SCHEMAS

TOLERANCE = 1e-9
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame with a named input table's schema or a DDL schema; omitted columns are null."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def write_dataset(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, in a sort order that ignores floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [float if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(first) is type(second) and first == second


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the job's reference SQL query."""
    expected = connect_duckdb(data_dir).sql(sql.build_query(job)).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python UDFs or single-partition bottlenecks.

    A single-partition exchange is allowed after a partial aggregate or local limit, or as the
    last step for a report that must be written as one file.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    single_partition_pattern = (
        r"(?<!\n\+- )Exchange SinglePartition.*\n(?!.*(partial_|LocalLimit))"
    )
    violation = re.search(
        f"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|{single_partition_pattern}",
        plan,
    )
    assert not violation, f"{violation[0]} in\n{plan}"


@contextmanager
def checking_written_plans() -> Iterator[None]:
    """Apply :func:`assert_scalable_plan` to every write from a session with auto-broadcast disabled."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        if NO_BROADCAST_CONF.items() <= df.sparkSession.conf.getAll.items():
            assert_scalable_plan(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics for the Spark jobs run in the block, populated on exit.

    The metrics count ``stages``, ``tasks``, and records ``read`` and ``shuffled``.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = status_store.lastStageAttempt(stage_id)
        metrics.update(
            stages=1, tasks=attempt.numTasks(), shuffled=attempt.shuffleWriteRecords()
        )
        metrics.update(read=attempt.inputRecords())


def split_out_of_order(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Hash-split rows into two batches that each span all dates, to simulate late-arriving data."""
    return df.where(F.hash(column) < 0), df.where(F.hash(column) >= 0)


class Interrupted(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def interrupted_before_upsert(number: int) -> Iterator[None]:
    """Raise :class:`Interrupted` just before the ``number``-th upsert in the block."""
    original_upsert = KeyedTable.upsert
    call_counter = itertools.count(1)

    def upsert_or_interrupt(table: KeyedTable, df: DataFrame, batch: int) -> DataFrame:
        if next(call_counter) == number:
            raise Interrupted
        return original_upsert(table, df, batch)

    with patch.object(KeyedTable, "upsert", upsert_or_interrupt):
        yield
