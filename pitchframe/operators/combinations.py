"""Skew-aware many-to-many inner joins across multiple tables."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import quoted
from pitchframe.operators.relational import (
    skew_safe_join,
    get_shuffle_partitions,
    repartition_by_keys,
    union_by_name,
)
from pitchframe.workspace import materialize_with_metrics

# Keys with over _SKEWED_KEY_ROWS output rows are split into blocks of _BLOCK_ROWS rows per table.
_SKEWED_KEY_ROWS = 100_000
_BLOCK_ROWS = 100


def _count_rows_per_key(tables: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Return an array of per-table row ``counts`` and their ``product`` for each non-null key."""
    tagged_df = union_by_name(
        df.select(join_key, F.lit(i).alias("table")) for i, df in enumerate(tables)
    )
    counts = [F.count_if(F.col("table") == i) for i in range(len(tables))]
    by_key = tagged_df.dropna().groupBy(join_key)
    return by_key.agg(
        F.array(*counts).alias("counts"), math.prod(counts).alias("product")
    )


def shape_of_combinations(tables: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of :func:`all_combinations` without joining."""
    column_count = 1 + sum(len(df.columns) - 1 for df in tables)
    return _count_rows_per_key(tables, join_key).agg(
        F.zeroifnull(F.sum("product")).alias("row_count"),
        F.lit(column_count).alias("column_count"),
    )


def all_combinations(
    tables: Sequence[DataFrame],
    join_key: str,
    large_key_rows: int = _SKEWED_KEY_ROWS,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Inner join the tables, returning every combination of rows that share a non-null join key.

    A key's output size is the product of its row counts, so it can overload a task even when its
    input is too small for AQE to detect skew. Skewed keys are therefore joined in blocks. The joins
    run from the last table to the first, so list the largest table first.
    """
    block_counts = F.transform(
        "counts", lambda count: F.ceil(count / block_rows)
    ).alias("_blocks")
    skewed_keys_df = _count_rows_per_key(tables, join_key).filter(
        F.col("product") > large_key_rows
    )
    skewed_keys_df, metrics = materialize_with_metrics(
        skewed_keys_df.select(join_key, block_counts), keys=F.count("*")
    )
    if not metrics["keys"]:
        return _join_all(tables, join_key)
    non_skewed_dfs = [
        skew_safe_join(df, skewed_keys_df, join_key, "left_anti") for df in tables
    ]
    skewed_dfs = [
        skew_safe_join(df, skewed_keys_df, join_key, "inner") for df in tables
    ]
    return union_by_name(
        [
            _join_all(non_skewed_dfs, join_key),
            _join_blocks(skewed_dfs, join_key, block_rows),
        ]
    )


def _join_all(tables: Sequence[DataFrame], join_key: str) -> DataFrame:
    return reduce(
        lambda acc, df: skew_safe_join(df, acc, join_key, "inner"), reversed(tables)
    )


def _join_blocks(
    tables: Sequence[DataFrame], join_key: str, block_rows: int
) -> DataFrame:
    """Run a salted join with one salt column per table, using the block counts in ``_blocks``.

    Each row is hashed to one salt value for its own table and replicated across all the other salts.
    """
    salt_cols = [f"_block_{i}" for i in range(len(tables))]
    salted_dfs = []
    for table_idx, table in enumerate(tables):
        columns = list(map(quoted, table.drop("_blocks").columns))
        df = _with_duplicate_index(table, block_rows)
        for i, salt_col in enumerate(salt_cols):
            num_blocks = F.col("_blocks")[i]
            if i == table_idx:
                df = df.withColumn(
                    salt_col, F.pmod(F.xxhash64(*columns, "_copy"), num_blocks)
                )
            else:
                df = df.withColumn(
                    salt_col, F.explode(F.sequence(F.lit(0), num_blocks - 1))
                )
        salted_df = df.select(*columns, *salt_cols).repartition(
            get_shuffle_partitions(df), join_key, *salt_cols
        )
        salted_dfs.append(salted_df.hint("merge"))
    return reduce(
        lambda left, right: left.join(right, [join_key, *salt_cols]), salted_dfs
    ).drop(*salt_cols)


def _with_duplicate_index(df: DataFrame, chunk_size: int) -> DataFrame:
    """Number duplicate rows in ``_copy`` so they get different hashes that are stable on retry.

    Duplicates are counted, then re-expanded in chunks of ``chunk_size`` distributed across tasks.
    """
    columns = list(map(quoted, df.columns))
    duplicate_count = F.col("_copies")
    start = F.col("_start")
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(chunk_size)))
    )
    indices = F.sequence(start, F.least(start + chunk_size - 1, duplicate_count))
    return repartition_by_keys(chunks_df, *columns, "_start").withColumn(
        "_copy", F.explode(indices)
    )
