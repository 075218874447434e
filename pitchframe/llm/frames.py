"""DataFrame helpers shared by the operators in this package."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import quoted
from pitchframe.llm.arrays import binary_array, slice_batches, get_bytes_and_offsets
from pitchframe.operators.relational import get_shuffle_partitions

_RANGES_PER_PARTITION = 8
_STRIPES = 64
_MAX_BATCH_BYTES = 4 << 20


def row_key(*content_cols: str) -> Column:
    """Build a key that identifies and orders documents even if ``doc_id`` is null or duplicated.

    Rows sort by ``doc_id``, nulls last, and then by a hash of ``content_cols``.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("variant"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_with_column_aliases(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that reads ``doc_id`` and ``text``, and return only the input columns.

    Other columns get temporary positional aliases to avoid collisions with those the operator adds.
    """
    reserved_cols = ("doc_id", "text")
    aliases = [
        name if name in reserved_cols else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    output_types: Mapping[str, str],
    compute: Callable[[pa.Array], Iterable],
) -> DataFrame:
    """Append the columns that ``compute`` derives from ``input_col``.

    ``output_types`` maps the new column names to their types; existing columns with those names
    are dropped. ``compute`` receives a few megabytes at a time.
    """
    passthrough_cols = df.drop(*output_types).columns
    selected_cols = list(dict.fromkeys([*passthrough_cols, input_col]))
    # Arrow functions do not accept columns whose names need quoting.
    aliased = df.select(
        [F.col(quoted(name)).alias(f"c{i}") for i, name in enumerate(selected_cols)]
    )
    placeholders = [
        F.lit(None).cast(data_type).alias(f"new{i}")
        for i, data_type in enumerate(output_types.values())
    ]
    schema = aliased.select(
        *aliased.columns[: len(passthrough_cols)], *placeholders
    ).schema
    names = schema.names
    input_alias = f"c{selected_cols.index(input_col)}"

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_alias, _MAX_BATCH_BYTES):
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *compute(batch[input_alias])],
                names=names,
            )

    return aliased.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *output_types
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count_col: str) -> Column:
    """Return the array ``[0, ..., n - 1]``, where ``n`` is the positive value of ``count_col``."""
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def cache_per_worker(
    spark: SparkSession, factory: Callable, definition: object
) -> Callable:
    """Return a getter that lazily evaluates ``factory(definition)`` once per Python worker.

    The definition is broadcast, so it must not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> object:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create


def with_distributed_rank(
    df: DataFrame, key: Column, fraction: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` within each key, and the key's ``total`` row count.

    ``fraction`` must be uniform over [0, 1). Range buckets are ranked in parallel and offset by
    the row counts of preceding buckets, which avoids sending an entire key through one task.
    """
    num_buckets = _RANGES_PER_PARTITION * get_shuffle_partitions(df)
    bucket = F.struct(key.alias("key"), F.floor(fraction * num_buckets).alias("number"))
    bucketed = df.withColumns({"lane": bucket, "fraction": fraction}).drop(
        "rank", "total"
    )
    key_window = Window.partitionBy("lane.key")
    offsets = (
        bucketed.groupBy("lane")
        .count()
        .select(
            "lane",
            (
                F.sum("count").over(key_window.orderBy("lane.number")) - F.col("count")
            ).alias("before"),
            F.sum("count").over(key_window).alias("total"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("lane").orderBy("fraction", *tiebreakers)
    )
    ranked = bucketed.join(offsets, "lane").withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
    return ranked.drop("lane", "fraction", "before")


def count_cells(
    df: DataFrame,
    extract_cells: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    num_cells: int,
    compact_counts: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[np.ndarray, int]:
    """Return a fixed-size histogram of the indices from ``extract_cells``, and the total count.

    Each task computes partial counts, which are summed in parallel by stripe (index range). Before
    a stripe is collected, ``compact_counts`` may map it to an equal-length array of smaller values.
    """
    bounds = np.linspace(0, num_cells, _STRIPES + 1).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for cells in extract_cells(batches):
            np.add.at(counts, cells, 1)
        nonzero_cells = np.flatnonzero(counts)
        stripe_offsets = np.searchsorted(nonzero_cells, bounds)
        yield pa.record_batch(
            {
                "stripe": np.arange(_STRIPES),
                "cells": binary_array(nonzero_cells.astype(np.int32), stripe_offsets),
                "counts": binary_array(counts[nonzero_cells], stripe_offsets),
            }
        )

    def sum_stripe(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = key[0].as_py()
        sums = np.zeros(bounds[stripe + 1] - bounds[stripe], np.int64)
        for batch in batches:
            cells = get_bytes_and_offsets(batch["cells"])[0].view(np.int32)
            np.add.at(
                sums,
                cells - bounds[stripe],
                get_bytes_and_offsets(batch["counts"])[0].view(np.int64),
            )
        values = compact_counts(sums).tobytes()
        yield pa.record_batch(
            {"stripe": [stripe], "values": [values], "sum": [sums.sum()]}
        )

    partial_counts = df.mapInArrow(
        count_partition, "stripe long, cells binary, counts binary"
    )
    stripes = partial_counts.groupBy("stripe").applyInArrow(
        sum_stripe, "stripe long, values binary, sum long"
    )
    histogram = np.zeros(num_cells, compact_counts(np.zeros(1, np.int64)).dtype)
    total = 0
    for stripe, values, subtotal in stripes.collect():
        histogram[bounds[stripe] : bounds[stripe + 1]] = np.frombuffer(
            values, histogram.dtype
        )
        total += subtotal
    return histogram, total
