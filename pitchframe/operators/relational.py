"""Joins, unions and per-key row selection that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.workspace import materialize

_KEY_HASH = "_key_hash"
_ROW_NUMBER = "_place"
# Maximum number of rows in a hash-based sketch, regardless of key cardinality.
SKETCH_ROWS = 1 << 21


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that tolerates skewed join keys.

    Spark broadcasts ``lookup_df`` if its runtime size allows; otherwise adaptive query execution
    (AQE) splits the skewed partitions. AQE only does so if both inputs come directly from a shuffle
    and no downstream operator relies on that partitioning. Adding a hash of the keys to the join
    keys guarantees both, even next to an aggregate or window on the same keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    cast_keys = [
        (
            key
            if right_types[key] == left_types[key]
            else F.col(key).try_cast(left_types[key])
        )
        for key in keys
    ]
    left = df.withColumn(_KEY_HASH, F.hash(*keys))
    right = lookup_df.withColumn(_KEY_HASH, F.hash(*cast_keys))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def with_bloom_filter_flag(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    output_col: str,
    *agg_exprs: Column
) -> DataFrame:
    """Flag rows whose key may be in ``keys``; false positives are possible, false negatives are not.

    ``df`` is tested against a bounded-size Bloom filter without being shuffled, so a subsequent
    exact join shuffles little more than the matching rows. Each row also gets ``agg_exprs``,
    aggregated over all ``keys`` that hash to the same word of the filter.
    """
    key_hash = F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in on))
    word_index = F.pmod(key_hash, F.lit(SKETCH_ROWS))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks"), *agg_exprs
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn(output_col, might_contain).drop("_word", "_marks")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return rows flagged by :func:`with_bloom_filter_flag`, and the rest. Each scans all of ``df``."""
    flagged = with_bloom_filter_flag(df, keys, on, "_passes")
    might_contain = F.col("_passes")
    return tuple(
        flagged.filter(condition).drop("_passes")
        for condition in (might_contain, ~might_contain)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Force a shuffle by ``keys`` before work that is expensive relative to the input size.

    The explicit partition count stops AQE from coalescing small partitions. Repeating a key stops
    Spark from skipping the shuffle when it matches the previous one.
    """
    return df.repartition(get_shuffle_partitions(df), *keys, keys[0])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, optionally numbered in ``row_number_col``.

    Spark also applies the limit before the shuffle, so a task sends at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn(_ROW_NUMBER, row_number).filter(
        F.col(_ROW_NUMBER) <= limit
    )
    return (
        top_rows.withColumnRenamed(_ROW_NUMBER, row_number_col)
        if row_number_col
        else top_rows.drop(_ROW_NUMBER)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order`` descending with nulls last."""
    return first_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order], limit, row_number_col
    )


def top_n(df: DataFrame, sort_col: str, tiebreaker_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the highest non-null ``sort_col``, ranked from 1 in ``place``."""
    top_rows = (
        df.filter(F.col(sort_col).isNotNull())
        .orderBy(F.desc(sort_col), tiebreaker_col)
        .limit(limit)
    )
    sort_struct = F.struct(-F.col(sort_col), tiebreaker_col, F.struct("*").alias("row"))
    sorted_rows = F.sort_array(F.collect_list(sort_struct))
    ranked = top_rows.agg(sorted_rows["row"].alias("rows")).select(F.posexplode("rows"))
    return ranked.select((F.col("pos") + 1).alias("place"), "col.*")


def with_global_row_number(df: DataFrame, sort_col: str, output_col: str) -> DataFrame:
    """Add a 1-based global row number ordered by ``sort_col``, which must be unique.

    To avoid a single-partition window, range partitions are numbered in parallel and offset by the
    total row count of the preceding partitions.
    """
    range_partitioned = df.repartitionByRange(sort_col)
    with_partition_id = materialize(
        range_partitioned.withColumn("_range", F.spark_partition_id())
    )
    row_counts = dict(with_partition_id.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    local_row_number = (
        F.row_number().over(Window.partitionBy("_range").orderBy(sort_col)).cast("long")
    )
    return with_partition_id.withColumn(
        output_col, local_row_number + F.get(F.lit(offsets), "_range")
    ).drop("_range")


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters reuse its value.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse the same text several times. It does not push filters on a generator's output below it.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
