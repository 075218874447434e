"""Equal-sized shards stratified by source, implemented entirely in Spark SQL.

Each source's rows are ordered by a seeded hash and spaced evenly over [0, 1). Sorting by this
fractional rank interleaves the sources, so any contiguous range reflects the corpus's source mix.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.llm.frames import with_distributed_rank, row_key
from pitchframe.llm.scratch import materialize
from pitchframe.operators.relational import union_by_name


def assign_shards(
    docs: DataFrame, shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index in its shard.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on
    partitioning. Null is treated as its own source, duplicate rows get distinct positions, and any
    existing ``shard`` or ``slot`` column is replaced. Only keys are ranked; text is shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.struct(
        F.col(source_col).alias("source"), row_key("text").alias("row")
    ).alias("key")
    keyed_df = docs.drop("shard", "slot").select(key, F.struct("*").alias("row"))
    positions_df = _assign_positions(materialize(keyed_df.select("key")), shards, seed)

    # Each key has one position per row. Pair them by row number to avoid a many-to-many join.
    pairing_window = Window.partitionBy("key", F.col("place").isNull()).orderBy("place")
    paired_df = (
        union_by_name([keyed_df, positions_df])
        .repartition("key")
        .withColumn("copy", F.row_number().over(pairing_window))
        .withColumn("place", F.max("place").over(Window.partitionBy("key", "copy")))
    )
    return paired_df.filter(F.col("row").isNotNull()).select("row.*", "place.*")


def _assign_positions(keys: DataFrame, shards: int, seed: int) -> DataFrame:
    rank, total = F.col("rank"), F.col("total")
    source_ranks_df = with_distributed_rank(
        keys, F.col("key.source"), deterministic_uniform("key", seed), ["key"]
    )
    # Give each source its own offset; otherwise all small sources would land in the middle shard.
    fractional_rank = (rank + deterministic_uniform("key.source", seed)) / total
    fractional_ranks_df = materialize(
        source_ranks_df.select("key", fractional_rank.alias("fractional_rank"))
    )
    interleaved_df = with_distributed_rank(
        fractional_ranks_df, F.lit(0), F.col("fractional_rank"), ["key"]
    )
    shard = F.call_function("div", rank * shards, total)
    first_rank = F.call_function("div", shard * total + (shards - 1), F.lit(shards))
    position = F.struct(
        shard.cast("int").alias("shard"), (rank - first_rank).alias("slot")
    )
    return interleaved_df.select("key", position.alias("place"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, with files in ``slot`` order by name."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
