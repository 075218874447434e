"""Tests for join, deduplication and ranking operators and their physical plans."""

import pytest
from pyspark.sql import functions as F

from pitchframe.operators.relational import (
    with_pushdown_barrier,
    skew_safe_join,
    latest_per_key,
    with_global_row_number,
    top_n,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings

# Disable auto-broadcast and lower the AQE thresholds so that a small test table counts as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.shuffle.partitions": 64,
}


def test_skew_safe_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    df = spark.range(0, 300_000, numPartitions=16).select(key.alias("key"), "id")
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), "key")
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(1, "one"), (2, None), (None, None)]),
        ("inner", [(1, "one")]),
        ("left_anti", [(2,), (None,)]),
    ],
)
def test_skew_safe_join_matches_standard_join_with_mixed_key_types(
    spark, how, expected
):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(
        spark, "key long, word string", [(1, "one"), (None, "none"), (2**40, "far")]
    )
    assert collect_sorted_rows(skew_safe_join(df, lookup_df, "key", how)) == expected


def test_latest_per_key_keeps_entire_rows_and_deduplicates_before_shuffle(spark):
    rows = [(1, 1, "old"), (1, 2, None), (2, None, "")]
    df = create_df(spark, "key int, day int, note string", rows)
    latest_df = latest_per_key(df.repartition(2), ["key"], ["day"])
    assert collect_sorted_rows(latest_df) == [(1, 2, None), (2, None, "")]
    assert "1, Partial" in get_executed_plan(latest_df)


def test_top_n_skips_nulls_and_breaks_ties_at_cutoff(spark):
    df = create_df(spark, "id int, value int", [(4, 5), (3, 5), (2, None), (1, 9)])
    assert collect_sorted_rows(top_n(df, "value", "id", 2)) == [(1, 1, 9), (2, 3, 5)]


def test_global_row_number_follows_code_point_order_across_range_partitions(spark):
    words = [f"{letter}{number}" for letter in "aZé🦊Ａ" for number in range(20)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_global_row_number(
            create_df(spark, "word string", zip(words)), "word", "place"
        )
    assert len(actual.inputFiles()) > 1
    assert dict(actual.collect()) == {
        word: row_number for row_number, word in enumerate(sorted(words), 1)
    }


def test_pushdown_barrier_prevents_filter_from_duplicating_expensive_expression(spark):
    df = with_pushdown_barrier(
        spark.range(5), "digest", F.md5(F.col("id").cast("string"))
    )
    assert get_executed_plan(df.filter(F.col("digest") > "8")).count("md5(") == 1
