"""Tests that columnar aggregates match the Spark windows and join whose sorts they avoid."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pitchframe.operators.matches import GOAL_COLUMNS, MATCH_ORDER, TEAM_ID_COLUMNS
from pitchframe.operators.timeline import SLICE_ROWS_SETTING, WindowAggregate, Timeline
from tests.histories import generate_matches
from tests.support import create_df, collect_sorted_rows, settings

HOST, VISITOR = TEAM_ID_COLUMNS


@pytest.mark.parametrize("slice_rows", [40, 10_000], ids=["sliced", "whole"])
def test_rolling_means_with_details_match_windows_and_left_join(spark, slice_rows):
    goals = F.when(F.col("match_id") == 7, 2**62).otherwise(F.col(GOAL_COLUMNS[0]))
    matches = generate_matches(spark, 900, teams=4).withColumns(
        {GOAL_COLUMNS[0]: goals, "lane": F.nullif(F.col(GOAL_COLUMNS[1]) % 3, F.lit(0))}
    )
    details = create_df(
        spark, f"{HOST} int, note string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    aggregates = {
        "own": WindowAggregate(F.col(GOAL_COLUMNS[0]), (), 1),
        "recent": WindowAggregate(F.col(GOAL_COLUMNS[0]), (), 5),
        "in_lane": WindowAggregate(F.col(GOAL_COLUMNS[0]), ("lane",), 3),
    }
    window_exprs = {
        name: F.avg(value).over(
            Window.partitionBy(HOST, *partition_cols)
            .orderBy(*MATCH_ORDER)
            .rowsBetween(1 - window_size, 0)
        )
        for name, (value, partition_cols, window_size) in aggregates.items()
    }
    predicate = F.col("lane") > 0
    expected = (
        matches.withColumns(window_exprs).filter(predicate).join(details, HOST, "left")
    )
    conf = {
        SLICE_ROWS_SETTING: slice_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, conf):
        timeline = Timeline(matches, [HOST], MATCH_ORDER)
        actual = timeline.summarize(
            aggregates, reads=GOAL_COLUMNS, where=predicate, details=details
        )
        assert collect_sorted_rows(
            actual.select(expected.columns)
        ) == collect_sorted_rows(expected)


def test_totals_cover_entire_window_partition(spark):
    matches = generate_matches(spark, 300, teams=5)
    aggregate = WindowAggregate(F.col(GOAL_COLUMNS[0]), (VISITOR,))
    actual = Timeline(matches, [HOST], MATCH_ORDER).summarize(
        {"total": aggregate}, reads=GOAL_COLUMNS
    )
    total = (
        F.sum(GOAL_COLUMNS[0]).over(Window.partitionBy(*TEAM_ID_COLUMNS)).cast("double")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        matches.withColumn("total", total)
    )
