"""Tests for the jobs' physical plans, including column pruning and skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pitchframe.operators.projection import project_rest_of_season
from pitchframe.plans import market, matches, odds, players, sql
from pitchframe.plans.catalogue import discover_jobs
from tests.support import (
    NO_BROADCAST_CONF,
    checking_written_plans,
    get_executed_plan,
    settings,
)

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.mark.parametrize(
    "job",
    [
        matches.prematch_features,
        odds.scoreline_distribution,
        odds.odds_backtest,
        players.player_report_base,
        players.transfer_fee_vs_value,
    ],
)
def test_plan_avoids_broadcast_cross_join_python_udf_and_single_partition(
    spark, sample_dir, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(job(spark, sample_dir))
    assert [
        pattern
        for pattern in (*UNSCALABLE_PLAN_PATTERNS, "Broadcast")
        if pattern in plan
    ] == []


def test_plan_check_detects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(9)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.rank().over(Window.orderBy("id"))),
    ):
        with settings(spark, NO_BROADCAST_CONF), checking_written_plans():
            with pytest.raises(AssertionError):
                unscalable_df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize(
    "job",
    [matches.match_features, matches.prematch_features, odds.historical_match_odds],
)
def test_match_history_is_scanned_once(spark, sample_dir, job):
    original_init = DataFrameWriter.__init__
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=original_init
    ) as mock_init:
        dfs = [
            job(spark, sample_dir),
            *(call.args[1] for call in mock_init.call_args_list),
        ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in dfs]
    assert "".join(plans).count("match_history.parquet") == 1


def test_report_prunes_unused_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(market.club_value_stats(spark, sample_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert scanned_columns == ["player_id", "current_club_name", "market_value_in_eur"]


def test_large_league_is_projected_without_enumerating_all_games(spark):
    num_teams = 100_000
    matches_df = spark.range(num_teams).select(
        F.col("id").alias("match_id"),
        F.lit(1).alias("league_id"),
        F.lit("2024/2025").alias("season"),
        F.lit(1).alias("stage"),
        F.lit("2024-09-01").cast("timestamp_ntz").alias("match_date"),
        F.lit("2024-09-02").cast("timestamp_ntz").alias("loaded_at"),
        F.col("id").alias("home_team_api_id"),
        ((F.col("id") + 1) % num_teams).alias("away_team_api_id"),
        (F.col("id") % 3).alias("home_team_goal"),
        F.lit(1).alias("away_team_goal"),
    )
    projected_df = project_rest_of_season(matches_df, "2024/2025")
    summary = projected_df.agg(
        F.count_distinct("position"), F.max("position"), F.collect_set("remaining")
    )
    assert summary.first() == (num_teams, num_teams, [2 * (num_teams - 1) - 2])
