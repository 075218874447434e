"""Tests that the short-season path shuffles once and matches the long-season path's positions."""

from pyspark.sql import functions as F

from pitchframe.operators.table_at_kickoff import compute_prematch_positions
from tests.support import measured_work, collect_sorted_rows


def test_short_season_matches_are_shuffled_once(spark):
    def random_int(seed, upper_bound):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    matches = spark.range(0, 600, 1, 1).select(
        F.col("id").alias("match_id"),
        F.least(F.col("id") % 4, F.lit(2)).alias("league_id"),
        F.lit("2024/2025").alias("season"),
        F.lit(1).alias("stage"),
        F.timestamp_seconds(random_int(1, 40))
        .cast("timestamp_ntz")
        .alias("match_date"),
        random_int(2, 12).alias("home_team_api_id"),
        ((random_int(2, 12) + 1 + random_int(3, 11)) % 12).alias("away_team_api_id"),
        F.nullif(random_int(4, 6) - 1, F.lit(4)).alias("home_team_goal"),
        random_int(5, 3).alias("away_team_goal"),
    )
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(compute_prematch_positions(matches))
    assert len(actual) == 600 and 600 <= metrics["shuffled"] < 700
    assert actual == collect_sorted_rows(
        compute_prematch_positions(matches, short_season=200)
    )
