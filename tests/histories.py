"""Synthetic match histories of arbitrary length for tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_matches(spark: SparkSession, num_matches: int, teams: int) -> DataFrame:
    """Generate valid matches in date order, ten per day, two per kickoff; some lack home goals."""

    def random_int(seed: int, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    kickoff = F.timestamp_seconds(F.floor(F.col("id") / 2) * 17_280).cast(
        "timestamp_ntz"
    )
    return spark.range(0, num_matches, 1, 1).select(
        F.col("id").alias("match_id"),
        kickoff.alias("match_date"),
        kickoff.alias("loaded_at"),
        random_int(1, teams).alias("home_team_api_id"),
        ((random_int(1, teams) + 1 + random_int(2, teams - 1)) % teams).alias(
            "away_team_api_id"
        ),
        F.nullif(random_int(3, 6), F.lit(5)).alias("home_team_goal"),
        random_int(4, 4).alias("away_team_goal"),
    )
