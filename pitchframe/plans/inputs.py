"""Readers for the prepared inputs shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators.market import prepare_market_players
from pitchframe.operators.matches import materialize_valid_matches, filter_valid_matches
from pitchframe.operators.odds import OddsBook
from pitchframe.settings import AS_OF
from pitchframe.sources.tables import read_table, read_tables


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid matches: those with a parseable date and two different teams."""
    return filter_valid_matches(read_table(spark, data_dir, "match_history"))


def read_results(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ID, date, teams, goals and ``columns`` of valid matches, materialized for reuse."""
    return materialize_valid_matches(
        read_table(spark, data_dir, "match_history"), *columns
    )[0]


def read_players(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read one cleaned profile per player."""
    return prepare_market_players(read_table(spark, data_dir, "players"), as_of)


def read_odds_lookups(spark: SparkSession, data_dir: str) -> OddsBook:
    """Build the team form and head-to-head lookups from the full match history."""
    teams, aliases = read_tables(spark, data_dir, "teams", "team_aliases")
    return OddsBook.from_history(read_matches(spark, data_dir), teams, aliases)
