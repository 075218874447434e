"""Data quality jobs that profile and validate the input tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import league_tables
from pitchframe.operators.matches import (
    MATCH_VALIDATION_ERRORS,
    get_season_matches,
    filter_valid_matches,
    with_validation_errors,
)
from pitchframe.operators.players import PLAYER_TABLES
from pitchframe.operators.profiling import for_each_table, missing_values, profile
from pitchframe.settings import CURRENT_SEASON
from pitchframe.sources.standings_feed import (
    get_latest_successful_pulls,
    parse_responses,
    explode_unique_team_entries,
)
from pitchframe.sources.tables import read_table, read_tables, write_tables, table_path
from pitchframe.workspace import resolve_output_dir

log = logging.getLogger(__name__)

PROFILED_TABLES = (
    "match_history",
    "teams",
    "team_attributes",
    "league_tables",
    *PLAYER_TABLES,
    "competitions",
)


def player_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of null or empty values per column of each player table."""
    tables = {name: read_table(spark, data_dir, name) for name in PLAYER_TABLES}
    return for_each_table(tables, missing_values)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's shape, null counts and column types.

    Uses the schema stored in the files rather than the declared schema.
    """
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in PROFILED_TABLES
    }
    return for_each_table(tables, profile)


def validate_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return match validation errors that would silently distort features and standings.

    Writes valid rows to ``clean`` and invalid rows, with all their errors, to ``quarantine``.
    """
    validated = with_validation_errors(
        *read_tables(spark, data_dir, "match_history", "teams")
    )
    is_valid = F.size("problems") == 0
    observation = Observation()
    counts = [
        F.count_if(F.array_contains("problems", name)).alias(name)
        for name in MATCH_VALIDATION_ERRORS
    ]
    outputs = write_tables(
        resolve_output_dir(spark, output_dir),
        clean=validated.filter(is_valid).drop("problems"),
        quarantine=validated.filter(~is_valid).observe(observation, *counts),
    )
    log.info("match problems: %s", observation.get)
    return outputs["quarantine"].select(
        "match_id", F.explode("problems").alias("problem")
    )


def validate_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored league table for arithmetic consistency."""
    return league_tables.build_consistency_report(
        read_table(spark, data_dir, "league_tables")
    )


def reconcile_standings(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Reconcile the provider's latest standings with games and points from the match history."""
    pulls, aliases, teams, history = read_tables(
        spark, data_dir, "standings_pulls", "team_aliases", "teams", "match_history"
    )
    entries = explode_unique_team_entries(
        get_latest_successful_pulls(parse_responses(pulls), "league_id")
    )
    matches = get_season_matches(filter_valid_matches(history), season)
    return league_tables.compare_with_results(entries, matches, aliases, teams)
