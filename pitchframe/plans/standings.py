"""Jobs that compute actual and projected league tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.incremental.league_store import LeagueStore
from pitchframe.operators import projection, standings
from pitchframe.operators.finishing_odds import SEASONS, simulate_position_probabilities
from pitchframe.operators.form import form_by_team
from pitchframe.operators.league_tables import form_factors
from pitchframe.operators.matches import deduplicate_matches, get_season_matches
from pitchframe.operators.names import get_distinct_names, resolve_names
from pitchframe.operators.odds import OddsBook
from pitchframe.operators.relational import skew_safe_join, union_by_name
from pitchframe.operators.schedule import (
    SEASON_ROUNDS,
    build_double_round_robin,
    build_round_robin,
)
from pitchframe.operators.table_at_kickoff import compute_prematch_positions
from pitchframe.plans.ingestion import standings_refresh
from pitchframe.plans.inputs import read_matches, read_results
from pitchframe.settings import CURRENT_SEASON
from pitchframe.sources.tables import read_table, read_tables, store_table
from pitchframe.workspace import materialize, resolve_output_dir, run_concurrently

log = logging.getLogger(__name__)

_TEAM = ["league", "team_name"]


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked standings per league and season, using the latest record for each match."""
    return standings.build_season_tables(
        deduplicate_matches(read_matches(spark, data_dir))
    )


def standings_with_form(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each league's standings for one season, with team names and form in that season."""
    matches = materialize(get_season_matches(read_matches(spark, data_dir), season))
    team_names = read_table(spark, data_dir, "teams").select(
        "team_api_id", "team_long_name"
    )
    team_form = form_by_team(matches).join(team_names, "team_api_id", "left")
    table = standings.build_season_tables(matches)
    return skew_safe_join(table, team_form, "team_api_id").select(
        *table.columns, "team_long_name", "form"
    )


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points and league position after every matchday of each season."""
    return standings.build_matchday_tables(
        deduplicate_matches(read_matches(spark, data_dir))
    )


def prematch_league_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' points, position and gap to the leader as of each league kick-off."""
    return compute_prematch_positions(
        deduplicate_matches(read_matches(spark, data_dir))
    )


def league_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home, draw and away rates per league and season, for validating the default odds."""
    return standings.compute_outcome_rates(read_matches(spark, data_dir))


def round_robin_schedule(
    spark: SparkSession, data_dir: str, rounds: int = SEASON_ROUNDS
) -> DataFrame:
    """Generate a round-robin season schedule for each league."""
    return build_round_robin(read_table(spark, data_dir, "league_tables"), rounds)


def _filter_by_league(tables: DataFrame, league: str | None) -> DataFrame:
    """Filter to ``league`` if given, raising ``ValueError`` if it has no teams."""
    if league is None:
        return tables
    filtered = tables.filter(F.col("league") == league)
    if filtered.dropna(subset="team_name").isEmpty():
        raise ValueError(f"no teams found for league {league!r}")
    return filtered


def _read_listed_teams_and_lookups(
    spark: SparkSession, data_dir: str, factors: DataFrame
) -> tuple[DataFrame, OddsBook]:
    """Return teams with their form factor and nullable ``resolved_name``, and their odds lookups."""
    aliases, teams = read_tables(spark, data_dir, "team_aliases", "teams")

    def resolve_teams() -> DataFrame:
        resolved = resolve_names(
            get_distinct_names(factors, "team_name"), aliases, teams
        )
        resolved = resolved.select(F.col("name").alias("team_name"), "resolved_name")
        return materialize(skew_safe_join(factors, resolved, "team_name"))

    listed_teams, results = run_concurrently(
        spark, resolve_teams, lambda: read_results(spark, data_dir)
    )
    resolved_names = listed_teams.select(
        F.col("resolved_name").alias("team_long_name")
    ).distinct()
    matched_teams = skew_safe_join(teams, resolved_names, "team_long_name", "left_semi")
    return (
        listed_teams,
        OddsBook.from_history(results, matched_teams, aliases).materialized(),
    )


def _quarantine_unmapped_teams(teams: DataFrame, folder: str) -> DataFrame:
    """Write teams without a resolved name to ``unmapped_teams`` and return the mapped teams."""
    is_mapped = F.col("resolved_name").isNotNull()
    store_table(teams.filter(~is_mapped).select(_TEAM), f"{folder}/unmapped_teams")
    log.info("teams without a mapping are listed in %s/unmapped_teams", folder)
    return teams.filter(is_mapped)


def _prepare_projection_inputs(
    spark: SparkSession, data_dir: str, folder: str, league: str | None
) -> tuple[DataFrame, OddsBook]:
    tables = _filter_by_league(read_table(spark, data_dir, "league_tables"), league)
    teams, lookups = _read_listed_teams_and_lookups(
        spark, data_dir, form_factors(tables)
    )
    return _quarantine_unmapped_teams(teams, folder), lookups


def project_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league: str | None = None,
) -> DataFrame:
    """Project expected full-season standings from zero points, for one league or all leagues.

    Writes the ranked ``projected_tables`` and the excluded ``unmapped_teams``.
    """
    folder = resolve_output_dir(spark, output_dir)
    teams, lookups = _prepare_projection_inputs(spark, data_dir, folder, league)
    return store_table(
        projection.project_full_season(teams, lookups), f"{folder}/projected_tables"
    )


def project_scheduled_standings(
    spark: SparkSession,
    data_dir: str,
    rounds: int = SEASON_ROUNDS,
    output_dir: str | None = None,
    league: str | None = None,
) -> DataFrame:
    """Project standings after ``rounds`` round-robin matchdays, for one league or all leagues.

    Writes excluded teams to ``unmapped_teams``.
    """
    teams, lookups = _prepare_projection_inputs(
        spark, data_dir, resolve_output_dir(spark, output_dir), league
    )
    return projection.project_scheduled_season(
        teams, lookups, build_round_robin(teams, rounds)
    )


def finishing_position_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league: str | None = None,
    seasons: int = SEASONS,
) -> DataFrame:
    """Estimate each team's finishing position distribution, which expected standings do not show.

    Probabilities are frequencies over ``seasons`` simulated seasons. Writes ``unmapped_teams``.
    """
    teams, lookups = _prepare_projection_inputs(
        spark, data_dir, resolve_output_dir(spark, output_dir), league
    )
    games = projection.with_game_odds(build_double_round_robin(teams), teams, lookups)
    return simulate_position_probabilities(teams, games, seasons)


def refresh_and_project_leagues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league: str | None = None,
) -> DataFrame:
    """Refresh the stored standings and compare each team's projection before and after.

    Writes the outputs of :func:`standings_refresh` and ``forecast``, which holds the projection,
    its source pull, and the position and points projected before the refresh. Unmapped teams have
    null projections and are also written to ``unmapped_teams``.
    """
    folder = resolve_output_dir(spark, output_dir)
    refreshed = _filter_by_league(
        materialize(standings_refresh(spark, data_dir, folder)), league
    )
    previous = read_table(spark, data_dir, "league_tables")
    if league is not None:
        previous = previous.filter(F.col("league") == league)
    versions = ((refreshed, True), (previous, False))
    factors = union_by_name(
        form_factors(df).withColumn("is_new", F.lit(is_new)) for df, is_new in versions
    )
    teams, lookups = _read_listed_teams_and_lookups(spark, data_dir, factors)
    current_teams = teams.filter("is_new")
    previous_teams = teams.filter("NOT is_new")
    current_projection, previous_projection = run_concurrently(
        spark,
        lambda: projection.project_full_season(
            _quarantine_unmapped_teams(current_teams, folder), lookups
        ),
        lambda: projection.project_full_season(
            previous_teams.dropna(subset="resolved_name"), lookups
        ),
    )
    previous_columns = [
        F.col(name).alias(f"previous_{name}") for name in ("position", "points")
    ]
    forecast = (
        skew_safe_join(current_teams, LeagueStore(spark, folder).sources(), "league")
        .select(*_TEAM, "pull_id", "resolved_name")
        .join(current_projection, _TEAM, "left")
        .join(previous_projection.select(*_TEAM, *previous_columns), _TEAM, "left")
    )
    return store_table(forecast, f"{folder}/forecast")


def rest_of_season_projection(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Project each in-progress league's final standings as current plus expected remaining points."""
    return projection.project_rest_of_season(read_matches(spark, data_dir), season)
