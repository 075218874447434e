"""Form factors and consistency checks for provider-supplied league tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import matches_fully
from pitchframe.functions.probabilities import form_factor
from pitchframe.functions.results import league_points
from pitchframe.operators.names import apply_aliases
from pitchframe.operators.relational import first_per_key, skew_safe_join
from pitchframe.operators.standings import aggregate_points_by_name
from pitchframe.settings import FORM_WINDOW


def form_factors(standings: DataFrame) -> DataFrame:
    """Compute ``form_factor`` per league and team name, keeping the best rank among duplicates."""
    deduplicated = first_per_key(
        standings.filter(F.col("team_name").isNotNull()),
        ["league", "team_name"],
        [F.asc_nulls_last("rank"), F.asc_nulls_last("form")],
    )
    return deduplicated.select(
        "league", "team_name", form_factor("rank", "form").alias("form_factor")
    )


def _count_failures(check: Column) -> Column:
    """Count the rows that fail a check, treating null as a failure."""
    return F.count("*") - F.count_if(check)


def build_consistency_report(standings: DataFrame) -> DataFrame:
    """Report violations of league table invariants for each league."""
    win, draw, lose = (F.col(name).cast("long") for name in ("win", "draw", "lose"))
    violations = {
        "repeated_teams": (F.count("team_name") > 1).cast("long"),
        "bad_points": _count_failures(F.col("points") == league_points(win, draw)),
        "bad_played": _count_failures(F.col("played") == win + draw + lose),
        "bad_form": _count_failures(matches_fully("form", f"[WDL]{{0,{FORM_WINDOW}}}")),
        "goals_diff_sum": F.zeroifnull(F.sum("goals_diff")),
    }
    by_team = standings.groupBy("league", "team_name").agg(
        F.count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in violations.items()),
    )
    by_league = by_team.groupBy("league").agg(
        *(F.sum(name).alias(name) for name in ["row_count", *violations])
    )
    return by_league.withColumn("valid", F.greatest(*map(F.abs, violations)) == 0)


def compare_with_results(
    standings: DataFrame, matches: DataFrame, aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Reconcile the provider's games played and points against the match history.

    ``standings`` contains one snapshot per league, with one row per team. Only matches played
    before the day their league's snapshot was fetched are counted.
    """
    fetch_dates = standings.groupBy("league_id").agg(
        F.max("fetched_at").cast("date").alias("fetch_day")
    )
    prior_matches = skew_safe_join(matches, fetch_dates, "league_id", "inner")
    prior_matches = prior_matches.filter(
        F.col("match_date").cast("date") < F.col("fetch_day")
    )
    history = aggregate_points_by_name(
        prior_matches, teams, ["league_id"]
    ).withColumnsRenamed({"games": "history_played", "points": "history_points"})
    resolved_standings = apply_aliases(standings, aliases, {"team_name": "name"})
    comparison = skew_safe_join(
        resolved_standings, history, ["league_id", "name"]
    ).select(
        "league_id",
        "team_name",
        F.col("played").alias("provider_played"),
        F.col("points").alias("provider_points"),
        F.zeroifnull("history_played").alias("history_played"),
        F.zeroifnull("history_points").alias("history_points"),
    )
    same_games = F.equal_null("provider_played", "history_played")
    same_points = F.equal_null("provider_points", "history_points")
    return comparison.withColumn("agrees", same_games & same_points)
