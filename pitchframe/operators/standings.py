"""League tables computed from match results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column
from pitchframe.functions.results import points, league_points
from pitchframe.operators.matches import GOAL_COLUMNS, explode_appearances, has_score
from pitchframe.operators.relational import skew_safe_join, union_by_name
from pitchframe.operators.timeline import Timeline
from pitchframe.workspace import materialize

LEAGUE_SEASON_KEY = ["league_id", "season"]
TEAM_RECORD_COLUMNS = [
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
]


def team_record_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return the expressions that aggregate appearances into ``TEAM_RECORD_COLUMNS``.

    Matches without a score contribute zero. A ``weight`` of -1 retracts an appearance.
    """
    scored = F.col("goals_for")
    conceded = F.col("goals_against")
    increments = [
        F.lit(1),
        scored > conceded,
        scored == conceded,
        scored < conceded,
        scored,
        conceded,
    ]
    return [
        F.sum(F.when(has_score(), increment.cast("long") * weight).otherwise(0)).alias(
            name
        )
        for name, increment in zip(TEAM_RECORD_COLUMNS, increments, strict=True)
    ]


def records(matches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``TEAM_RECORD_COLUMNS``, ``goal_diff`` and ``points`` per group and team."""
    totals = (
        explode_appearances(matches)
        .groupBy(*group_cols, "team_api_id")
        .agg(*team_record_aggregates())
    )
    goal_diff = F.col("goals_for") - F.col("goals_against")
    return totals.withColumns({"goal_diff": goal_diff, "points": league_points()})


def with_position(
    table: DataFrame,
    group_cols: Sequence[str],
    ranking_cols: Sequence[ColumnOrName],
    team_col: str,
) -> DataFrame:
    """Add a 1-based ``position`` per group, by ``ranking_cols`` descending, then ``team_col``."""
    sort_keys = {
        f"_deficit_{index}": -as_column(column)
        for index, column in enumerate(ranking_cols)
    }
    ranking = Timeline.materialized(
        table.withColumns(sort_keys), group_cols, [*sort_keys, team_col]
    )
    return ranking.numbered("position").drop(*sort_keys)


def build_season_tables(matches: DataFrame) -> DataFrame:
    """Build the ranked table for each league and season. ``matches`` must be deduplicated."""
    table = records(matches, LEAGUE_SEASON_KEY)
    ranked = with_position(
        table, LEAGUE_SEASON_KEY, ["points", "goal_diff"], "team_api_id"
    )
    return ranked.select(
        *LEAGUE_SEASON_KEY,
        "team_api_id",
        "position",
        *TEAM_RECORD_COLUMNS,
        "goal_diff",
        "points",
    )


def build_matchday_tables(matches: DataFrame) -> DataFrame:
    """Build the ranked table after each stage, including teams that did not play in that stage."""
    matchday_key = [*LEAGUE_SEASON_KEY, "stage"]
    metric_cols = ["played", "points", "goal_diff"]
    valid_matches = matches.filter(F.col("stage").isNotNull() & has_score())
    stage_totals = materialize(
        records(valid_matches, matchday_key).select(
            *matchday_key, "team_api_id", *metric_cols
        )
    )
    season_teams = stage_totals.select(*LEAGUE_SEASON_KEY, "team_api_id").distinct()
    team_stage_spine = skew_safe_join(
        season_teams,
        stage_totals.select(matchday_key).distinct(),
        LEAGUE_SEASON_KEY,
        "inner",
    )

    cumulative_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team_api_id").orderBy(
        "stage"
    )
    running_totals = (
        union_by_name(
            [stage_totals, team_stage_spine.withColumn("is_due", F.lit(True))]
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(cumulative_window))
                for name in metric_cols
            }
        )
        .filter("is_due")
    )
    ranked = with_position(
        running_totals, matchday_key, ["points", "goal_diff"], "team_api_id"
    )
    return ranked.select(*matchday_key, "team_api_id", "position", *metric_cols)


def compute_outcome_rates(matches: DataFrame) -> DataFrame:
    """Compute outcome rates and goals per match by league and season, plus an ``all`` rollup."""
    home_goals, away_goals = map(F.col, GOAL_COLUMNS)
    grouped = matches.filter(has_score()).groupingSets(
        [LEAGUE_SEASON_KEY, ["league_id"]], *LEAGUE_SEASON_KEY
    )
    rates = grouped.agg(
        F.count("*").alias("match_count"),
        F.avg((home_goals > away_goals).cast("int")).alias("home_win"),
        F.avg((home_goals == away_goals).cast("int")).alias("draw"),
        F.avg((home_goals < away_goals).cast("int")).alias("away_win"),
        F.avg(home_goals + away_goals).alias("goals_per_match"),
    )
    return rates.fillna("all", ["season"])


def aggregate_points_by_name(
    matches: DataFrame, teams: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``games`` and ``points`` per group and ``name``, across all team IDs with that name."""
    by_team = explode_appearances(matches.filter(has_score())).groupBy(
        *group_cols, "team_api_id"
    )
    team_totals = by_team.agg(
        F.count("*").alias("games"), F.sum(points()).alias("points")
    )
    names = teams.select("team_api_id", F.col("team_long_name").alias("name"))
    by_name = skew_safe_join(team_totals, names, "team_api_id", "inner").groupBy(
        *group_cols, "name"
    )
    return by_name.agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
