"""Validate and deduplicate the match history, and reshape it into per-team appearances."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.dates import parse_instant
from pitchframe.functions.results import points, score
from pitchframe.operators.relational import (
    with_pushdown_barrier,
    skew_safe_join,
    latest_per_key,
)
from pitchframe.workspace import materialize_with_metrics

TEAM_ID_COLUMNS = ["home_team_api_id", "away_team_api_id"]
GOAL_COLUMNS = ["home_team_goal", "away_team_goal"]
# Deduplication key for matches; the most recently loaded row takes precedence.
MATCH_KEY = ["match_date", *TEAM_ID_COLUMNS]
LOAD_ORDER = ["loaded_at", "match_id"]
MATCH_ORDER = ["match_date", "match_id"]


def _with_match_date(history: DataFrame) -> DataFrame:
    return with_pushdown_barrier(history, "match_date", parse_instant("date"))


def _is_valid_match() -> Column:
    home_id, away_id = map(F.col, TEAM_ID_COLUMNS)
    return (
        F.col("match_date").isNotNull()
        & home_id.isNotNull()
        & away_id.isNotNull()
        & (home_id != away_id)
    )


def filter_valid_matches(history: DataFrame) -> DataFrame:
    """Keep rows with a parseable date and two different teams; ``match_date`` replaces ``date``."""
    return _with_match_date(history).filter(_is_valid_match()).drop("date")


def materialize_valid_matches(
    history: DataFrame, *columns: str
) -> tuple[DataFrame, int]:
    """Return the valid matches, materialized for reuse, and the number of invalid rows.

    Scans the history and parses its dates once, keeping only the id, date, teams, goals and the
    given ``columns``.
    """
    projected = _with_match_date(history).select(
        *MATCH_ORDER, *TEAM_ID_COLUMNS, *GOAL_COLUMNS, *columns
    )
    materialized, metrics = materialize_with_metrics(
        projected, unusable=F.count_if(~_is_valid_match())
    )
    return materialized.filter(_is_valid_match()), metrics["unusable"]


def filter_invalid_matches(history: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_matches`, unchanged."""
    return _with_match_date(history).filter(~_is_valid_match()).drop("match_date")


def has_score() -> Column:
    """Check whether both goal counts of a match are non-null."""
    return F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull()


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each match."""
    return latest_per_key(matches, MATCH_KEY, LOAD_ORDER)


def get_season_matches(matches: DataFrame, season: str) -> DataFrame:
    """Return the deduplicated matches of a season.

    A later record may move a match to another season, so rows are pre-filtered by date and only
    filtered by season after deduplication.
    """
    in_season = F.col("season") == season
    first_date = matches.filter(in_season).agg(F.min("match_date")).scalar()
    return deduplicate_matches(
        matches.filter(F.col("match_date") >= first_date)
    ).filter(in_season)


def explode_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into a home and an away row, adding columns from that team's perspective."""

    def select_by_side(home_column: str, away_column: str) -> Column:
        return F.when(F.col("is_home"), F.col(home_column)).otherwise(
            F.col(away_column)
        )

    return matches.withColumn("is_home", F.explode(F.lit([True, False]))).withColumns(
        {
            "team_api_id": select_by_side("home_team_api_id", "away_team_api_id"),
            "opponent_api_id": select_by_side("away_team_api_id", "home_team_api_id"),
            "goals_for": select_by_side("home_team_goal", "away_team_goal"),
            "goals_against": select_by_side("away_team_goal", "home_team_goal"),
        }
    )


def pivot_appearances(
    appearances: DataFrame,
    home_columns: Mapping[str, str],
    away_columns: Mapping[str, str],
    partitioner: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Pivot appearances back to one row per match.

    ``home_columns`` and ``away_columns`` map each output column to its source column on that side.
    ``partitioner`` repartitions by a column, overriding the session's default partitioning.
    """
    is_home = F.col("is_home")
    aggregates = [
        F.max(F.when(is_side, F.col(source))).alias(name)
        for is_side, column_map in ((is_home, home_columns), (~is_home, away_columns))
        for name, source in column_map.items()
    ]
    # A match's two rows come from different tasks, so map-side aggregation would not help.
    partitioned = (
        partitioner(appearances, "match_id")
        if partitioner
        else appearances.repartition("match_id")
    )
    return partitioned.groupBy("match_id").agg(*aggregates)


def form_score() -> Column:
    """Score an appearance as 1, 0.5 or 0. A match with an incomplete score counts as an away win."""
    home_score = score(*GOAL_COLUMNS)
    return F.when(F.col("is_home"), home_score).otherwise(1 - home_score)


def join_home_and_away(
    matches: DataFrame,
    team_lookup: DataFrame,
    home_suffix: str = "_home",
    away_suffix: str = "_away",
) -> DataFrame:
    """Left join a table keyed by ``team_api_id`` for both teams; unmatched ids get nulls."""
    value_columns = [name for name in team_lookup.columns if name != "team_api_id"]
    for join_key, suffix in zip(
        TEAM_ID_COLUMNS, (home_suffix, away_suffix), strict=True
    ):
        side_lookup = team_lookup.select(
            F.col("team_api_id").alias(join_key),
            *(F.col(name).alias(name + suffix) for name in value_columns),
        )
        matches = skew_safe_join(matches, side_lookup, join_key)
    return matches


def with_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_long_name_home`` and ``team_long_name_away``."""
    return join_home_and_away(matches, teams.select("team_api_id", "team_long_name"))


def build_match_log(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per match and team with names, goals, result, form score and points."""
    is_home = F.col("is_home")
    home_name = F.col("team_long_name_home")
    away_name = F.col("team_long_name_away")
    result = (
        F.when(form_score() == 1, "win")
        .when(form_score() == 0, "loss")
        .otherwise("draw")
    )
    return explode_appearances(with_team_names(matches, teams)).select(
        "match_id",
        "is_home",
        "match_date",
        "team_api_id",
        "opponent_api_id",
        F.when(is_home, home_name).otherwise(away_name).alias("team_name"),
        F.when(is_home, away_name).otherwise(home_name).alias("opponent_name"),
        "goals_for",
        "goals_against",
        result.alias("result"),
        form_score().alias("form_score"),
        points().alias("points"),
    )


def filter_matches_by_teams(history: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Keep matches involving any of ``team_ids``, which must be distinct.

    Adds ``chosen_home`` and ``chosen_away`` to flag which side matched.
    """
    flagged = join_home_and_away(
        history, team_ids.select("team_api_id", F.lit(True).alias("chosen"))
    )
    filtered = flagged.filter(F.col("chosen_home") | F.col("chosen_away"))
    return filtered.fillna(False, ["chosen_home", "chosen_away"])


MATCH_VALIDATION_ERRORS = (
    "bad_date",
    "missing_team",
    "same_team",
    "unknown_team",
    "missing_goal",
    "negative_goal",
)


def with_validation_errors(history: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``problems``, an array of validation error codes that is empty for valid rows."""
    home_id, away_id = map(F.col, TEAM_ID_COLUMNS)
    error_conditions = {
        "bad_date": parse_instant("date").isNull(),
        "missing_team": home_id.isNull() | away_id.isNull(),
        "same_team": home_id == away_id,
        "unknown_team": (home_id.isNotNull() & F.col("listed_home").isNull())
        | (away_id.isNotNull() & F.col("listed_away").isNull()),
        "missing_goal": ~has_score(),
        "negative_goal": F.least(*GOAL_COLUMNS) < 0,
    }
    error_codes = [
        F.when(error_conditions[name], name).otherwise("")
        for name in MATCH_VALIDATION_ERRORS
    ]
    errors = F.array_remove(F.array(*error_codes), "")
    flagged = join_home_and_away(
        history, teams.select("team_api_id", F.lit(True).alias("listed"))
    )
    return with_pushdown_barrier(flagged, "problems", errors).select(
        *history.columns, "problems"
    )
