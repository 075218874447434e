"""Head-to-head records between teams. A team name covers all ids with that name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.probabilities import Odds, default_odds
from pitchframe.operators.matches import (
    GOAL_COLUMNS,
    MATCH_ORDER,
    TEAM_ID_COLUMNS,
    with_team_names,
)
from pitchframe.operators.relational import skew_safe_join
from pitchframe.operators.timeline import Timeline
from pitchframe.settings import DEFAULT_FORMULA, OddsFormula

# Maps a fixture's input name columns to the corresponding historical name columns.
HISTORICAL_NAMES = {"home_team": "home_name", "away_team": "away_name"}
SIDE_NAMES = list(HISTORICAL_NAMES.values())
PAIR_NAMES = ["name_a", "name_b"]
_COUNTS = ["match_count", "home_wins", "draws", "away_wins"]
_NEUTRAL_RATE = 0.5


def records_by_team(matches: DataFrame) -> DataFrame:
    """Count outcomes per home and away id. Matches without a score add to ``match_count`` only."""
    home_goals, away_goals = map(F.col, GOAL_COLUMNS)
    return matches.groupBy(*TEAM_ID_COLUMNS).agg(
        F.count("*").alias("match_count"),
        F.count_if(home_goals > away_goals).alias("home_wins"),
        F.count_if(home_goals == away_goals).alias("draws"),
        F.count_if(home_goals < away_goals).alias("away_wins"),
    )


def _with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_name`` and ``away_name``, dropping rows where either is null."""
    with_names = with_team_names(df, teams).withColumnsRenamed(
        {"team_long_name_home": "home_name", "team_long_name_away": "away_name"}
    )
    return with_names.filter(
        F.col("home_name").isNotNull() & F.col("away_name").isNotNull()
    )


def records_by_name(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Sum the counts from :func:`records_by_team` per ``home_name`` and ``away_name``."""
    by_names = _with_team_names(records_by_team(matches), teams).groupBy(*SIDE_NAMES)
    return by_names.agg(*(F.sum(name).alias(name) for name in _COUNTS))


def outcome_shares() -> Odds:
    """Return the shares of home wins, draws and away wins, or nulls if there is no record."""
    return Odds(*(F.col(name) / F.col("match_count") for name in _COUNTS[1:]))


def _sorted_name_pair(first_column: str, second_column: str) -> list[Column]:
    return [
        F.least(first_column, second_column).alias("name_a"),
        F.greatest(first_column, second_column).alias("name_b"),
    ]


def unordered_pairs(df: DataFrame, first_column: str, second_column: str) -> DataFrame:
    """Return distinct pairs of non-null names, with the name that sorts first as ``name_a``."""
    non_null = df.filter(
        F.col(first_column).isNotNull() & F.col(second_column).isNotNull()
    )
    return non_null.select(*_sorted_name_pair(first_column, second_column)).distinct()


def with_outcome_shares(
    pairings: DataFrame, records: DataFrame, formula: OddsFormula = DEFAULT_FORMULA
) -> DataFrame:
    """Join ``match_count`` and outcome shares on team names; use default odds if there is no history."""
    shares = Odds(*map(F.coalesce, outcome_shares(), default_odds(formula)))
    return skew_safe_join(pairings, records, SIDE_NAMES).select(
        *pairings.columns,
        F.zeroifnull("match_count").alias("match_count"),
        *shares.columns(),
    )


def host_score_rates(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the match count and mean home result score per unordered pair, across both venues."""
    totals = records.groupBy(*_sorted_name_pair(*SIDE_NAMES)).agg(
        F.sum("match_count").alias("match_count"),
        ((F.sum("home_wins") + F.sum("draws") / 2) / F.sum("match_count")).alias(
            "win_rate"
        ),
    )
    return pairs.join(totals, PAIR_NAMES, "left").fillna(
        {"match_count": 0, "win_rate": _NEUTRAL_RATE}
    )


def find_meetings(pairs: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return all matches for each unordered pair of different names, numbered chronologically."""
    a_is_home = F.col("home_name") < F.col("away_name")
    home_goals, away_goals = map(F.col, GOAL_COLUMNS)
    meetings = _with_team_names(matches, teams).select(
        "match_id",
        *_sorted_name_pair(*SIDE_NAMES),
        "match_date",
        a_is_home.alias("a_is_home"),
        F.when(a_is_home, home_goals).otherwise(away_goals).alias("goals_a"),
        F.when(a_is_home, away_goals).otherwise(home_goals).alias("goals_b"),
    )
    valid_pairs = pairs.filter(F.col("name_a") != F.col("name_b"))
    requested_meetings = skew_safe_join(meetings, valid_pairs, PAIR_NAMES, "left_semi")
    numbered = Timeline.materialized(
        requested_meetings, PAIR_NAMES, MATCH_ORDER
    ).numbered("meeting_no")
    return numbered.select(
        "match_id",
        *PAIR_NAMES,
        F.col("meeting_no").cast("int"),
        "match_date",
        "a_is_home",
        "goals_a",
        "goals_b",
    )
