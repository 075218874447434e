"""Jobs that transform the match history and build features from it."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.incremental.features import FeatureStore
from pitchframe.operators import head_to_head, tactics
from pitchframe.operators.features import build_match_features
from pitchframe.operators.matches import (
    build_match_log,
    filter_matches_by_teams,
    materialize_valid_matches,
)
from pitchframe.operators.names import (
    apply_aliases,
    get_distinct_names,
    resolve_team_ids,
)
from pitchframe.operators.prematch import build_prematch_features
from pitchframe.operators.strength import compute_strength_ratings
from pitchframe.plans.inputs import read_matches, read_results
from pitchframe.settings import FORM_WINDOW
from pitchframe.sources.csv_tables import write_csv
from pitchframe.sources.tables import read_table, read_tables
from pitchframe.workspace import narrow_rows, resolve_output_dir

log = logging.getLogger(__name__)


def match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = FORM_WINDOW,
) -> DataFrame:
    """Build the outcome and the 19 form, goal, tactics and head-to-head features for each match.

    The features use post-match data, including the match's own score. The table is written as CSV
    to ``match_features``.
    """
    history, attributes, teams = read_tables(
        spark, data_dir, "match_history", "team_attributes", "teams"
    )
    matches, invalid_count = materialize_valid_matches(history)
    log.info("%d matches are unusable and have no features", invalid_count)
    features = build_match_features(matches, attributes, teams, window)
    with narrow_rows(spark):
        return write_csv(
            features, f"{resolve_output_dir(spark, output_dir)}/match_features"
        )


def incremental_match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2025, 3, 1), datetime(2025, 3, 16)),
) -> DataFrame:
    """Incrementally update the stored match features, rewriting only changed rows.

    Each ``loaded_at`` cutoff ends one batch. A later run resumes after the last completed batch.
    """
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    store.catch_up(read_matches(spark, data_dir), cutoffs)
    return store.read()


def prematch_features(
    spark: SparkSession, data_dir: str, window: int = FORM_WINDOW
) -> DataFrame:
    """Build the 19 features from each team's perspective, using only data known before kick-off."""
    attributes = read_table(spark, data_dir, "team_attributes")
    features = build_prematch_features(
        read_results(spark, data_dir), attributes, window
    )
    return features.drop("match_date")


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with names, result, form score and points."""
    return build_match_log(
        read_matches(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def matches_of_current_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches of teams in the current league tables, without validating dates or goals."""
    league_tables, aliases, teams, history = read_tables(
        spark, data_dir, "league_tables", "team_aliases", "teams", "match_history"
    )
    current_teams = resolve_team_ids(
        get_distinct_names(league_tables, "team_name"), aliases, teams
    )
    return filter_matches_by_teams(history, current_teams).select(
        "match_id",
        F.col("chosen_home").alias("home_is_current"),
        F.col("chosen_away").alias("away_is_current"),
    )


def pair_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all head-to-head matches, home or away, for each team pair requested by users."""
    fixtures, aliases, teams = read_tables(
        spark, data_dir, "fixtures", "team_aliases", "teams"
    )
    resolved_fixtures = apply_aliases(fixtures, aliases, head_to_head.HISTORICAL_NAMES)
    pairs = head_to_head.unordered_pairs(resolved_fixtures, *head_to_head.SIDE_NAMES)
    return head_to_head.find_meetings(pairs, read_matches(spark, data_dir), teams)


def latest_team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each tactical rating per team."""
    return tactics.latest_ratings(read_table(spark, data_dir, "team_attributes"))


def attributes_as_of_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' tactical ratings as known before each match."""
    attributes = read_table(spark, data_dir, "team_attributes")
    return tactics.ratings_before_match(read_matches(spark, data_dir), attributes)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team by its results and by the strength of its opponents, across leagues."""
    return compute_strength_ratings(read_matches(spark, data_dir))
