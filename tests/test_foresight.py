"""Tests for data leakage: pre-match outputs must not depend on scores from kick-off onwards."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitchframe.functions.dates import timestamp_literal
from pitchframe.operators.odds import backtest_odds, get_odds_columns
from pitchframe.plans.inputs import read_matches
from pitchframe.sources.tables import read_table
from tests.support import collect_sorted_rows

KICK_OFF = datetime(2024, 8, 10)


def _compute_odds(matches, _):
    return backtest_odds(matches).select("match_date", "match_id", *get_odds_columns())


@pytest.mark.parametrize("known_before", [_compute_odds])
def test_score_changes_affect_only_later_matches(spark, awkward_dir, known_before):
    matches_df = read_matches(spark, awkward_dir)
    attributes_df = read_table(spark, awkward_dir, "team_attributes")
    extra_goals = F.when(
        F.col("match_date") >= timestamp_literal(KICK_OFF), 9
    ).otherwise(0)
    modified_df = matches_df.withColumn(
        "away_team_goal", F.col("away_team_goal") + extra_goals
    )
    before, after = (
        set(collect_sorted_rows(known_before(df, attributes_df)))
        for df in (matches_df, modified_df)
    )
    assert before != after and all(row[0] > KICK_OFF for row in before ^ after)
