"""Tests for backtesting odds from a given start date."""

from datetime import datetime

from pyspark.sql import functions as F

from pitchframe.functions.dates import timestamp_literal
from pitchframe.operators.odds import backtest_odds
from tests.histories import generate_matches
from tests.support import measured_work, collect_sorted_rows


def test_matches_before_start_date_count_as_history_but_are_not_joined(spark):
    matches = generate_matches(spark, 3000, teams=30)
    since = datetime(1970, 10, 1)
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(backtest_odds(matches, since=since))
    assert actual == collect_sorted_rows(
        backtest_odds(matches).filter(F.col("match_date") >= timestamp_literal(since))
    )
    assert actual and metrics["shuffled"] < 3 * 3000
