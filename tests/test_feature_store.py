"""Tests that a small load into a large feature store moves little data, even if it affects every team."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pitchframe.incremental import features
from pitchframe.operators.matches import filter_valid_matches
from pitchframe.sources.keyed_table import KeyedTable
from tests.histories import generate_matches
from tests.support import (
    assert_same_rows,
    create_df,
    measured_work,
    settings,
)


def test_catch_up_scans_history_and_index_once(spark, tmp_path):
    store = features.FeatureStore(spark, str(tmp_path))
    num_matches = 20_000
    matches_df = generate_matches(spark, num_matches, teams=100)
    store.apply(matches_df.filter(F.col("match_id") < num_matches - 20))
    with measured_work(spark) as metrics:
        store.catch_up(matches_df)
    assert store.read().count() == num_matches
    # Five rows are read per match: one history row, two index rows, the stored ID and the stored row.
    assert num_matches < metrics["read"] < 5.5 * num_matches


@pytest.mark.parametrize(
    ("window", "means"),
    [(1, [1.0, None, 3.0, 7.0, 5.0]), (2, [1.0, 1.0, 3.0, 5.0, 6.0])],
)
def test_late_load_ignores_duplicate_ids_and_incomplete_rows(
    spark, tmp_path, window, means
):
    def make_home_match(day, away_team_id, goals, loaded_at):
        return (
            day,
            1,
            "2024/2025",
            1,
            f"2024-09-{day:02}",
            1,
            away_team_id,
            goals,
            0,
            loaded_at,
        )

    initial_ts = datetime(2025, 1, 1)
    late_ts = datetime(2025, 3, 1, microsecond=7)
    initial_rows = [
        make_home_match(day, day + 1, goals, initial_ts)
        for day, goals in [(1, 1), (2, None), (3, 3)]
    ]
    initial_rows.append(make_home_match(5, 6, 5, initial_ts))
    ignored_rows = [
        make_home_match(3, 4, 9, late_ts),
        make_home_match(6, None, 1, late_ts),
        make_home_match(7, 2, 1, None),
    ]
    history_df = create_df(
        spark,
        "match_history",
        [*initial_rows, make_home_match(4, 2, 7, late_ts), *ignored_rows],
    )
    store = features.FeatureStore(spark, str(tmp_path), window)
    store.catch_up(
        filter_valid_matches(history_df), [datetime(2024, 1, 1), datetime(2025, 2, 1)]
    )
    actual = store.read().select(
        "match_id", "home_goals_rolling_mean", "head_to_head_wins"
    )
    assert_same_rows(actual, zip(range(1, 6), means, [2, 0, 1, 2, 1]))
    assert store.loaded_through() == late_ts


def test_catch_up_looks_up_existing_ids_once_for_all_loads(spark, tmp_path):
    store = features.FeatureStore(spark, str(tmp_path))
    matches_df = generate_matches(spark, 30, teams=6)
    store.apply(matches_df.filter(F.col("match_id") < 10))
    with patch.object(
        KeyedTable, "unseen", autospec=True, side_effect=KeyedTable.unseen
    ) as mock_unseen:
        store.catch_up(matches_df, [datetime(1970, 1, 3)])
    assert store.read().count() == 30
    assert mock_unseen.call_count == 1


def test_deduplication_across_loads_keeps_first_result(spark, tmp_path):
    def make_home_match(day, goals, load_month):
        loaded_at = datetime(2025, load_month, 1)
        return (day, 1, "2024/2025", 1, f"2024-09-{day:02}", 1, 2, goals, 0, loaded_at)

    rows = [
        make_home_match(1, 1, 1),
        make_home_match(2, 3, 2),
        make_home_match(2, 9, 3),
        make_home_match(3, None, 3),
        make_home_match(3, 9, 4),
    ]
    store = features.FeatureStore(spark, str(tmp_path))
    cutoffs = [datetime(2025, month, 15) for month in (1, 2, 2, 3)]
    store.catch_up(
        filter_valid_matches(create_df(spark, "match_history", rows)), cutoffs
    )
    actual = store.read().select("match_id", "home_goals_rolling_mean")
    assert_same_rows(actual, [(1, 1.0), (2, 2.0), (3, 2.0)])
    assert store.loaded_through() == datetime(2025, 3, 1)
