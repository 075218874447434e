"""Tests that incremental loads produce the same tables regardless of batching, order or replays."""

from datetime import datetime

import pytest

from pitchframe.incremental.features import FeatureStore
from pitchframe.incremental.ingestion_log import IngestionLog
from pitchframe.operators.matches import filter_valid_matches
from pitchframe.plans.inputs import read_matches
from pitchframe.sources.standings_feed import parse_responses
from pitchframe.sources.tables import read_table
from tests.awkward import build_response_body
from tests.support import (
    Interrupted,
    assert_matches_sql,
    create_df,
    interrupted_before_upsert,
    collect_sorted_rows,
)


@pytest.mark.parametrize("upsert", [4, 5], ids=["between loads", "within a load"])
def test_interrupted_feature_loads_resume_with_different_cutoffs(
    spark, awkward_dir, tmp_path, upsert
):
    store = FeatureStore(spark, str(tmp_path))
    matches_df = read_matches(spark, awkward_dir)
    with interrupted_before_upsert(upsert), pytest.raises(Interrupted):
        store.catch_up(matches_df, [datetime(2025, 1, 1)])
    assert datetime(2024, 12, 20) < store.loaded_through() < datetime(2025, 1, 1)
    store.catch_up(matches_df, [datetime(2025, 2, 8)])
    assert store.apply(matches_df) is None
    assert_matches_sql(store.read(), "incremental_match_features", awkward_dir)


def test_late_arriving_match_rewrites_only_affected_rows(spark, tmp_path):
    def make_home_match(day, goals):
        return (
            day,
            1,
            "2024/2025",
            1,
            f"2024-09-{day:02}",
            1,
            100 + day,
            goals,
            0,
            datetime.min,
        )

    store = FeatureStore(spark, str(tmp_path))
    for batch in (
        [make_home_match(day, 1) for day in range(1, 30, 2)],
        [make_home_match(10, 7)],
    ):
        store.apply(filter_valid_matches(create_df(spark, "match_history", batch)))
    rewritten_df = spark.read.parquet(f"{tmp_path}/features/*1-changes").select(
        "match_id"
    )
    assert collect_sorted_rows(rewritten_df) == [(10,), (11,), (13,), (15,), (17,)]


def _make_pull_row(pull_id, league, status, *teams):
    body = build_response_body(*({"team": {"name": name}} for name in teams))
    fetched_at = datetime(2025, 3, pull_id, 6)
    return (pull_id, pull_id, fetched_at, 0, league.lower(), league, status, body)


def test_describe_reports_last_update_or_missing_or_corrupt_log(
    spark, tmp_path, reported
):
    log = IngestionLog(spark, f"{tmp_path}/log")
    now = datetime(2025, 3, 3, 11, 30)
    assert log.describe(now) == "there is no ingestion log yet"
    responses = parse_responses(
        create_df(spark, "standings_pulls", [_make_pull_row(1, "A", 200, "x")])
    )
    log.record(responses)
    assert (
        log.describe(now) == "last update 2025-03-01 06:00:00, 2 days and 5 hours ago"
    )
    # Simulate a corrupt log entry.
    next(tmp_path.glob("log/*/*.json")).write_text('{"run_id": ')
    assert log.describe(now) == "the ingestion log is corrupt"
    log.record(responses)
    assert collect_sorted_rows(log.read().select("run_id", "status")) == [
        (1, "success")
    ]
    assert "1 damaged entries or files" in reported.text


def test_log_quarantines_corrupt_entries_and_keeps_valid_entries(
    spark, tmp_path, reported
):
    log = IngestionLog(spark, str(tmp_path))
    log.record(
        parse_responses(
            create_df(spark, "standings_pulls", [_make_pull_row(1, "A", 200, "x")])
        )
    )
    # Simulate corrupt log entries.
    corrupt_lines = ['{"run_id": 5, "last_update": "soon"}', "not JSON"]
    (next(tmp_path.glob("*-changes")) / "edited.json").write_text(
        "\n".join(corrupt_lines)
    )
    log.record(
        parse_responses(
            create_df(spark, "standings_pulls", [_make_pull_row(2, "A", 200, "x")])
        )
    )
    assert collect_sorted_rows(log.read().select("run_id", "status")) == [
        (1, "success"),
        (2, "success"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/_quarantine/1")
    assert collect_sorted_rows(quarantined_df.select("line")) == collect_sorted_rows(
        zip(corrupt_lines)
    )
    assert "2 damaged entries or files" in reported.text
