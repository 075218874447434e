"""Tests that streams neither lose nor duplicate rows after out-of-order input or a failed batch."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchframe.plans import streams
from pitchframe.plans.streams import stream_fixture_odds
from pitchframe.sources.tables import read_table
from pitchframe.streaming.inbox import backfill, run_available_now, read_inbox
from pitchframe.streaming.pulls import CurrentStandings, PullHealth
from pitchframe.streaming.results import LiveForm, LiveStandings
from pitchframe.streaming.valuations import CurrentValuations
from tests.support import (
    Interrupted,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    split_out_of_order,
)


def _run_with_injected_failure(job, source_df, inbox_dir, monkeypatch):
    """Stream half the rows, then all of them; fail the second batch before commit and restart."""
    spark = source_df.sparkSession
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise Interrupted

    split_out_of_order(source_df, source_df.columns[0])[0].write.parquet(
        f"{inbox_dir}/first"
    )
    stream = read_inbox(spark, inbox_dir, source_df.schema)
    run_available_now(job.writer(stream))
    source_df.write.parquet(f"{inbox_dir}/second")
    expected_failure = pytest.raises(StreamingQueryException, match="Interrupted")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(job, "process", process_and_fail)
        run_available_now(job.writer(stream))
    run_available_now(job.writer(stream))


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (CurrentStandings, "standings_pulls", "stream_standings_snapshot"),
        (PullHealth, "standings_pulls", "stream_pull_health"),
        (LiveStandings, "match_history", "stream_live_standings"),
        (LiveForm, "match_history", "stream_team_form"),
    ],
)
def test_stream_recovers_from_failed_batch(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, statement
):
    job = kind(spark, str(tmp_path))
    source_df = read_table(spark, awkward_dir, table)
    _run_with_injected_failure(job, source_df, f"{tmp_path}/inbox", monkeypatch)
    assert_matches_sql(job.read(), statement, awkward_dir)


def test_valuation_stream_recovers_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = CurrentValuations(spark, str(tmp_path))
    job.start_from(read_table(spark, awkward_dir, "player_valuations"))
    files = read_table(spark, awkward_dir, "landed_files")
    _run_with_injected_failure(job, files, f"{tmp_path}/inbox", monkeypatch)
    assert_matches_sql(job.read(), "stream_latest_valuations", awkward_dir)
    reasons = spark.read.parquet(f"{tmp_path}/quarantine").select("status").distinct()
    assert collect_sorted_rows(reasons) == [("bad_shape",), ("bad_value",), ("no_key",)]


def test_fixture_odds_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        odds = stream_fixture_odds(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    expected_ids = (
        connect_duckdb(awkward_dir).sql("SELECT fixture_id FROM fixtures").fetchall()
    )
    assert collect_sorted_rows(odds.select("fixture_id")) == collect_sorted_rows(
        expected_ids
    )


def test_all_streams_ingest_new_source_rows_on_rerun(spark, awkward_dir, tmp_path):
    subset_dir = shutil.copytree(awkward_dir, tmp_path / "smaller")
    for name in ("standings_pulls", "fixtures", "landed_files", "match_history"):
        table = pq.read_table(subset_dir / f"{name}.parquet")
        pq.write_table(
            table.take(list(range(0, len(table), 3))), subset_dir / f"{name}.parquet"
        )
    fixture_subset_dir = shutil.copytree(awkward_dir, tmp_path / "fewer_requests")
    shutil.copy(subset_dir / "fixtures.parquet", fixture_subset_dir)

    def check_incremental_load(job_name):
        initial_dir = (
            fixture_subset_dir if job_name == "stream_fixture_odds" else subset_dir
        )
        getattr(streams, job_name)(
            spark, str(initial_dir), f"{tmp_path}/{job_name}", batches=2
        )
        actual = getattr(streams, job_name)(
            spark, awkward_dir, f"{tmp_path}/{job_name}", batches=1
        )
        assert_matches_sql(actual, job_name, awkward_dir)

    with ThreadPoolExecutor(6) as pool:
        assert (
            len(
                [
                    *pool.map(
                        check_incremental_load,
                        (name for name in dir(streams) if "stream_" in name),
                    )
                ]
            )
            == 6
        )


def test_resuming_with_fewer_batches_processes_all_pending_input(
    spark, awkward_dir, tmp_path
):
    def raise_interrupted(_):
        raise Interrupted

    job = PullHealth(spark, str(tmp_path))
    pulls = read_table(spark, awkward_dir, "standings_pulls")
    with pytest.raises(Interrupted):
        backfill(pulls, "pull_id", "pull_id", job.folder, raise_interrupted, batches=3)
    backfill(pulls, "pull_id", "pull_id", job.folder, job.writer, batches=1)
    assert_matches_sql(job.read(), "stream_pull_health", awkward_dir)
