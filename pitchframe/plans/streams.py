"""Backfills for the streaming jobs.

Each backfill replays a stored table through its stream by writing it to ``inbox`` in ``batches``
batches, restarting from the checkpoint between them, and returns the stream's output table.
Reruns against the same folder process only the rows added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans.inputs import read_odds_lookups
from pitchframe.sources.tables import read_table
from pitchframe.streaming.base import TableStream
from pitchframe.streaming.inbox import backfill
from pitchframe.streaming.odds import OddsScoringStream
from pitchframe.streaming.pulls import CurrentStandings, PullHealth
from pitchframe.streaming.results import LiveForm, LiveStandings
from pitchframe.streaming.valuations import CurrentValuations
from pitchframe.workspace import resolve_output_dir

BATCHES = 3
# Maps each table to its (key column, arrival order column).
_KEY_AND_ARRIVAL_COLUMNS = {
    "standings_pulls": ("pull_id", "pull_id"),
    "match_history": ("match_id", "loaded_at"),
    "fixtures": ("fixture_id", "requested_at"),
    "landed_files": ("file_id", "landed_at"),
}


def _run_backfill(
    job: TableStream | OddsScoringStream,
    spark: SparkSession,
    data_dir: str,
    table: str,
    batches: int,
) -> DataFrame:
    source_df = read_table(spark, data_dir, table)
    backfill(
        source_df, *_KEY_AND_ARRIVAL_COLUMNS[table], job.folder, job.writer, batches
    )
    return job.read()


def stream_standings_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each league's current standings from a stream of provider responses."""
    job = CurrentStandings(spark, resolve_output_dir(spark, output_dir))
    return _run_backfill(job, spark, data_dir, "standings_pulls", batches)


def stream_pull_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the provider's feed with daily counts of successful, rejected and invalid responses."""
    job = PullHealth(spark, resolve_output_dir(spark, output_dir))
    return _run_backfill(job, spark, data_dir, "standings_pulls", batches)


def stream_live_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain league tables from streaming results, retracting a score when it is corrected."""
    job = LiveStandings(spark, resolve_output_dir(spark, output_dir))
    return _run_backfill(job, spark, data_dir, "match_history", batches)


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each team's five-match form from streaming results, including late arrivals."""
    job = LiveForm(spark, resolve_output_dir(spark, output_dir))
    return _run_backfill(job, spark, data_dir, "match_history", batches)


def stream_fixture_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score a stream of odds requests against the stored match history."""
    job = OddsScoringStream(
        spark, resolve_output_dir(spark, output_dir), read_odds_lookups(spark, data_dir)
    )
    return _run_backfill(job, spark, data_dir, "fixtures", batches)


def stream_latest_valuations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Keep each player's current market value up to date as valuation files land."""
    job = CurrentValuations(spark, resolve_output_dir(spark, output_dir))
    job.start_from(read_table(spark, data_dir, "player_valuations"))
    return _run_backfill(job, spark, data_dir, "landed_files", batches)
