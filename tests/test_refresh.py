"""Tests for the CLI and for resuming a full refresh."""

import pytest

from pitchframe import cli
from pitchframe.plans.catalogue import discover_jobs
from pitchframe.plans.players import RAW_FOLDERS, land_raw_tables
from pitchframe.plans.refresh import run_stages
from tests.support import assert_matches_sql, write_dataset


def _list_part_files(directory):
    return set(directory.rglob("part-*"))


def test_rerun_skips_completed_outputs_and_rebuilds_partial_outputs(
    spark, sample_dir, tmp_path, reported
):
    def run_refresh(*stages):
        cli.main(
            [
                "refresh",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
                "--stages",
                *stages,
            ]
        )

    run_refresh("cleaning", "ingestion")
    assert "no ingestion log yet" in reported.messages[0]
    raw_files, player_files, league_files = (
        _list_part_files(tmp_path / name) for name in ("raw", "players", "leagues")
    )

    reported.clear()
    run_refresh("ingestion", "cleaning")
    assert reported.messages[0].startswith("last update 2025-03-")
    assert (
        _list_part_files(tmp_path / "raw"),
        _list_part_files(tmp_path / "players"),
    ) == (raw_files, player_files)
    assert _list_part_files(tmp_path / "leagues") != league_files

    (tmp_path / "players" / "_SUCCESS").unlink()
    run_refresh("cleaning")
    assert not _list_part_files(tmp_path / "players") & player_files

    player_files = _list_part_files(tmp_path / "players")
    (tmp_path / "raw" / "market" / "players" / "_temporary").mkdir()
    run_refresh("ingestion", "cleaning")
    assert {
        file.parent.name for file in _list_part_files(tmp_path / "raw") - raw_files
    } == {"players"}
    assert not _list_part_files(tmp_path / "players") & player_files
    output_df = spark.read.parquet(f"{tmp_path}/players")
    assert_matches_sql(output_df, "consolidate_players", sample_dir)


def test_cleaning_stage_alone_completes_partial_ingestion(spark, sample_dir, tmp_path):
    land_raw_tables(spark, sample_dir, f"{tmp_path}/raw", ["players"])
    (tmp_path / "raw" / RAW_FOLDERS["transfers"] / "_temporary").mkdir(parents=True)
    run_stages(spark, sample_dir, str(tmp_path), ["cleaning"])
    output_df = spark.read.parquet(f"{tmp_path}/players")
    assert_matches_sql(output_df, "consolidate_players", sample_dir)


def test_unknown_stages_are_rejected(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="choose stages"):
        run_stages(spark, sample_dir, str(tmp_path), ["polishing"])


def test_run_command_passes_options_to_job_and_writes_result(
    spark, sample_dir, tmp_path
):
    options = ["--input", sample_dir, "--output", str(tmp_path), "--count", "3"]
    cli.main(["run", "top_nationalities", *options])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_odds_command_flags_unknown_teams_and_still_prints_odds(
    spark, tmp_path, capsys, reported
):
    data_dir = write_dataset(tmp_path, teams=[(1, "Nowhere Town"), (2, "Ash")])
    cli.main(["odds", "--input", data_dir, "Nowhere", "Elsewhere"])
    assert "0.24525" in capsys.readouterr().out
    assert (
        "['Elsewhere', 'Nowhere']; names that start alike: Nowhere Town"
        in reported.text
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
