"""Tests for the outputs and log messages of the player jobs."""

import csv
import gzip
import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pitchframe.operators import cleaning
from pitchframe.operators.combinations import all_combinations
from pitchframe.plans import market, players
from tests.support import create_df, collect_sorted_rows, write_dataset


def _records(directory):
    """Return one list of parsed records for each CSV file in the directory."""
    contents = (file.read_bytes().decode() for file in sorted(directory.glob("*.csv")))
    return [list(csv.reader(content.splitlines(keepends=True))) for content in contents]


def test_colliding_columns_are_prefixed_until_unique(spark):
    schemas = {
        "a": "id int, x int",
        "b": "id int, X int, b_x int",
        "c": "id int, x int, y int",
    }
    tables = {name: create_df(spark, schema, []) for name, schema in schemas.items()}
    renames = cleaning.collision_renames(tables, "id", {"c": "third_"})
    assert renames == {"a": {}, "b": {"X": "b_b_X"}, "c": {"x": "third_x"}}


def test_block_join_on_skewed_keys_preserves_duplicates(spark):
    row_counts = {"a": [9, 1, 5, 2], "b": [4, 1, 0, 1], "c": [3, 2, 5, 7]}
    tables = [
        create_df(
            spark,
            f"id int, {name} int",
            [
                (key, n // 3)
                for key, count in zip([1, 2, 3, None], counts)
                for n in range(count)
            ],
        )
        for name, counts in row_counts.items()
    ]
    expected = tables[0].join(tables[1], "id").join(tables[2], "id")
    actual = all_combinations(tables, "id", large_key_rows=10, block_rows=2)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_combined_export_is_compressed_csv_with_headers(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "in",
        players=[{"player_id": 1, "name": "Ash, the Elder " * 20}],
        player_valuations=[
            {"player_id": 1, "market_value_in_eur": n} for n in range(30)
        ],
        transfers=[{"player_id": 1, "to_club_id": n} for n in range(4)],
    )
    assert players.combine_player_tables(spark, data_dir, str(tmp_path)).count() == 120
    compressed = [file.read_bytes() for file in tmp_path.glob("combined/*.csv.gz")]
    texts = [gzip.decompress(content).decode() for content in compressed]
    assert all(text.startswith("player_id,date,") for text in texts)
    assert sum(text.count("\n") - 1 for text in texts) == 120
    assert 10 * sum(map(len, compressed)) < sum(map(len, texts))


def test_format_missing_values_fills_placeholder_and_ignores_unknown_columns(spark):
    df = create_df(
        spark, "a string, b double, c int", [("", float("nan"), None), (" ", 1.5, 2)]
    )
    formatted_df = cleaning.format_missing_values(df, ["a", "b", "absent"])
    assert collect_sorted_rows(formatted_df) == [(" ", "1.5", 2), ("N/A", "N/A", None)]


def test_consolidation_logs_used_and_skipped_tables(spark, tmp_path, reported):
    data_dir = write_dataset(
        tmp_path / "in",
        players=[{"player_id": 1}] * 2,
        player_valuations=[{"player_id": 1}, {"player_id": 2}, {"player_id": None}],
    )
    players.consolidate_players(spark, data_dir, f"{tmp_path}/out")
    assert "skipping competitions" in reported.text
    assert "{'player_valuations': 2, 'players': 1, 'transfers': 0}" in reported.text
    assert "2 final rows, 36 final columns" in reported.text


def test_consolidation_writes_nothing_if_no_table_has_join_key(spark, tmp_path):
    (tmp_path / "clubs.csv").write_text("club_id\n1\n")
    with pytest.raises(ValueError, match="player_id"):
        players.consolidate_csv_tree(spark, str(tmp_path), f"{tmp_path}/players")
    assert not (tmp_path / "players").exists()


def _run_consolidation(spark, root_dir, **files):
    for subdir, content in files.items():
        (root_dir / subdir).mkdir()
        (root_dir / subdir / "players.csv").write_text(content)
    return players.consolidate_csv_tree(spark, str(root_dir), f"{root_dir}/out")


def test_external_files_are_parsed_using_their_own_headers(spark, tmp_path):
    files = {
        "a b": "player_id,market_value_in_eur\n1,1500000.0\n2.0,N/A\n",
        "c%20": "\nname,market_value_in_eur,player_id\nIda,7,3\n",
    }
    df = _run_consolidation(spark, tmp_path, **files)
    df = df.select("player_id", "market_value_in_eur", "name")
    assert collect_sorted_rows(df) == [
        (1, 1500000, None),
        (2, None, None),
        (3, 7, "Ida"),
    ]


# Synthetic malformed records.
@pytest.mark.parametrize(
    ("record", "complaint"), [("2.5,x", "must be bigint"), ("1,x,y", "1,x,y")]
)
def test_consolidation_fails_on_malformed_record(spark, tmp_path, record, complaint):
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        _run_consolidation(spark, tmp_path, raw=f"player_id,name\n{record}\n")


def test_landed_files_merge_into_wide_table_and_record_counts_reconcile(
    spark, tmp_path, reported
):
    # Includes synthetic malformed records.
    contents = {
        "a/players.csv": "player_id,Name\n1,old\n2.0,bad\n3\n",
        "b/players.csv": "a.b,player_id\nnew,1\n",
        "transfers.csv": "player_id,name\n1,N/A\n4,\n",
        "clubs.csv": "club_id\n1\n",
        "empty.csv": "",
    }
    files = [
        (n, path, datetime(2025, 2, 1), contents[path])
        for n, path in enumerate(contents)
    ]
    data_dir = write_dataset(tmp_path / "in", landed_files=files)
    players.consolidate_landed_files(spark, data_dir, str(tmp_path))
    wide_df, counts_df, quarantine_df, skipped_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("players", "record_counts", "quarantine", "skipped_files")
    )
    assert wide_df.columns == ["player_id", "Name", "a.b", "transfers_name"]
    assert sorted(wide_df.collect()) == [(1, None, "new", "N/A"), (4, None, None, None)]
    assert collect_sorted_rows(counts_df.filter("read > 0")) == [
        ("players", 4, 1, 1, 2),
        ("transfers", 2, 2, 0, 0),
    ]
    malformed_rows = [(2, "bad_key", ["2.0", "bad"]), (3, "bad_shape", ["3"])]
    assert collect_sorted_rows(quarantine_df.drop("path")) == malformed_rows
    assert collect_sorted_rows(skipped_df) == [(3, "clubs.csv"), (4, "empty.csv")]
    assert "5 files seen, 3 files used, 2 final rows, 4 final columns" in reported.text

    missing_key_dir = write_dataset(tmp_path / "keyless", landed_files=files[3:])
    assert (
        players.consolidate_landed_files(
            spark, missing_key_dir, f"{tmp_path}/none"
        ).count()
        == 0
    )
    assert not (tmp_path / "none").exists()


def test_combine_player_tables_logs_renamed_columns_and_row_counts(
    spark, tmp_path, reported
):
    single_row = [{"player_id": 1}]
    tables = {
        "player_valuations": single_row * 3,
        "players": single_row * 2,
        "transfers": single_row * 4,
    }
    data_dir = write_dataset(tmp_path, **tables)
    players.combine_player_tables(spark, data_dir)
    assert "'current_club_id': 'stats_current_club_id'" in reported.text
    assert (
        "transfers: 4 rows" in reported.text
        and "combined: 24 rows, 36 columns" in reported.text
    )


def test_missing_value_placeholder_is_applied_only_on_export(
    spark, sample_dir, tmp_path
):
    compressed_df = players.compress_players(spark, sample_dir, str(tmp_path))
    shards = _records(tmp_path / "compressed")
    assert len(shards) == 10 and all(
        shard[0] == compressed_df.columns for shard in shards
    )
    exported = [record for shard in shards for record in shard[1:]]
    assert len(exported) == compressed_df.count() and all(map(all, exported))
    (report,) = _records(tmp_path / "missing_values")
    null_agent_count = compressed_df.filter("agent_name IS NULL").count()
    assert ["agent_name", str(null_agent_count)] in [record[:2] for record in report]


def test_market_report_overwrites_tables_and_appends_to_run_log(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        market.player_market_report(spark, sample_dir, str(tmp_path))
    table_dirs = [
        tmp_path / "profile",
        *tmp_path.glob("reports/*"),
        *tmp_path.glob("charts/*"),
    ]
    assert len(table_dirs) == 13
    for table_dir in table_dirs:
        (records,) = _records(table_dir)
        assert len(records) > 1
    (profile,) = _records(tmp_path / "profile")
    compressed_df = players.compress_players(spark, sample_dir)
    missing_count = compressed_df.filter(
        "agent_name IS NULL OR agent_name = 'N/A'"
    ).count()
    (agent_profile,) = (record[2:] for record in profile if record[0] == "agent_name")
    assert agent_profile == [
        "string",
        str(compressed_df.count()),
        "38",
        str(missing_count),
    ]
    runs = [json.loads(file.read_text()) for file in tmp_path.glob("run_log/*.json")]
    assert [len(run["tables"]) for run in runs] == [13, 13]
