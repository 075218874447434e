"""Tests for readers and writers."""

from itertools import product

import pytest

from pitchframe.plans import quality
from pitchframe.sources.csv_tables import (
    find_csv_tables,
    read_csv,
    read_csv_tables,
    write_csv,
)
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import INT, SCHEMAS, STRING, build_schema
from pitchframe.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ' ,"\\\r\n#\x00\ufeff🦊'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [(text, number, text) for number, text in enumerate([*texts, "N/A", None])]
    df = create_df(spark, "first string, number int, last string", rows)
    assert_same_rows(write_csv(df, str(tmp_path)), rows)


def test_csv_tables_are_discovered_recursively_and_typed_by_header(spark, tmp_path):
    files = {
        "a [1]/deep er/transfers.csv": "transfer_fee,player_id,note\r\n1.5,7,x\r\n",
        "scouting/part-0.csv": "player_id,grade\n7,1.5\n",
        "scouting/part-1.csv": "player_id,grade\n8,2\n",
        "notes.txt": "not a table",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    tables = read_csv_tables(spark, find_csv_tables(spark, str(tmp_path)), SCHEMAS)
    actual = {name: collect_sorted_rows(df) for name, df in tables.items()}
    assert actual == {"transfers": [(1.5, 7, "x")], "scouting": [(7, 1.5), (8, 2.0)]}


def test_missing_value_placeholder_is_read_as_null(spark, tmp_path):
    (tmp_path / "table.csv").write_text("number,word\nN/A,N/A\n1,\n")
    df = read_csv(
        spark, str(tmp_path), build_schema(number=INT, word=STRING), missing="N/A"
    )
    assert collect_sorted_rows(df) == [(1, None), (None, None)]


def test_every_match_is_written_to_either_clean_or_quarantine_table(
    spark, awkward_dir, tmp_path, reported
):
    problems_df = quality.validate_matches(spark, awkward_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    history_df = read_table(spark, awkward_dir, "match_history")
    assert_same_rows(clean_df.unionByName(quarantine_df.drop("problems")), history_df)
    for problem, count in problems_df.groupBy("problem").count().collect():
        assert f"'{problem}': {count}" in reported.text


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = build_schema(key=INT, value=INT)
        return KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_df(spark, "key int, value int", pairs)

    def test_upsert_replaces_entire_rows_across_compaction(self, table, rows, tmp_path):
        assert (table.next_batch(), collect_sorted_rows(table.read())) == (0, [])
        for batch_id in range(5):
            table.upsert(
                rows((batch_id, batch_id), (9, None if batch_id == 4 else batch_id)),
                batch_id,
            )
        assert list(tmp_path.glob("*-snapshot")) and table.next_batch() == 5
        assert collect_sorted_rows(table.read()) == [
            *((key, key) for key in range(5)),
            (9, None),
        ]
        assert collect_sorted_rows(table.read(before=2)) == [(0, 0), (1, 1), (9, 1)]

    def test_add_is_idempotent_per_batch(self, table, rows):
        for batch_id in (0, 1, 1):
            table.add(rows((1, 10)), batch_id)
        assert collect_sorted_rows(table.read()) == [(1, 20)]

    def test_uncommitted_batch_is_ignored(self, table, rows, tmp_path):
        table.upsert(rows((1, 1)), 0)
        table.upsert(rows((1, 2)), 1)
        next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
        assert (table.next_batch(), collect_sorted_rows(table.read())) == (1, [(1, 1)])

    def test_newer_rows_excludes_stale_and_unchanged_rows(self, table, rows):
        table.upsert(rows((1, 5), (2, 5), (3, None)), 0)
        incoming_df = rows((1, 4), (1, 5), (2, 6), (2, 7), (3, 0), (4, None))
        newer_df = table.newer_rows(incoming_df, ["value"], before=1)
        actual = collect_sorted_rows(
            newer_df.select("key", "value", "previous.value").toDF("key", "new", "old")
        )
        assert actual == [(2, 7, 5), (3, 0, None), (4, None, None)]

    def test_small_batch_avoids_full_table_scan_and_rewrite(
        self, spark, rows, tmp_path
    ):
        schema = build_schema(key=INT, value=INT)
        options = {"compact_after": 2, "bucket_bytes": 10_000}
        table = KeyedTable(spark, str(tmp_path), schema, ["key"], **options)
        table.upsert(rows(*((key, -key) for key in range(20_000))), 0)
        for batch_id in range(1, 6):
            table.upsert(rows((19_000 + batch_id, batch_id)), batch_id)
        (snapshot,) = tmp_path.glob("*-0-*-snapshot")
        actual = table.rows_for(rows((7, None), (19_003, None)), before=6)
        assert collect_sorted_rows(actual) == [(19_003, 3), (7, -7)]
        scanned_buckets = {
            file.rpartition("/")[0]
            for file in actual.inputFiles()
            if "0000000000-" in file
        }
        assert len(scanned_buckets) <= 2 < 16 <= len(list(snapshot.glob("bucket=*")))
        assert table.read().count() == 20_000
