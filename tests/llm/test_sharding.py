"""Tests for stratified sharding."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pitchframe.llm import jobs
from pitchframe.llm.sharding import assign_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_edge_case_rows, read_rows
from tests.support import assert_same_rows

SOURCE_COUNTS = {"hot": 1500, "middle": 333, None: 100, "small": 16} | {
    f"one{n}": 1 for n in range(3)
}


@pytest.fixture(scope="module")
def mixed(spark):
    sources = [source for source, size in SOURCE_COUNTS.items() for _ in range(size)]
    return create_documents_df(
        spark, [(n, f"text {n % 7}", "en", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_are_stratified_by_source_and_shuffled(mixed):
    rows = assign_shards(mixed, 16).collect()
    assert_balanced_and_contiguous(rows, 16)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, size in SOURCE_COUNTS.items():
        assert all(abs(counts[shard, source] - size / 16) < 3 for shard in range(16))
    first_shard_ids = [
        row.doc_id for row in rows if (row.shard, row.source) == (0, "hot")
    ]
    assert max(first_shard_ids) - min(first_shard_ids) > 1000


def test_assignment_depends_on_seed_not_partitioning(mixed):
    assignments = sorted(assign_shards(mixed, 5).collect())
    assert assignments == sorted(assign_shards(mixed.repartition(3), 5).collect())
    assert assignments != sorted(assign_shards(mixed, 5, seed=1).collect())


def test_edge_case_rows_get_unique_shard_slots(spark):
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() * 2), "slot"
    )
    result = assign_shards(docs_df, 4)
    assert_balanced_and_contiguous(result.collect(), 4)
    assert_same_rows(result.drop("shard", "slot"), docs_df.drop("slot"))
    corpora.assert_no_python_udfs(result)


def test_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        assign_shards(
            create_documents_df(spark, make_edge_case_rows()[:3]), 16
        ).collect(),
        16,
    )
    assert assign_shards(create_documents_df(spark, []), 16).count() == 0


def test_written_shards_are_in_slot_order(mixed, tmp_path):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(SOURCE_COUNTS.values()) // 2))


def test_job_reports_size_and_checksum_per_document(spark, sample_dir):
    result = jobs.shard_documents(spark, sample_dir)
    texts = {row["doc_id"]: row["text"].encode() for row in read_rows(sample_dir)}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(result.collect(), 16)
