"""Tests for SetSketch, and for near-duplicate grouping against a brute-force reference."""

import random
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from pitchframe.llm import jobs, near_dedup, sql
from pitchframe.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pitchframe.llm.set_sketch import SetSketch
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_duplicate_groups(docs):
    connection = duckdb.connect().register("documents", docs.toArrow())
    return connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()


def make_overlapping_sets(seed, num_left_only, num_shared, num_right_only):
    union_size = num_left_only + num_shared + num_right_only
    elements = np.random.default_rng(seed).integers(0, 2**64, union_size, np.uint64)
    return [elements[: num_left_only + num_shared], elements[num_left_only:], elements]


@pytest.mark.parametrize("parts", [(0, 1, 0), (1, 0, 2), (30, 5, 900), (5000, 5000, 0)])
def test_union_sketch_equals_elementwise_maximum(parts):
    left, right, union = SetSketch().registers(make_overlapping_sets(0, *parts))
    assert (np.maximum(left, right) == union).all()


@pytest.mark.parametrize(
    "parts", [(25, 150, 25), (0, 3, 1), (500, 1500, 0), (70, 60, 70)]
)
def test_jaccard_estimates_are_accurate_and_only_dissimilar_pairs_are_pruned(parts):
    sketch, results = SetSketch(), []
    for seed in range(300):
        sets = make_overlapping_sets(seed, *parts)[:2]
        left, right = sketch.registers(sets)
        comparison = sketch.compare(
            left, len(sets[0]), right[None], np.array([len(sets[1])]), 0.75
        )
        results.append(
            np.concatenate([*comparison, sketch.share_band(left, right[None])])
        )
    estimates, evidence, share_band = np.transpose(results)
    similarity = parts[1] / sum(parts)
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.05
    )
    if similarity >= 0.75:
        assert evidence.max() < 14 and share_band.all()
    else:
        assert evidence.min() > 14


def test_groups_documents_by_shingle_similarity(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b\nc  d e f g h"),
        (3, "a b c d e f g h i"),
        (4, "a b c d e f"),
        (5, "é b"),
        (6, "É b"),
        (7, "é B "),
        (8, ""),
        (9, ""),
    ]
    shingle_counts = [3, 4, 5, 2, 1, 1, 1, 0, 0]
    group_ids = [1, 1, 1, 4, 5, 6, 5, 8, 9]
    expected = [
        (doc_id, count, group_id, doc_id == group_id)
        for doc_id, count, group_id in zip(range(1, 10), shingle_counts, group_ids)
    ]
    assert_same_rows(near_duplicate_groups(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("block_members", [1024, 8])
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, block_members
):
    rng = random.Random(0)
    passage = generate_text(0, 100)
    chain = [generate_text(1, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = chain + [
        apply_random_edits(generate_text(2, 120), rng.randrange(7), rng)
        for _ in range(150)
    ]
    suffixes = [generate_text(10 + n, rng.randint(18, 60)) for n in range(60)]
    texts += [
        f"{passage} {apply_random_edits(suffix, 6, rng)}" for suffix in suffixes * 2
    ]
    rng.shuffle(texts)
    docs = create_documents_df(spark, enumerate(texts))
    result = near_duplicate_groups(
        docs.repartition(3), SimilaritySettings(block_members=block_members)
    )
    assert_same_rows(result, brute_force_duplicate_groups(docs))


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark):
    rng = random.Random(0)
    boilerplate = generate_text(0, 100)
    num_docs = 1500
    texts = [
        f"{boilerplate} {generate_text(1 + n, rng.randint(18, 90))}"
        for n in range(num_docs)
    ]
    docs = create_documents_df(
        spark, enumerate(texts + [f"{text} again" for text in texts[:100]])
    )
    original_links = near_dedup._links
    assignment_counts = []

    def links_spy(block_assignments, *args):
        assignment_counts.append(block_assignments.count())
        return original_links(block_assignments, *args)

    with patch.object(near_dedup, "_links", links_spy):
        result = near_duplicate_groups(docs, SimilaritySettings(block_members=32))
    expected = [(doc_id, doc_id % num_docs) for doc_id in range(num_docs + 100)]
    assert_same_rows(result.select("doc_id", "component_id"), expected)
    assert assignment_counts[1] < num_docs


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicate_groups(jobs.read_corpus(spark, medium_dir))
    assert_same_rows(jobs.group_near_duplicates(spark, medium_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(1, 79)),
        (10, generate_text(6, 199_000)),
        (10, generate_text(4, 80)),
    ]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows), "kept")
    expected = [
        (row[0], row[0], True)
        for row in make_edge_case_rows()
        if row[1] != generate_text(4, 80)
    ]
    expected += [(None, 1, False), (10, 6, False), (10, 10, True), (None, 10, False)]
    assert_same_rows(near_duplicate_groups(docs).drop("n_shingles"), expected)

    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected_ids = [1, 2, 2, None, 3, 4, 5, 6, -7, 8, None, 10]
    assert_same_rows(
        deduplicated_docs.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
