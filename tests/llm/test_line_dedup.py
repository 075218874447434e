"""Tests for line deduplication against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import jobs, prefix_filter
from pitchframe.llm.line_dedup import (
    JoinPartitioning,
    drop_repeated_lines,
    remove_repeated_lines,
)
from pitchframe.llm.words import hash_words
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "removed_lines"]


def brute_force_line_dedup(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if words := set(split_lowercase_words(line)):
                if any(
                    denominator * len(words & other) >= numerator * len(words | other)
                    for other in seen_word_sets
                ):
                    removed.append(line_index)
                seen_word_sets.append(words)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), removed


def generate_high_overlap_corpus():
    """Generate short lines from a small vocabulary, plus near-duplicates around the threshold."""
    rng = random.Random(0)
    common_words = [*generate_text(0, 14).split(), "The", "the"]
    lines = [
        " ".join(rng.choices(common_words, k=rng.randrange(9))) for _ in range(500)
    ]
    for cluster_id, length in enumerate([8, 20, 40, 400]):
        base = generate_text(cluster_id + 1, length)
        lines += [
            apply_random_edits(base, rng.randint(length // 10, length // 4), rng)
            for _ in range(90)
        ]
    rng.shuffle(lines)
    return [(n - 50, "\n".join(lines[n::200])) for n in range(200)]


def test_removes_lines_similar_to_earlier_lines(spark):
    rows = [
        (2, "d c B a\n\nx y z\nx  y\tz z"),
        (1, "a b c\n\nx y"),
        (3, "a b c d e"),
        (4, "a b e"),
    ]
    assert_same_rows(
        remove_repeated_lines(create_documents_df(spark, rows)).select(
            *RESULT_COLUMNS, "emptied"
        ),
        [
            (1, "a b c\n\nx y", [], False),
            (2, "\nx y z", [0, 3], False),
            (3, "", [0], True),
            (4, "a b e", [], False),
        ],
    )


@pytest.mark.parametrize(
    ("threshold", "layout"),
    [
        (0.75, JoinPartitioning()),
        (0.75, JoinPartitioning(counters=4096, bucket_entries=40, block_bytes=5000)),
        (0.6, JoinPartitioning(counters=64, bucket_entries=200)),
        (1.0, JoinPartitioning(counters=4096, bucket_entries=40)),
    ],
)
def test_matches_brute_force_for_any_partitioning(spark, threshold, layout):
    rows = generate_high_overlap_corpus()
    result = remove_repeated_lines(
        create_documents_df(spark, rows).repartition(3), threshold, layout
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS), brute_force_line_dedup(rows, threshold)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    result = jobs.deduplicate_lines(spark, sample_dir)
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_line_dedup(rows, 0.75))


def count_high_overlap_comparisons(num_lines):
    threshold = Fraction(3, 4)
    base = generate_text(0, 20)
    address_columns = {
        field: np.arange(num_lines) for field in prefix_filter.ADDRESS_FIELDS
    }
    texts = [f"{base} {i}" for i in range(num_lines)]
    lines = pa.record_batch({**address_columns, "line": texts})
    entries = prefix_filter.build_prefix_entries(
        lines, np.zeros(64, np.uint8), threshold
    )
    bucket = prefix_filter.Bucket(entries, threshold)
    with patch.object(bucket, "_passing", wraps=bucket._passing) as filter_spy:
        matches = bucket.partners()
    doc_ids = bucket.entries["doc"]
    assert set(doc_ids[matches.has_any]) == set(range(num_lines))
    assert set(doc_ids[matches.later]) == set(range(1, num_lines))
    assert (doc_ids[matches.earlier] < doc_ids[matches.later]).all()
    return sum(call.args[-1].sum() for call in filter_spy.call_args_list)


def test_comparisons_scale_subquadratically_with_near_duplicates():
    assert count_high_overlap_comparisons(20_000) < 5 * count_high_overlap_comparisons(
        5000
    )


def test_long_lines_that_filters_cannot_prune_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 1500).split()
    lines = [" ".join(rng.sample(vocabulary, 500)) for _ in range(200)]
    lines += [
        apply_random_edits(line, rng.randint(80, 140), rng) for line in lines[:60]
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    expected = list(brute_force_line_dedup(rows, 0.75))
    assert 10 < sum(bool(removed) for *_, removed in expected) < 50
    result = remove_repeated_lines(
        create_documents_df(spark, rows), layout=JoinPartitioning(block_bytes=200_000)
    )
    assert_same_rows(result.select(RESULT_COLUMNS), expected)


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(0)
    fragments = ["a", "A", "aaaaaaa", "\0", "é", "É", " ", "\t", "\x1c", "[", "@"]
    texts = [None, ""] + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    hashes, counts = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert list(counts) == [len(split_lowercase_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (None, f"{generate_text(1, 80)}\nown"),
        (9, "again\n" * 100_000),
    ]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "removed_lines", "emptied"
    )
    expected = [row[:2] for row in make_edge_case_rows()] + [
        (None, "own"),
        (9, "again\n"),
    ]
    result = remove_repeated_lines(docs)
    assert_same_rows(result.select("doc_id", "text"), expected)
    corpora.assert_conflicting_columns_preserved(result)


def test_drops_documents_emptied_by_deduplication(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "b a\n"), (3, ""), (4, None)])
    deduplicated_docs = drop_repeated_lines(
        corpora.with_conflicting_columns(docs, "emptied")
    )
    assert_same_rows(
        deduplicated_docs.select("doc_id", "emptied"),
        [(1, "mine"), (3, "mine"), (4, "mine")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_lines(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        rows,
    )
