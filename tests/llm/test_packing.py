"""Tests for tokenization, chunking and best-fit sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchframe.llm import jobs, packing
from pitchframe.llm.segments import ID_LISTS, SegmentCache
from pitchframe.llm.vocabularies import TextEncoder, read_vocabulary
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_edge_case_rows, read_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def reference_chunks(vocabulary, rows, capacity):
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_validated_bin_loads(assignments):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_per_chunk_best_fit(lengths):
    assignments = [
        (
            slots.first_sequence + i // slots.per_sequence,
            slots.offset + i % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in packing.plan_slots(Counter(lengths), 24)
        for i in range(slots.count)
    ]
    assert sorted(assignment[2] for assignment in assignments) == sorted(lengths)
    assert get_validated_bin_loads(assignments) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(packing.plan_slots(histogram, 2048)) < 20_000
    with pytest.raises(ValueError):
        packing.plan_slots({2049: 1}, 2048)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(file):
    tokenizer_json = read_vocabulary(file)
    rng = random.Random(0)
    fragments = [
        *"as  \n\n.,'1É😀\t\r\x1c\x85\xa0\u1680\u2003\u3000à!",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [None, ""] + [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder(pa.array(texts)[:2]).to_pylist() == [[], []]
    assert encoder(pa.array(texts)[2000:]).to_pylist() == expected[2000:]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_encodes_invalid_utf8_as_replacement_characters(vocabulary):
    # Synthetic corrupted text.
    texts = [b"one \xff two", b"three \xe2\x82 four", b"five"]
    tokenizer = Tokenizer.from_buffer(vocabulary)
    expected = [tokenizer.encode(text.decode(errors="replace")).ids for text in texts]
    assert TextEncoder(vocabulary)(pa.array(texts)).to_pylist() == expected


def test_cache_returns_correct_ids_after_eviction():
    def encode(segments):
        return pa.array(map(list, segments.to_pylist()), ID_LISTS)

    cache = SegmentCache(capacity=300)
    for data in np.random.default_rng(0).integers(0, 4, (20, 200), np.uint8):
        assert cache.ids_of(
            data, np.array([0, 200]), data == 0, encode
        ).to_pylist() == [list(data)]


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, vocabulary):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "length", "ids"
    )
    chunks = packing.split_into_chunks(docs, vocabulary, 512, end_id=0)
    assigned_chunks = packing.assign_slots(
        corpora.with_conflicting_columns(chunks, "offset"), 512
    )
    expected = list(reference_chunks(vocabulary, make_edge_case_rows(), 512))
    assert_same_rows(assigned_chunks.select(chunks.columns), expected)
    corpora.assert_conflicting_columns_preserved(assigned_chunks)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(assigned_chunks).collect()
    }
    loads = sorted(len(token_bytes) // 4 for token_bytes in sequences.values())
    assert loads == reference_best_fit([chunk[3] for chunk in expected], 512)
    for row in assigned_chunks.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_job_matches_single_node_best_fit(spark, medium_dir, vocabulary):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir)]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(vocabulary, rows, 2048)
    ]
    result = jobs.pack_documents(spark, medium_dir)
    assert_same_rows(result.drop("sequence_id", "offset"), expected)
    assignments = result.select("sequence_id", "offset", "length").collect()
    assert get_validated_bin_loads(assignments) == reference_best_fit(
        [chunk[3] for chunk in expected], 2048
    )


def test_handles_empty_input(spark):
    assigned_chunks = packing.assign_slots(
        jobs.tokenize_into_chunks(create_documents_df(spark, [])), 2048
    )
    assert (
        assigned_chunks.count()
        == packing.assemble_sequences(assigned_chunks).count()
        == 0
    )
