"""Tests for suffix-array encoding against the SentencePiece library, and round-trip decoding."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pitchframe.llm import jobs
from pitchframe.llm.piece_lattice import SuffixArray
from pitchframe.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from pitchframe.llm.vocabularies import read_vocabulary
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_edge_case_rows, read_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def proto():
    return read_vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(proto):
    return SentencePieceProcessor(model_proto=proto)


@pytest.mark.parametrize("symbol_bits", [2, 13, 40])
def test_suffix_array_finds_all_occurrences(symbol_bits):
    rng = random.Random(0)
    text = "".join(rng.choices("0111111122", k=3000)) + "0"
    patterns = [
        "".join(rng.choices("1111111223", k=rng.randint(1, 11))) for _ in range(300)
    ]
    index = SuffixArray(np.array([*map(int, text)]), symbol_bits, depth=11)
    actual = index.occurrences(
        np.array([[*map(int, pattern.ljust(11, "0"))] for pattern in patterns])
    )
    assert sorted(zip(*actual)) == [
        (pattern_id, offset)
        for pattern_id, pattern in enumerate(patterns)
        for offset in range(len(text))
        if text.startswith(pattern, offset)
    ]


def test_random_text_encoding_matches_sentencepiece(proto, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    edge_cases = [*"aa  ==--..eeé\n\0😀🦤▁1", "<s>", "<0x41>", " " * 13, "-" * 9]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16)))
        for fragments in (pieces, pieces[:600], edge_cases)
        for _ in range(4000)
    ]
    model = PieceModel(proto)
    ids = model.encode(pa.array(texts + pieces))
    assert ids.to_pylist() == library.encode(texts + pieces)
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts + pieces
    ]


@pytest.mark.parametrize(
    "letters", ["a", " ", "-=", "ACGT", "abcdefghijklmnop", "中文字🦤"]
)
def test_long_word_encoding_matches_sentencepiece(proto, library, letters):
    texts = [
        "".join(random.Random(0).choices(letters, k=size))
        for size in (254, 255, 256, 50_000)
    ]
    assert PieceModel(proto).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_job_matches_sentencepiece_and_round_trips(spark, medium_dir, library):
    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"]) for row in read_rows(medium_dir)
    }
    expected = [
        (doc_id, token_ids, True, len(token_ids))
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_same_rows(jobs.encode_documents(spark, medium_dir), expected)


def test_round_trip_handles_edge_cases_and_preserves_other_columns(
    spark, proto, library
):
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "ids"
    )
    rows = decode_pieces(encode_pieces(docs_df, proto), proto, into="decoded").collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert {row[name] for name in corpora.INTERNAL_COLUMN_NAMES} == {"mine"}
        if row.text is None:
            assert (row.ids, row.decoded) == (None, None)
        else:
            assert (row.ids, row.decoded) == (
                library.encode(row.text),
                row.text.replace("▁", " "),
            )


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(proto, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids = pa.array(
        [[1, word_id, None, -5, 10**6, 2], [invalid_byte_id]], pa.list_(pa.int32())
    )
    assert PieceModel(proto).decode(ids).to_pylist() == ["the", "\ufffd"]


def test_empty_input(spark, proto):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), proto), proto
        ).count()
        == 0
    )
