"""Integration tests for the five-stage corpus pipeline."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitchframe.llm.scratch import materialize
from pitchframe.llm.vocabularies import read_vocabulary
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def collect_ids_by_stage(spark, docs):
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    return ids_by_stage


def test_each_stage_drops_expected_documents(spark):
    lines = [generate_text(100 + n, 60) for n in range(3)]
    shuffled = [" ".join(random.Random(0).sample(line.split(), 60)) for line in lines]
    rows = [(n, generate_text(n, 90), "en", "a") for n in range(30)] + [
        (30, "\n".join(lines), "en", "a"),
        (31, "too short", "en", "a"),
        (32, generate_text(0, 90, "жзийклмн"), None, "a"),
        (33, "\n".join(shuffled), "en", "a"),
        (34, " ".join(lines), "en", "a"),
    ]
    clean_ids = set(range(31))
    assert collect_ids_by_stage(spark, create_documents_df(spark, rows)) == [
        clean_ids | {32, 33, 34},
        clean_ids | {33, 34},
        clean_ids | {34},
        clean_ids,
        clean_ids,
    ]


def test_line_deduplication_updates_n_chars(spark):
    docs = create_documents_df(spark, [(1, "a b\né\nb a", "en", "a", 9)])
    deduplicated_docs = corpus_pipeline.deduplicate_lines(spark, docs, "")
    assert deduplicated_docs.collect() == [(1, "a b\né", "en", "a", 5)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, name):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "kept", "score", "emptied"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert {1, 2, 6, None} <= {row.doc_id for row in result.select("doc_id").collect()}
    assert (
        result.schema.simpleString() == docs.schema.simpleString()
        or name == "best_fit_packing"
    )


def test_packed_token_ids_decode_to_deduplicated_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    token_ids_by_doc = defaultdict(list)
    for row in (
        corpus_pipeline.run(spark, sample_dir).orderBy("doc_id", "piece").collect()
    ):
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    texts = {row["doc_id"]: row["text"] for row in corpora.read_rows(sample_dir)}
    decoded_lines = {
        doc_id: tokenizer.decode(token_ids[:-1]).split("\n")
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len(decoded_lines) > len(texts) / 2
    assert all(
        set(lines) <= set(texts[doc_id].split("\n"))
        for doc_id, lines in decoded_lines.items()
    )
    non_blank_lines = [
        line for lines in decoded_lines.values() for line in lines if line.strip()
    ]
    assert len(non_blank_lines) == len(set(non_blank_lines))


def test_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
