"""Tests for exact top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm import jobs, sql
from pitchframe.llm.search import quantize, top_k_inner_products
from tests.llm import corpora
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), n)
            for n, vector in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("dimensions", "magnitude", "block_rows"),
    [(64, 100, 8192), (64, 100, 40), (3, 2, 300), (19, 10**8, 8192)],
)
def test_top_k_matches_brute_force_on_random_vectors_with_duplicates(
    spark, dimensions, magnitude, block_rows
):
    vectors = np.random.default_rng(0).integers(
        -magnitude, magnitude, (900, dimensions)
    )
    vectors[::30] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_df(spark, VECTORS_SCHEMA, rows)
    result = top_k_inner_products(df.filter("vec_id % 10 = 0"), df, 5, block_rows)
    assert_same_rows(result, brute_force_top_k(rows[::10], rows, 5))


def test_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(sql.NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(jobs.nearest_embeddings(spark, medium_dir), expected)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(spark, "embedding array<float>", zip(vectors))
    actual = [row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [1] * 5000), (4, [1] * 5000)]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    df = corpora.with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "id", "score"
    )
    assert_same_rows(
        top_k_inner_products(df, df, 5),
        brute_force_top_k(valid_rows[:4], valid_rows, 5),
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = create_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [8]), (3, [-8])])
    result = top_k_inner_products(df.filter("vec_id = 1"), df, 2)
    assert_same_rows(result, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_no_candidates_returns_empty_result(spark, rows):
    df = create_df(spark, VECTORS_SCHEMA, rows)
    assert top_k_inner_products(df, df, 5).count() == 0
