"""Tests for statistics, profiling and approximate aggregates against NumPy and exact counts."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchframe.operators import statistics
from pitchframe.operators.timeline import SLICE_ROWS_SETTING
from pitchframe.operators.valuations import estimate_coverage
from pitchframe.plans import market, quality
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    settings,
)


def test_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(-20, 60) for _ in range(size)] for size in (1, 2, 5, 200)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    with settings(spark, {SLICE_ROWS_SETTING: 6}):
        df = create_df(spark, "size int, value long", [*rows, (0, None), (None, 4)])
        actual = statistics.summarize_distribution(df, ["size"], "value")
    expected = [
        (
            size,
            size,
            size + 1,
            sum(values) / size,
            *np.percentile(values, [25, 50, 75]).tolist(),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(actual, [*expected, (0, 0, 1, None, None, None, None)])


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0, 1, 2, 3, 4], [1, 1, 1, 2]),
        ([7, 7], [0, 0, 2, 0]),
        ([-(2**62), -1, 0, 2**62], [1, 1, 1, 1]),
        ([None], []),
    ],
)
def test_histogram_edges_are_exact_and_last_bin_is_closed(spark, values, counts):
    df = create_df(spark, "value long", [(value,) for value in values])
    assert [
        row[-1]
        for row in collect_sorted_rows(
            statistics.compute_histogram(df, "value", 4, "n")
        )
    ] == counts


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, None, 0.1), (None, 9.0, 5.0)]
    df = create_df(spark, "a double, b double, c double", rows)
    matrix = statistics.compute_correlation_matrix(df, df.columns)
    cells = {(x, y): (count, value) for x, y, count, value in matrix.collect()}
    assert len(cells) == 9 and cells["a", "c"] == (3, None)
    assert cells["a", "b"] == cells["b", "a"] == (2, pytest.approx(1))


def test_profile_matches_parquet_files(spark, awkward_dir):
    spark_types = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32": "date",
    }
    expected = []
    for name in quality.PROFILED_TABLES:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for position, field in enumerate(table.schema, start=1):
            dtype, values = (
                str(field.type).partition("[")[0],
                table[field.name].to_pylist(),
            )
            missing_count = sum(
                value is None or (dtype == "double" and math.isnan(value))
                for value in values
            )
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    spark_types.get(dtype, dtype),
                    *table.shape,
                    missing_count,
                )
            )
    assert_same_rows(quality.profile_tables(spark, awkward_dir), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quartile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = connect_duckdb(data_dir).sql("""
        SELECT sub_position, year(date), list_sort(list(v.market_value_in_eur))
        FROM player_valuations v JOIN (SELECT DISTINCT * FROM players) USING (player_id)
        WHERE sub_position NOT IN ('', 'N/A') AND v.market_value_in_eur + year(date) IS NOT NULL
        GROUP BY ALL""")
    actual = collect_sorted_rows(market.approx_value_quartiles(spark, data_dir))
    for row, (*group_key, values) in zip(
        actual, collect_sorted_rows(groups.fetchall()), strict=True
    ):
        assert row[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_coverage_is_exact_for_small_competitions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql("""
        WITH listed AS (
            SELECT *, year(date) AS season FROM player_valuations
            JOIN competitions ON competition_id = player_club_domestic_competition_id
            WHERE player_id IS NOT NULL AND date IS NOT NULL)
        SELECT competition_id, season, country_name, count(*), count(DISTINCT player_id),
               count(DISTINCT current_club_id),
               (SELECT count(DISTINCT player_id) FROM listed e
                WHERE e.competition_id = l.competition_id AND e.season <= l.season)
        FROM listed l GROUP BY competition_id, season, country_name""")
    assert_same_rows(
        market.approx_market_coverage(spark, data_dir), expected.fetchall()
    )


def test_large_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    valuations = spark.range(200_000).select(
        F.col("id").alias("player_id"),
        F.make_date((2020 + F.col("id") % 2).cast("int"), F.lit(1), F.lit(1)).alias(
            "date"
        ),
        F.lit(None).cast("long").alias("current_club_id"),
        F.lit("A1").alias("player_club_domestic_competition_id"),
    )
    competitions = create_df(spark, "competitions", [("A1",)])
    actual = collect_sorted_rows(estimate_coverage(valuations, competitions))
    assert actual[1][4:] == pytest.approx((100_000, 0, 200_000), rel=0.05)
    with_duplicates = collect_sorted_rows(
        estimate_coverage(valuations.union(valuations).repartition(3), competitions)
    )
    assert [row[4:] for row in with_duplicates] == [row[4:] for row in actual]
