"""Tests for model inputs and model performance on held-out data."""

import math

import numpy as np
import pytest

from pitchframe.functions.probabilities import brier_score
from pitchframe.ml.value_model import fit_soft_clipping
from pitchframe.operators.evaluation import classification_report
from pitchframe.operators.odds import backtest_odds, get_odds_columns
from pitchframe.plans import odds, sql
from pitchframe.plans.inputs import read_matches
from pitchframe.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def _assert_holdout_fraction(pdf):
    assert abs((pdf.split == "test").sum() - len(pdf) / 5) <= 2 * math.sqrt(len(pdf))


def test_classification_report_includes_all_classes_and_zeroes_undefined_metrics(spark):
    df = create_df(
        spark, "truth string, guess string", [("win", "win")] * 3 + [("loss", "win")]
    )
    assert_same_rows(
        classification_report(df, "truth", "guess"),
        [
            ("draw", 0, 0, 0, 0.0, 0.0, 0.0, 0.75),
            ("loss", 1, 0, 0, 0.0, 0.0, 0.0, 0.75),
            ("win", 3, 4, 3, 0.75, 1.0, 6 / 7, 0.75),
            ("macro_avg", 4, 4, 3, 0.25, 1 / 3, 2 / 7, 0.75),
            ("weighted_avg", 4, 4, 3, 0.5625, 0.75, 9 / 14, 0.75),
        ],
    )


def test_soft_clipping_bounds_outliers_and_preserves_order(spark):
    heights = [-5.0, 17.0, *map(float, range(170, 191)), 400.0, 18_000.0, math.inf]
    df = create_df(spark, "height double, age long, log_fee double", zip(heights))
    clipped = [row.height for row in fit_soft_clipping(df).transform(df).collect()]
    assert clipped == sorted(set(clipped)) and max(map(abs, clipped)) < 2


def test_fitted_weights_equal_least_squares_on_all_three_outcomes(spark, awkward_dir):
    backtest_df = backtest_odds(read_matches(spark, awkward_dir))
    pdf = backtest_df.withColumn(
        "brier", brier_score(get_odds_columns(), "outcome")
    ).toPandas()
    ones = np.ones(len(pdf))
    home = np.c_[pdf.home_share.fillna(0.45), pdf.home_form, 0.45 * ones, 0.45 * ones]
    away = np.c_[pdf.away_share.fillna(0.3), pdf.away_form, 0 * ones, 0.3 * ones]
    design = np.r_[home, away, -home - away]
    targets = np.r_[
        pdf.outcome == "win", pdf.outcome == "loss", (pdf.outcome == "draw") - ones
    ]
    solutions = {
        "fitted": [
            *np.linalg.lstsq(design[:, :3], targets - 0.3 * design[:, 3])[0],
            0.3,
        ],
        "fitted_with_smoothing": [*np.linalg.lstsq(design, targets)[0]],
    }
    actual = {
        row[0]: row[1:]
        for row in odds.fitted_odds_weights(spark, awkward_dir).collect()
    }
    hand_tuned = (0.2, 0.65, 0.15, 0.3)
    assert actual["hand_tuned"] == pytest.approx(
        (*hand_tuned, pdf.brier.mean(), len(pdf))
    )
    for name, (*coefficients, smoothing) in solutions.items():
        brier = ((design @ [*coefficients, smoothing] - targets) ** 2).sum() / len(pdf)
        weights = (coefficient / (1 - smoothing) for coefficient in coefficients)
        assert actual[name] == pytest.approx((*weights, smoothing, brier, len(pdf)))


def test_fitted_weights_are_null_without_matches(spark, empty_dir):
    assert collect_sorted_rows(odds.fitted_odds_weights(spark, empty_dir)) == [
        ("fitted", *[None] * 5, 0),
        ("fitted_with_smoothing", *[None] * 5, 0),
        ("hand_tuned", 0.2, 0.65, 0.15, 0.3, None, 0),
    ]
