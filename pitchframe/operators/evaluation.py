"""Evaluation metrics for forecasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numbers import ratio_or_zero, round_for_comparison
from pitchframe.functions.probabilities import Odds, brier_score, default_odds
from pitchframe.functions.results import OUTCOMES
from pitchframe.operators.odds import ODDS_DECIMALS, favourite, get_odds_columns
from pitchframe.settings import DEFAULT_FORMULA, OddsFormula

_COUNTS = ("support", "predicted", "correct")
_METRICS = ("precision", "recall", "f1")


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, labels: Sequence[str] = OUTCOMES
) -> DataFrame:
    """Compute per-label precision, recall and F1, their macro and weighted averages, and accuracy.

    Every label gets a row, and undefined metrics are reported as 0. The input is scanned once.
    """
    class_counts = []
    for label in labels:
        is_actual = F.col(label_col) == label
        is_predicted = F.col(prediction_col) == label
        class_counts.append(
            F.struct(
                F.lit(label).alias("label"),
                F.count_if(is_actual).alias("support"),
                F.count_if(is_predicted).alias("predicted"),
                F.count_if(is_actual & is_predicted).alias("correct"),
            )
        )
    accuracy = ratio_or_zero(
        F.count_if(F.col(label_col) == F.col(prediction_col)), F.count(label_col)
    )
    counts_df = df.agg(
        F.array(*class_counts).alias("tallies"), accuracy.alias("accuracy")
    )
    class_metrics_df = counts_df.select(F.inline("tallies"), "accuracy").withColumns(
        {
            "precision": ratio_or_zero("correct", "predicted"),
            "recall": ratio_or_zero("correct", "support"),
            "f1": ratio_or_zero(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )
    # Each class counts toward its own row and toward both averages.
    weights = F.create_map(
        "label",
        F.lit(1),
        F.lit("macro_avg"),
        F.lit(1),
        F.lit("weighted_avg"),
        "support",
    )
    weighted_df = class_metrics_df.select(
        F.explode(weights).alias("row", "weight"), "*"
    )
    weight = F.col("weight")
    return weighted_df.groupBy(F.col("row").alias("label")).agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        *(
            ratio_or_zero(F.sum(F.col(name) * weight), F.sum(weight)).alias(name)
            for name in _METRICS
        ),
        F.max("accuracy").alias("accuracy"),
    )


def backtest(
    replayed_df: DataFrame,
    group_cols: Sequence[str],
    formula: OddsFormula = DEFAULT_FORMULA,
) -> DataFrame:
    """Compute per-group accuracy and Brier score of replayed odds, with a default-odds baseline."""
    return replayed_df.groupBy(*group_cols).agg(
        F.count("*").alias("match_count"),
        F.avg((F.col("pick") == F.col("outcome")).cast("int")).alias("accuracy"),
        F.avg(brier_score(get_odds_columns(), "outcome")).alias("brier"),
        F.avg(brier_score(default_odds(formula), "outcome")).alias("default_brier"),
        F.count_if(round_for_comparison("draw", ODDS_DECIMALS) < 0).alias(
            "negative_draws"
        ),
    )


def compare_forecasters(
    matches: DataFrame, forecasters: Mapping[str, Odds]
) -> DataFrame:
    """Compute each forecaster's accuracy and Brier score against ``outcome`` on the same matches."""
    scores = []
    for name, odds in forecasters.items():
        is_correct = favourite(odds) == F.col("outcome")
        scores.append(
            F.struct(
                F.lit(name).alias("forecaster"),
                F.count("*").alias("match_count"),
                F.avg(is_correct.cast("int")).alias("accuracy"),
                F.avg(brier_score(odds, "outcome")).alias("brier"),
            )
        )
    return matches.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def calibration(replayed_df: DataFrame) -> DataFrame:
    """Compare mean predicted probability with the observed rate per outcome, in bins of width 0.1."""
    home_win, draw, away_win = get_odds_columns()
    probabilities = F.create_map(
        F.lit("win"), home_win, F.lit("draw"), draw, F.lit("loss"), away_win
    )
    forecasts_df = replayed_df.select(
        F.col("outcome").alias("happened"),
        F.explode(probabilities).alias("outcome", "probability"),
    )
    bin_idx = F.floor(
        round_for_comparison(10 * F.col("probability"), ODDS_DECIMALS - 1)
    ).cast("int")
    return forecasts_df.groupBy("outcome", bin_idx.alias("bin_no")).agg(
        F.count("*").alias("forecast_count"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("outcome") == F.col("happened")).cast("int")).alias(
            "observed_rate"
        ),
    )
