"""Fit the odds formula's weights by minimizing the Brier score on historical matches.

After scaling the weights by ``1 - smoothing``, the odds are linear in the scaled weights and the
smoothing factor. The Brier score is then a quadratic form whose few coefficients are computed in a
single pass over the matches, and whose minimum is a least-squares solution.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.settings import DEFAULT_FORMULA, OddsFormula

_RESULT_SCHEMA = (
    "weight_set string, historical double, form double, home_advantage double, smoothing double, "
    "brier double, match_count long"
)
# An eigenvalue or abs(1 - smoothing) below this threshold is treated as zero.
_TOLERANCE = 1e-11


def _brier_quadratic_form(
    replayed_df: DataFrame, formula: OddsFormula
) -> tuple[np.ndarray, int]:
    """Return M and the match count, where mean Brier score = v'Mv for v = (four coefficients, -1)."""
    default_home = F.lit(formula.default_home_win)
    default_away = F.lit(formula.default_away_win)
    # Each coefficient's contribution to the home and away win probabilities, then the actual outcome.
    terms = [
        (
            F.coalesce("home_share", default_home),
            F.coalesce("away_share", default_away),
        ),
        (F.col("home_form"), F.col("away_form")),
        (default_home, F.lit(0.0)),
        (default_home, default_away),
        tuple(
            (F.col("outcome") == outcome).cast("double") for outcome in ("win", "loss")
        ),
    ]
    products = [
        F.avg(
            home * other_home
            + away * other_away
            + (home + away) * (other_home + other_away)
        )
        for (home, away), (other_home, other_away) in combinations_with_replacement(
            terms, 2
        )
    ]
    *means, match_count = replayed_df.agg(*products, F.count("*")).first()
    upper_triangle = np.zeros((len(terms), len(terms)))
    upper_triangle[np.triu_indices(len(terms))] = means if match_count else 0
    return upper_triangle + np.triu(upper_triangle, 1).T, match_count


def _fit_weights(
    gram_matrix: np.ndarray, smoothing: float | None
) -> list[float] | None:
    """Return the three weights and the smoothing (fitted unless given), or None if not unique."""
    fixed = [-1.0] if smoothing is None else [smoothing, -1.0]
    num_free = len(gram_matrix) - len(fixed)
    if np.linalg.eigvalsh(gram_matrix[:num_free, :num_free]).min() < _TOLERANCE:
        return None
    solution = np.linalg.solve(
        gram_matrix[:num_free, :num_free], -gram_matrix[:num_free, num_free:] @ fixed
    )
    *scaled_weights, smoothing, _ = [*solution.tolist(), *fixed]
    if abs(1 - smoothing) < _TOLERANCE:
        return None
    return [*(weight / (1 - smoothing) for weight in scaled_weights), smoothing]


def compare_weights(
    replayed_df: DataFrame, formula: OddsFormula = DEFAULT_FORMULA
) -> DataFrame:
    """Return one row per weight set: ``hand_tuned``, ``fitted`` and ``fitted_with_smoothing``.

    Each row includes its Brier score over the replayed matches. A non-unique fit yields nulls.
    """
    gram_matrix, match_count = _brier_quadratic_form(replayed_df, formula)
    tuned_weights = [
        formula.history_weight,
        formula.form_weight,
        formula.home_advantage_weight,
    ]
    weight_sets = {
        "hand_tuned": [*tuned_weights, formula.smoothing],
        "fitted": _fit_weights(gram_matrix, formula.smoothing),
        "fitted_with_smoothing": _fit_weights(gram_matrix, None),
    }

    def compute_brier(weights: list[float] | None) -> float | None:
        if not weights or not match_count:
            return None
        *blend_weights, smoothing = weights
        coefficients = np.array(
            [*(weight * (1 - smoothing) for weight in blend_weights), smoothing, -1]
        )
        return float(coefficients @ gram_matrix @ coefficients)

    rows = [
        (name, *(weights or [None] * 4), compute_brier(weights), match_count)
        for name, weights in weight_sets.items()
    ]
    return replayed_df.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)
