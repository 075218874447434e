"""Team ratings that account for the strength of the opposition."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.results import score
from pitchframe.operators.matches import explode_appearances, has_score
from pitchframe.operators.relational import skew_safe_join, union_by_name
from pitchframe.workspace import materialize, materialize_with_metrics

# The share of a rating that comes from the opponents' ratings rather than the team's own results.
OPPONENT_WEIGHT = 0.5
_ITERATIONS_PER_CHECK = 4
_MIN_TOLERANCE = 1e-12


def compute_strength_ratings(matches: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Iteratively solve ``rating = 0.5 * mean score + 0.5 * mean opponent rating`` for all teams.

    Returns ``team_api_id``, ``games``, ``mean_score`` and a ``rating`` within ``tolerance`` of the
    solution. Each iteration runs one join and one aggregation over the distinct team-opponent
    pairs. Chebyshev acceleration halves the iteration count of plain fixed-point iteration.
    """
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"a tolerance below {_MIN_TOLERANCE} is lost in rounding")
    appearances = explode_appearances(matches.filter(has_score()))
    head_to_head = materialize(
        appearances.groupBy("team_api_id", "opponent_api_id").agg(
            F.count("*").alias("meetings"), F.sum(score()).alias("score")
        )
    )
    team_stats = head_to_head.groupBy("team_api_id").agg(
        F.sum("meetings").alias("games"),
        (F.sum("score") / F.sum("meetings")).alias("mean_score"),
    )
    terms = materialize(_build_equation_terms(head_to_head, team_stats))

    initial_estimate = (1 - OPPONENT_WEIGHT) * F.col(
        "mean_score"
    ) + OPPONENT_WEIGHT * 0.5
    state = team_stats.select(
        "team_api_id",
        initial_estimate.alias("guess"),
        initial_estimate.alias("last_guess"),
    )
    chebyshev_weights = _generate_chebyshev_weights()
    error_bound = math.inf
    while error_bound > tolerance:
        for _ in range(_ITERATIONS_PER_CHECK):
            state = _run_iteration(state, terms, next(chebyshev_weights))
        max_residual = F.zeroifnull(F.max(F.abs(F.col("rating") - F.col("last_guess"))))
        state, metrics = materialize_with_metrics(state, change=max_residual)
        error_bound = metrics["change"] * OPPONENT_WEIGHT / (1 - OPPONENT_WEIGHT)
    return team_stats.join(state.select("team_api_id", "rating"), "team_api_id")


def _build_equation_terms(head_to_head: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Build a weighted row per team-opponent pair and a self-loop row with each team's constant.

    The self-loop also gives a team access to its own estimates, saving a join in every iteration.
    """
    opponent_terms = skew_safe_join(head_to_head, team_stats, "team_api_id").select(
        "team_api_id",
        "opponent_api_id",
        (OPPONENT_WEIGHT * F.col("meetings") / F.col("games")).alias("weight"),
    )
    constant_terms = team_stats.select(
        "team_api_id",
        F.col("team_api_id").alias("opponent_api_id"),
        ((1 - OPPONENT_WEIGHT) * F.col("mean_score")).alias("constant"),
    )
    return union_by_name([opponent_terms, constant_terms])


def _run_iteration(
    state: DataFrame, terms: DataFrame, chebyshev_weight: float
) -> DataFrame:
    """Compute ``rating`` from the current estimates and extrapolate the next estimates."""
    estimates = state.select(
        F.col("team_api_id").alias("opponent_api_id"), "guess", "last_guess"
    )
    is_self_loop = F.col("constant").isNotNull()
    rating = F.sum("constant") + F.sum(F.col("weight") * F.col("guess"))
    previous_estimate = F.max(F.when(is_self_loop, F.col("last_guess")))
    return (
        skew_safe_join(terms, estimates, "opponent_api_id")
        .groupBy("team_api_id")
        .agg(
            rating.alias("rating"),
            (previous_estimate + chebyshev_weight * (rating - previous_estimate)).alias(
                "guess"
            ),
            F.max(F.when(is_self_loop, F.col("guess"))).alias("last_guess"),
        )
    )


def _generate_chebyshev_weights() -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - OPPONENT_WEIGHT**2 * weight / 4)
        yield weight
