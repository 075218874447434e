"""Scoreline probabilities conditional on the match outcome.

A team's goals are modelled as a normal variable, truncated to an integer and clamped to a range.
Probabilities are computed from the normal CDF, so no random sampling is needed.
"""

from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.probabilities import Odds

# Goal distribution parameters: means before truncation, standard deviation and possible counts.
WINNER_MEAN, LOSER_MEAN, DRAW_MEAN = 2.0, 1.0, 1.5
DEVIATION = 1.0
WINNER_GOALS = range(1, 5)
DRAW_GOALS = range(0, 4)


class ExpectedGoals(NamedTuple):
    """Mean goals scored by a team for each match outcome."""

    winner: float
    loser: float
    draw: float


def _goal_probabilities(mean: float, goal_range: range) -> dict[int, float]:
    """Return each goal count's probability, assigning the tails to the min and max counts."""
    cumulative = [
        0.0,
        *(NormalDist(mean, DEVIATION).cdf(goals) for goals in goal_range[1:]),
        1.0,
    ]
    return {
        goals: cumulative[i + 1] - cumulative[i] for i, goals in enumerate(goal_range)
    }


def win_weights() -> dict[tuple[int, int], float]:
    """Return the probability of each (winner goals, loser goals) pair, given that a team wins."""
    return {
        (winner_goals, loser_goals): winner_prob * loser_prob
        for winner_goals, winner_prob in _goal_probabilities(
            WINNER_MEAN, WINNER_GOALS
        ).items()
        for loser_goals, loser_prob in _goal_probabilities(
            LOSER_MEAN, range(winner_goals)
        ).items()
    }


def draw_weights() -> dict[int, float]:
    """Return the probability of each per-team goal count, given a draw."""
    return _goal_probabilities(DRAW_MEAN, DRAW_GOALS)


def expected_goals() -> ExpectedGoals:
    """Return the expected goals for each outcome, rounded to six decimal places."""
    win_probs = win_weights().items()
    return ExpectedGoals(
        winner=round(
            sum(winner_goals * weight for (winner_goals, _), weight in win_probs), 6
        ),
        loser=round(
            sum(loser_goals * weight for (_, loser_goals), weight in win_probs), 6
        ),
        draw=round(sum(goals * weight for goals, weight in draw_weights().items()), 6),
    )


def scorelines(odds: Odds) -> Column:
    """Return an array of (home_goals, away_goals, probability) structs for all possible scores."""
    scores = [
        (goals, goals, odds.draw * weight) for goals, weight in draw_weights().items()
    ]
    for (winner, loser), weight in win_weights().items():
        scores += [
            (winner, loser, odds.home_win * weight),
            (loser, winner, odds.away_win * weight),
        ]
    return F.array(
        *(
            F.struct(
                F.lit(home_goals).alias("home_goals"),
                F.lit(away_goals).alias("away_goals"),
                probability.alias("probability"),
            )
            for home_goals, away_goals, probability in scores
        )
    )
