"""Derive outcomes, points and form from match scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column

# Sorted alphabetically; each outcome's index is its class label in the models.
OUTCOMES = ("draw", "loss", "win")
WIN_POINTS = 3
DRAW_POINTS = 1


def _by_result(
    scored: ColumnOrName, conceded: ColumnOrName, win, draw, default
) -> Column:
    scored = as_column(scored)
    conceded = as_column(conceded)
    return (
        F.when(scored > conceded, win).when(scored == conceded, draw).otherwise(default)
    )


def home_outcome(
    home_goals: ColumnOrName = "home_team_goal",
    away_goals: ColumnOrName = "away_team_goal",
) -> Column:
    """Return ``win``, ``draw`` or ``loss`` for the home team; ``loss`` if either score is null."""
    return _by_result(home_goals, away_goals, "win", "draw", "loss")


def score(
    scored: ColumnOrName = "goals_for", conceded: ColumnOrName = "goals_against"
) -> Column:
    """Return 1 for a win, 0.5 for a draw, and 0 otherwise."""
    return _by_result(scored, conceded, 1.0, 0.5, 0.0)


def points(
    scored: ColumnOrName = "goals_for", conceded: ColumnOrName = "goals_against"
) -> Column:
    """Return the league points earned in a match; 0 for both teams if either score is null."""
    return _by_result(scored, conceded, WIN_POINTS, DRAW_POINTS, 0)


def league_points(wins: ColumnOrName = "wins", draws: ColumnOrName = "draws") -> Column:
    """Compute total league points from win and draw counts."""
    return WIN_POINTS * as_column(wins) + DRAW_POINTS * as_column(draws)


def recency_weighted_form(points_newest_first: list[Column]) -> Column:
    """Return the fraction of available points won, weighting the i-th most recent match by 1/i.

    Nulls represent unplayed matches and are ignored. Returns 0 if no matches were played.
    """
    ranked_points = list(enumerate(points_newest_first, start=1))
    weighted_sum = sum(F.zeroifnull(pts / rank) for rank, pts in ranked_points)
    total_weight = sum(
        pts.isNotNull().cast("int") / rank for rank, pts in ranked_points
    )
    return F.zeroifnull(F.try_divide(weighted_sum, WIN_POINTS * total_weight))


def outcome_label(outcome: ColumnOrName) -> Column:
    """Encode an outcome as draw 0, loss 1 or win 2, regardless of which classes are in the data."""
    return (F.array_position(F.lit(list(OUTCOMES)), as_column(outcome)) - 1).cast("int")


def likeliest_outcome(win: Column, draw: Column, loss: Column) -> Column:
    """Return the most probable outcome, breaking ties in favour of win, then draw."""
    max_prob = F.greatest(win, draw, loss)
    return (
        F.when(win == max_prob, "win")
        .when(draw == max_prob, "draw")
        .when(loss == max_prob, "loss")
    )
