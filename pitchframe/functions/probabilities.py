"""Column expressions for each step of the odds formula.

Each step computes the home and away probabilities independently, and the draw probability is
derived from them at the end. Season projections rely on this to avoid a cross join of teams.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column, matches_fully
from pitchframe.functions.numbers import clamp
from pitchframe.settings import DEFAULT_FORMULA, OddsFormula

# Default form factor when league form is unknown, and the bonus added for the home team.
NEUTRAL_FACTOR = 0.5
HOME_FACTOR_BONUS = 0.1
# Fraction of the form factor difference shifted from one team's win probability to the other's.
FORM_SHIFT = 0.1
# Realistic (min, max) probability for each outcome.
HOME_BOUNDS = (0.2, 0.6)
DRAW_BOUNDS = (0.2, 0.4)
AWAY_BOUNDS = (0.15, 0.5)


class Odds(NamedTuple):
    """Probabilities of the three match outcomes."""

    home_win: Column
    draw: Column
    away_win: Column

    def columns(self) -> list[Column]:
        """Return the probabilities aliased to their field names, for use in ``select``."""
        return [prob.alias(name) for name, prob in zip(self._fields, self, strict=True)]

    def rescaled(self) -> "Odds":
        """Normalize the probabilities to sum to 1."""
        total = self.home_win + self.draw + self.away_win
        return Odds(*(prob / total for prob in self))


def default_odds(formula: OddsFormula = DEFAULT_FORMULA) -> Odds:
    """Return the prior probabilities, used when no data is available for a match."""
    return Odds(
        F.lit(formula.default_home_win),
        F.lit(formula.default_draw),
        F.lit(formula.default_away_win),
    )


def raw_home_chance(
    win_share: ColumnOrName, form: ColumnOrName, formula: OddsFormula = DEFAULT_FORMULA
) -> Column:
    """Return the weighted sum of the home team's head-to-head win rate, form and home advantage.

    A null ``win_share`` (no history) falls back to the default home win probability.
    """
    return (
        formula.history_weight * F.coalesce(win_share, F.lit(formula.default_home_win))
        + formula.form_weight * as_column(form)
        + formula.home_advantage_weight * formula.default_home_win
    )


def raw_away_chance(
    win_share: ColumnOrName, form: ColumnOrName, formula: OddsFormula = DEFAULT_FORMULA
) -> Column:
    """Return the weighted sum of the away team's head-to-head win rate and form.

    A null ``win_share`` (no history) falls back to the default away win probability.
    """
    share = F.coalesce(win_share, F.lit(formula.default_away_win))
    return formula.history_weight * share + formula.form_weight * as_column(form)


def smoothed_odds(
    raw_home: ColumnOrName,
    raw_away: ColumnOrName,
    formula: OddsFormula = DEFAULT_FORMULA,
) -> Odds:
    """Smooth the raw probabilities toward the defaults.

    The draw probability is the remainder, so it is negative when both teams are in very good form.
    """
    raw_weight = 1 - formula.smoothing
    home = (
        raw_weight * as_column(raw_home) + formula.smoothing * formula.default_home_win
    )
    away = (
        raw_weight * as_column(raw_away) + formula.smoothing * formula.default_away_win
    )
    return Odds(home, 1 - home - away, away)


def clip_negative_draw(odds: Odds) -> Odds:
    """Clip a negative draw probability to 0 and renormalize."""
    return Odds(
        odds.home_win, F.greatest(odds.draw, F.lit(0.0)), odds.away_win
    ).rescaled()


def form_factor(
    rank: ColumnOrName, form: ColumnOrName, league_size: int = 20, num_games: int = 5
) -> Column:
    """Average the scores for a team's league rank and its recent form string (e.g. ``WDLLW``).

    Returns ``NEUTRAL_FACTOR`` if the rank is null or the form string is invalid.
    """
    form_score = (
        F.regexp_count(form, F.lit("W")) + 0.5 * F.regexp_count(form, F.lit("D"))
    ) / num_games
    rank_score = 1 - as_column(rank) / league_size
    is_valid = matches_fully(form, "[WDL]+") & as_column(rank).isNotNull()
    return F.when(is_valid, (rank_score + form_score) / 2).otherwise(NEUTRAL_FACTOR)


def form_shift(home_factor: ColumnOrName, away_factor: ColumnOrName) -> Column:
    """Return the form-based probability shift toward the home team; 0 if either factor is null."""
    return F.zeroifnull(FORM_SHIFT * (as_column(home_factor) - as_column(away_factor)))


def bounded_home_chance(raw_home: ColumnOrName, factor: ColumnOrName) -> Column:
    """Weight the raw home win probability by the form factor (neutral if null) and clamp it."""
    weight = (1 + HOME_FACTOR_BONUS + F.coalesce(factor, F.lit(NEUTRAL_FACTOR))) / 2
    return clamp(as_column(raw_home) * weight, *HOME_BOUNDS)


def bounded_away_chance(raw_away: ColumnOrName, factor: ColumnOrName) -> Column:
    """Weight the raw away win probability by the form factor (neutral if null) and clamp it."""
    weight = (1 + F.coalesce(factor, F.lit(NEUTRAL_FACTOR))) / 2
    return clamp(as_column(raw_away) * weight, *AWAY_BOUNDS)


def with_bounded_draw(home: Column, away: Column) -> Odds:
    """Add a clamped draw to two bounded win probabilities, giving positive odds that sum to 1."""
    return Odds(home, clamp(1 - home - away, *DRAW_BOUNDS), away).rescaled()


def brier_score(odds: Odds, outcome: ColumnOrName) -> Column:
    """Return the sum of squared errors between the odds and the home team's one-hot outcome."""
    one_hot = [
        (as_column(outcome) == name).cast("double") for name in ("win", "draw", "loss")
    ]
    return sum((prob - actual) ** 2 for prob, actual in zip(odds, one_hot, strict=True))
