"""Compute odds for fixtures and backtest the odds formula on historical matches."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.dates import epoch_micros, timestamp_literal
from pitchframe.functions.numbers import round_for_comparison
from pitchframe.functions.probabilities import (
    Odds,
    bounded_away_chance,
    bounded_home_chance,
    form_shift,
    raw_away_chance,
    raw_home_chance,
    smoothed_odds,
    with_bounded_draw,
    clip_negative_draw,
)
from pitchframe.functions.results import (
    home_outcome,
    likeliest_outcome,
    points,
    recency_weighted_form,
)
from pitchframe.operators.form import form_by_name
from pitchframe.operators.head_to_head import (
    HISTORICAL_NAMES,
    SIDE_NAMES,
    outcome_shares,
    records_by_name,
)
from pitchframe.operators.matches import (
    GOAL_COLUMNS,
    MATCH_ORDER,
    TEAM_ID_COLUMNS,
    explode_appearances,
    has_score,
    pivot_appearances,
)
from pitchframe.operators.names import get_latest_aliases, apply_aliases
from pitchframe.operators.relational import skew_safe_join
from pitchframe.operators.timeline import Timeline
from pitchframe.settings import DEFAULT_FORMULA, OddsFormula
from pitchframe.workspace import materialize, run_concurrently

# Compare odds at this precision so that floating-point error does not break ties.
ODDS_DECIMALS = 9


@dataclass(frozen=True)
class OddsBook:
    """Lookup tables for the odds formula: match history aggregated by team name and by pairing."""

    aliases: DataFrame
    forms: DataFrame
    records: DataFrame
    formula: OddsFormula = DEFAULT_FORMULA

    @classmethod
    def from_history(
        cls,
        matches: DataFrame,
        teams: DataFrame,
        aliases: DataFrame,
        formula: OddsFormula = DEFAULT_FORMULA,
    ) -> "OddsBook":
        """Build the form and head-to-head lookup tables from valid matches."""
        forms = form_by_name(matches, teams, formula.form_window).select("name", "form")
        return cls(aliases, forms, records_by_name(matches, teams), formula)

    def materialized(self) -> "OddsBook":
        """Return a copy with materialized lookup tables, for reuse across fixture batches."""
        tables = (get_latest_aliases(self.aliases), self.forms, self.records)
        aliases, forms, records = run_concurrently(
            self.forms.sparkSession, *(partial(materialize, table) for table in tables)
        )
        return replace(self, aliases=aliases, forms=forms, records=records)

    def raw_odds(self, fixtures: DataFrame) -> DataFrame:
        """Add historical names, form and raw odds for ``home_team`` and ``away_team``."""
        df = apply_aliases(fixtures, self.aliases, HISTORICAL_NAMES)
        df = skew_safe_join(df, self.forms.toDF("home_name", "home_form"), "home_name")
        df = skew_safe_join(df, self.forms.toDF("away_name", "away_form"), "away_name")
        df = skew_safe_join(
            df.fillna(0.0, ["home_form", "away_form"]), self.records, SIDE_NAMES
        )
        shares = outcome_shares()
        home_prob = raw_home_chance(shares.home_win, "home_form", self.formula)
        away_prob = raw_away_chance(shares.away_win, "away_form", self.formula)
        return df.select(
            *fixtures.columns,
            *SIDE_NAMES,
            "home_form",
            "away_form",
            home_prob.alias("raw_home"),
            (1 - home_prob - away_prob).alias("raw_draw"),
            away_prob.alias("raw_away"),
        )

    def score(self, fixtures: DataFrame, *, clip: bool = False) -> DataFrame:
        """Add the raw odds and the smoothed ``home_win``, ``draw`` and ``away_win``.

        The draw probability is negative when both teams are in very good form; ``clip`` clips it
        to 0 and renormalizes the odds.
        """
        odds = smoothed_odds("raw_home", "raw_away", self.formula)
        if clip:
            odds = clip_negative_draw(odds)
        return self.raw_odds(fixtures).select("*", *odds.columns())

    def score_with_league_form(
        self, fixtures: DataFrame, factors: DataFrame
    ) -> DataFrame:
        """Like :meth:`score`, but apply a ``shift`` toward the team with the higher form factor."""
        shift = form_shift("home_factor", "away_factor")
        odds = smoothed_odds(
            F.col("raw_home") + shift, F.col("raw_away") - shift, self.formula
        )
        df = _with_form_factors(self.raw_odds(fixtures), factors)
        return df.select("*", shift.alias("shift"), *odds.columns())

    def score_within_bounds(self, fixtures: DataFrame, factors: DataFrame) -> DataFrame:
        """Add odds that are weighted by the form factors and are always valid probabilities."""
        odds = with_bounded_draw(
            bounded_home_chance("raw_home", "home_factor"),
            bounded_away_chance("raw_away", "away_factor"),
        )
        return _with_form_factors(self.raw_odds(fixtures), factors).select(
            "*", *odds.columns()
        )


def get_odds_columns() -> Odds:
    """Return the odds columns of a scored DataFrame."""
    return Odds(*map(F.col, Odds._fields))


def favourite(odds: Odds) -> Column:
    """Return the outcome with the highest probability."""
    return likeliest_outcome(
        *(round_for_comparison(prob, ODDS_DECIMALS) for prob in odds)
    )


def _with_form_factors(fixtures: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each team's form factor, joining on league and the unresolved team name."""
    factors = factors.select("league", "team_name", "form_factor")
    for team_col, factor_col in (
        ("home_team", "home_factor"),
        ("away_team", "away_factor"),
    ):
        fixtures = skew_safe_join(
            fixtures, factors.toDF("league", team_col, factor_col), ["league", team_col]
        )
    return fixtures


def _compute_prematch_form(
    results: DataFrame, window_size: int, wanted: Column
) -> DataFrame:
    appearances = explode_appearances(results).withColumn("points", points())
    timeline = Timeline(appearances, ["team_api_id"], MATCH_ORDER)
    lagged_points = [
        F.lag("points", offset).over(timeline.window()) for offset in range(window_size)
    ]
    form_history = timeline.look_back(
        {"form": recency_weighted_form(lagged_points)},
        *timeline.as_of_earlier_time(["form"]),
        depth=window_size,
        reads=["points"],
        earlier_only=True,
    )
    forms = form_history.filter(wanted).fillna(0.0, ["form"])
    return pivot_appearances(
        forms, {"home_form": "form"}, {"away_form": "form"}, timeline.deal
    )


def backtest_odds(
    matches: DataFrame,
    formula: OddsFormula = DEFAULT_FORMULA,
    since: datetime | None = None,
) -> DataFrame:
    """Compute point-in-time odds for each match with a score, using strictly earlier results.

    Adds both teams' head-to-head win shares and form, the smoothed odds, the predicted outcome
    (``pick``) and the actual outcome (``outcome``). Matches before ``since`` are used as history
    but excluded from the output.
    """
    date_filter = (
        F.col("match_date") >= timestamp_literal(since) if since else F.lit(True)
    )
    results = matches.filter(has_score()).withColumn("time", epoch_micros("match_date"))
    home_goals, away_goals = map(F.col, GOAL_COLUMNS)
    with_h2h_totals = Timeline(
        results, TEAM_ID_COLUMNS, ["time", "match_id"]
    ).running_totals(
        {
            "meetings": F.lit(1),
            "home_wins": (home_goals > away_goals).cast("int"),
            "away_wins": (home_goals < away_goals).cast("int"),
        },
        earlier_only=True,
    )
    shares = {
        "home_share": F.try_divide("home_wins", "meetings"),
        "away_share": F.try_divide("away_wins", "meetings"),
    }
    odds = smoothed_odds(
        raw_home_chance("home_share", "home_form", formula),
        raw_away_chance("away_share", "away_form", formula),
        formula,
    )
    return (
        with_h2h_totals.filter(date_filter)
        .join(
            _compute_prematch_form(results, formula.form_window, date_filter),
            "match_id",
        )
        .withColumns(shares)
        .select(*matches.columns, *shares, "home_form", "away_form", *odds.columns())
        .withColumns({"pick": favourite(get_odds_columns()), "outcome": home_outcome()})
    )
