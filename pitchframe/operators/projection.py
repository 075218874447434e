"""Project league standings without enumerating every game of a season.

A double round-robin of n teams has O(n^2) games. Unless two clubs have a head-to-head record,
however, a game's odds depend only on one strength value per team, and strengths have low
cardinality: five results allow 364 form values, and form factors move in steps of 1/40. Each team
is therefore scored against a histogram of its league's strengths, assuming no head-to-head
history, and this baseline is then corrected for pairings that do have a record. The result is
exact, and the cost scales with the number of teams and the size of their history rather than n^2.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numbers import round_for_comparison
from pitchframe.functions.probabilities import (
    HOME_FACTOR_BONUS,
    Odds,
    bounded_away_chance,
    bounded_home_chance,
    raw_away_chance,
    raw_home_chance,
    smoothed_odds,
    with_bounded_draw,
    clip_negative_draw,
)
from pitchframe.functions.results import points, league_points
from pitchframe.functions.scorelines import expected_goals
from pitchframe.operators.form import form_by_team
from pitchframe.operators.head_to_head import (
    SIDE_NAMES,
    outcome_shares,
    records_by_team,
)
from pitchframe.operators.matches import (
    GOAL_COLUMNS,
    TEAM_ID_COLUMNS,
    explode_appearances,
    has_score,
    get_season_matches,
)
from pitchframe.operators.odds import OddsBook
from pitchframe.operators.relational import (
    skew_safe_join,
    repartition_by_keys,
    union_by_name,
)
from pitchframe.operators.standings import with_position
from pitchframe.settings import DEFAULT_FORMULA, OddsFormula
from pitchframe.workspace import materialize, materialize_with_metrics

# Rank expected values at this precision so that floating-point error does not affect positions.
_RANK_DECIMALS = 6
_TEAM_GROUP_KEY = ["league", "club", "traits"]
# Clubs with more team groups than this are joined separately to limit the fan-out of their records.
_GROUP_FANOUT_THRESHOLD = 8


@dataclass(frozen=True)
class _GameModel:
    """A model that derives a game's odds from one strength value per team.

    Strength is a function of the team's head-to-head win share (null without a record) and its
    features (the ``traits`` struct).
    """

    host_strength: Callable[[Column, Column], Column]
    visitor_strength: Callable[[Column, Column], Column]
    odds: Callable[[Column, Column], Odds]

    def strengths_as_stranger(self, features: Column) -> tuple[Column, Column]:
        """Return a team's baseline home and away strengths, assuming no head-to-head record."""
        null_share = F.lit(None).cast("double")
        return self.host_strength(null_share, features), self.visitor_strength(
            null_share, features
        )

    def given_record(self, home_features: Column, away_features: Column) -> Odds:
        """Compute odds from both teams' features and the head-to-head record in the current row."""
        shares = outcome_shares()
        home_strength = self.host_strength(shares.home_win, home_features)
        return self.odds(
            home_strength, self.visitor_strength(shares.away_win, away_features)
        )


def _compute_expected_results(
    team_groups: DataFrame,
    h2h_records: DataFrame,
    model: _GameModel,
    played_games: DataFrame | None = None,
) -> DataFrame:
    """Compute per-team ``games`` and expected ``wins`` and ``draws`` for each team group.

    ``team_groups`` counts the ``teams`` that share a ``league``, ``club`` and ``traits``.
    ``h2h_records`` is keyed by ``home_club`` and ``away_club``; ``played_games`` lists which of
    those pairings to exclude in each league.
    """
    components = [
        _compute_baseline_results(team_groups, model),
        _compute_h2h_corrections(team_groups, h2h_records, model, played_games),
    ]
    totals = [F.sum(name).alias(name) for name in ("games", "wins", "draws")]
    return union_by_name(components).groupBy(*_TEAM_GROUP_KEY).agg(*totals)


def _compute_baseline_results(team_groups: DataFrame, model: _GameModel) -> DataFrame:
    """Compute expected league results per team group and venue, ignoring head-to-head records."""
    is_home = F.col("hosts")
    strength = F.col("strength")
    team_count = F.col("teams")
    home_strength, away_strength = model.strengths_as_stranger(F.col("traits"))
    strength_by_venue = F.create_map(
        F.lit(True), home_strength, F.lit(False), away_strength
    )
    group_strengths = team_groups.select(
        "*", F.explode(strength_by_venue).alias("hosts", "strength")
    )
    strength_keys = ["league", "hosts", "strength"]
    histogram = group_strengths.groupBy(*strength_keys).agg(
        F.sum("teams").alias("teams")
    )

    def compute_win_draw_probs(opponent_strength: Column) -> tuple[Column, Column]:
        home_odds = model.odds(strength, opponent_strength)
        away_odds = model.odds(opponent_strength, strength)
        win_prob = F.when(is_home, home_odds.home_win).otherwise(away_odds.away_win)
        return win_prob, F.when(is_home, home_odds.draw).otherwise(away_odds.draw)

    opponents = histogram.select(
        "league", (~is_home).alias("hosts"), strength.alias("rival"), team_count
    )
    opponent_histograms = opponents.groupBy("league", "hosts").agg(
        F.sort_array(F.collect_list(F.struct("rival", team_count))).alias("field")
    )
    win_prob, draw_prob = compute_win_draw_probs(F.col("rival"))
    totals_by_strength = (
        repartition_by_keys(
            skew_safe_join(
                histogram.select(strength_keys),
                opponent_histograms,
                ["league", "hosts"],
            ),
            *strength_keys,
        )
        .select(*strength_keys, F.inline("field"))
        .groupBy(*strength_keys)
        .agg(
            F.sum(team_count).alias("games"),
            F.sum(team_count * win_prob).alias("wins"),
            F.sum(team_count * draw_prob).alias("draws"),
        )
    )
    # The histogram includes the team itself, so subtract the self-pairing.
    self_win_prob, self_draw_prob = compute_win_draw_probs(
        F.when(is_home, away_strength).otherwise(home_strength)
    )
    return skew_safe_join(group_strengths, totals_by_strength, strength_keys).select(
        *_TEAM_GROUP_KEY,
        (F.col("games") - 1).alias("games"),
        (F.col("wins") - self_win_prob).alias("wins"),
        (F.col("draws") - self_draw_prob).alias("draws"),
    )


def _select_groups_for_role(
    team_groups: DataFrame, club_col: str, role: str
) -> DataFrame:
    group_struct = F.struct("club", "traits", "teams").alias(role)
    return team_groups.select("league", F.col("club").alias(club_col), group_struct)


def _join_h2h_records(team_groups: DataFrame, h2h_records: DataFrame) -> DataFrame:
    """Join each record to the ``host`` and ``visitor`` groups of every league with both clubs.

    Records are joined to the home club's groups first, then to the away club's in the same leagues.
    High-fan-out home clubs are restricted to candidate leagues to keep the first join small.
    """
    home_groups = _select_groups_for_role(team_groups, "home_club", "host")
    away_groups = _select_groups_for_role(team_groups, "away_club", "visitor")
    high_fanout_clubs, metrics = materialize_with_metrics(
        home_groups.groupBy("home_club")
        .count()
        .filter(F.col("count") > _GROUP_FANOUT_THRESHOLD)
        .drop("count"),
        clubs=F.count("*"),
    )
    joined = skew_safe_join(
        h2h_records,
        skew_safe_join(home_groups, high_fanout_clubs, "home_club", "anti"),
        "home_club",
        "inner",
    )
    if metrics["clubs"]:
        high_fanout_records = _expand_to_candidate_leagues(
            skew_safe_join(h2h_records, high_fanout_clubs, "home_club", "semi"),
            team_groups,
        )
        joined = union_by_name(
            [
                joined,
                skew_safe_join(
                    high_fanout_records, home_groups, ["league", "home_club"], "inner"
                ),
            ]
        )
    return skew_safe_join(joined, away_groups, ["league", "away_club"], "inner")


def _expand_to_candidate_leagues(
    h2h_records: DataFrame, team_groups: DataFrame
) -> DataFrame:
    """Expand each record to one row per ``league`` of whichever club is in fewer leagues.

    This limits fan-out: a catch-all club may be in many leagues and have records with many clubs.
    """
    memberships = team_groups.select("club", "league").distinct()
    league_counts = memberships.groupBy("club").count()
    joined = skew_safe_join(
        h2h_records,
        league_counts.toDF("home_club", "home_leagues"),
        "home_club",
        "inner",
    )
    joined = skew_safe_join(
        joined, league_counts.toDF("away_club", "away_leagues"), "away_club", "inner"
    )
    lower_fanout_club = F.when(
        F.col("home_leagues") <= F.col("away_leagues"), F.col("home_club")
    )
    joined = joined.select(
        *h2h_records.columns,
        lower_fanout_club.otherwise(F.col("away_club")).alias("club"),
    )
    return skew_safe_join(joined, memberships, "club", "inner").drop("club")


def _compute_h2h_corrections(
    team_groups: DataFrame,
    h2h_records: DataFrame,
    model: _GameModel,
    played_games: DataFrame | None,
) -> DataFrame:
    """Compute both teams' deltas from the baseline for each pairing with a head-to-head record."""
    pairings = _join_h2h_records(team_groups, h2h_records)
    is_unplayed = F.lit(1)
    if played_games is not None:
        played_flags = played_games.withColumn("played", F.lit(True))
        pairings = skew_safe_join(
            pairings, played_flags, ["league", "home_club", "away_club"]
        )
        is_unplayed = F.col("played").isNull().cast("int")

    home_group = F.col("host")
    away_group = F.col("visitor")
    baseline_odds = model.odds(
        model.strengths_as_stranger(home_group["traits"])[0],
        model.strengths_as_stranger(away_group["traits"])[1],
    )
    h2h_odds = model.given_record(home_group["traits"], away_group["traits"])
    odds_delta = Odds(
        *(
            is_unplayed * h2h - baseline
            for h2h, baseline in zip(h2h_odds, baseline_odds, strict=True)
        )
    )
    corrections = pairings.select(
        "league",
        "host",
        "visitor",
        (is_unplayed - 1).alias("games"),
        *odds_delta.columns(),
    )

    def build_correction(group: Column, opponent_group: Column, win_col: str) -> Column:
        opponent_count = opponent_group["teams"] - (group == opponent_group).cast("int")
        return F.struct(
            group["club"].alias("club"),
            group["traits"].alias("traits"),
            (opponent_count * F.col("games")).alias("games"),
            (opponent_count * F.col(win_col)).alias("wins"),
            (opponent_count * F.col("draw")).alias("draws"),
        )

    group_corrections = F.array(
        build_correction(home_group, away_group, "home_win"),
        build_correction(away_group, home_group, "away_win"),
    )
    return corrections.select("league", F.inline(group_corrections))


def _rename_club_columns(df: DataFrame, home_col: str, away_col: str) -> DataFrame:
    return df.withColumnsRenamed({home_col: "home_club", away_col: "away_club"})


def _build_bounded_odds_model(formula: OddsFormula) -> _GameModel:
    return _GameModel(
        lambda share, features: bounded_home_chance(
            raw_home_chance(share, features["form"], formula), features["factor"]
        ),
        lambda share, features: bounded_away_chance(
            raw_away_chance(share, features["form"], formula), features["factor"]
        ),
        with_bounded_draw,
    )


def _with_team_features(league_teams: DataFrame, book: OddsBook) -> DataFrame:
    """Return the ``club`` and bounded-odds features (``traits``) per league and team name."""
    # Lower factors all give the same minimum probabilities; clipping them keeps histograms small.
    factor = F.greatest("form_factor", F.lit(-1 - HOME_FACTOR_BONUS))
    return skew_safe_join(
        league_teams, book.forms.toDF("resolved_name", "form"), "resolved_name"
    ).select(
        "league",
        "team_name",
        F.col("resolved_name").alias("club"),
        F.struct(F.zeroifnull("form").alias("form"), factor.alias("factor")).alias(
            "traits"
        ),
    )


def _build_projected_standings(expected_results: DataFrame) -> DataFrame:
    """Build league standings from each team's ``games`` and expected ``wins`` and ``draws``."""
    wins = F.col("wins")
    draws = F.col("draws")
    goals = expected_goals()
    losses = F.col("games") - wins - draws
    stats = {
        "played": F.col("games").cast("int"),
        "wins": wins,
        "draws": draws,
        "losses": losses,
        "goals_for": wins * goals.winner + draws * goals.draw + losses * goals.loser,
        "goals_against": wins * goals.loser
        + draws * goals.draw
        + losses * goals.winner,
        "points": league_points(),
    }
    standings = expected_results.withColumns(stats).select(
        "league", "team_name", *stats
    )
    goal_diff = F.col("goals_for") - F.col("goals_against")
    sort_keys = [
        round_for_comparison("points", _RANK_DECIMALS),
        round_for_comparison(goal_diff, _RANK_DECIMALS),
    ]
    ranked = with_position(standings, ["league"], sort_keys, "team_name")
    return ranked.select("league", "team_name", F.col("position").cast("int"), *stats)


def project_full_season(league_teams: DataFrame, book: OddsBook) -> DataFrame:
    """Project ranked standings for a full, unplayed season using the bounded odds.

    ``league_teams`` has one row per ``league`` and ``team_name``, with the team's ``form_factor``
    and its ``resolved_name``, the lookup key into ``book``.
    """
    teams = materialize(_with_team_features(league_teams, book))
    team_groups = materialize(
        teams.groupBy(*_TEAM_GROUP_KEY).agg(F.count("*").alias("teams"))
    )
    h2h_records = _rename_club_columns(book.records, *SIDE_NAMES)
    expected_results = _compute_expected_results(
        team_groups, h2h_records, _build_bounded_odds_model(book.formula)
    )
    return _build_projected_standings(
        skew_safe_join(teams, expected_results, _TEAM_GROUP_KEY)
    )


def with_game_odds(
    schedule: DataFrame, league_teams: DataFrame, book: OddsBook
) -> DataFrame:
    """Return ``league``, ``home_team``, ``away_team`` and bounded odds for each scheduled game."""
    teams = materialize(_with_team_features(league_teams, book))
    games = schedule
    for side in ("home", "away"):
        side_features = teams.toDF(
            "league", f"{side}_team", f"{side}_club", f"{side}_traits"
        )
        games = skew_safe_join(
            games, side_features, ["league", f"{side}_team"], "inner"
        )
    games = skew_safe_join(
        games,
        _rename_club_columns(book.records, *SIDE_NAMES),
        ["home_club", "away_club"],
    )
    odds = _build_bounded_odds_model(book.formula).given_record(
        F.col("home_traits"), F.col("away_traits")
    )
    return games.select("league", "home_team", "away_team", *odds.columns())


def project_scheduled_season(
    league_teams: DataFrame, book: OddsBook, schedule: DataFrame
) -> DataFrame:
    """Like :func:`project_full_season`, for scheduled (``home_team``, ``away_team``) games only."""
    teams = league_teams.select("league", "team_name")
    win_probs = F.create_map("home_team", "home_win", "away_team", "away_win")
    expected_results = (
        with_game_odds(schedule, league_teams, book)
        .select("league", "draw", F.explode(win_probs).alias("team_name", "win"))
        .groupBy("league", "team_name")
        .agg(
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
            F.sum("draw").alias("draws"),
        )
    )
    return _build_projected_standings(
        teams.join(expected_results, ["league", "team_name"], "left").fillna(0)
    )


def project_rest_of_season(
    matches: DataFrame, season: str, formula: OddsFormula = DEFAULT_FORMULA
) -> DataFrame:
    """Rank each league's teams by current points plus expected points from their remaining games.

    Uses smoothed odds based on all of ``matches``, with negative draw probabilities clipped to 0.
    """
    model = _GameModel(
        lambda share, features: raw_home_chance(share, features["form"], formula),
        lambda share, features: raw_away_chance(share, features["form"], formula),
        lambda home, away: clip_negative_draw(smoothed_odds(home, away, formula)),
    )
    results = materialize(
        get_season_matches(matches, season)
        .filter(F.col("stage").isNotNull() & has_score())
        .select(F.col("league_id").alias("league"), *TEAM_ID_COLUMNS, *GOAL_COLUMNS)
    )
    current_points = (
        explode_appearances(results)
        .groupBy("league", "team_api_id")
        .agg(F.sum(points()).alias("points"))
    )
    team_groups = materialize(
        skew_safe_join(
            current_points, form_by_team(matches, formula.form_window), "team_api_id"
        ).select(
            "league",
            F.col("team_api_id").alias("club"),
            F.struct(F.zeroifnull("form").alias("form"), "points").alias("traits"),
            F.lit(1).cast("long").alias("teams"),
        )
    )
    h2h_records = _rename_club_columns(records_by_team(matches), *TEAM_ID_COLUMNS)
    played_games = _rename_club_columns(
        results.select("league", *TEAM_ID_COLUMNS).distinct(), *TEAM_ID_COLUMNS
    )
    expected_remaining_points = F.when(F.col("games") > 0, league_points()).otherwise(
        0.0
    )
    standings = _compute_expected_results(
        team_groups, h2h_records, model, played_games
    ).select(
        F.col("league").alias("league_id"),
        F.col("club").alias("team_api_id"),
        F.col("traits.points").alias("points"),
        F.col("games").alias("remaining"),
        (F.col("traits.points") + expected_remaining_points).alias("expected_points"),
    )
    sort_keys = [round_for_comparison("expected_points", _RANK_DECIMALS)]
    return with_position(standings, ["league_id"], sort_keys, "team_api_id").select(
        "league_id", "team_api_id", "position", "points", "remaining", "expected_points"
    )
