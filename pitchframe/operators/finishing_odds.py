"""Monte Carlo estimates of each team's finishing position probabilities, using hash-based sampling.

A simulated result is a function of the two team names and the season number. Both teams therefore
get the same result without a shuffle, and runs are reproducible on any cluster.

Each small league is simulated, ranked and aggregated as one group, without a row per season.

Simulating all n^2 games of a very large league in every season would cost thousands of times the
output size. Instead, about ``2 * _SMALL_LEAGUE_SIZE`` games per team are simulated individually.
The remaining games are approximated by one normal variable with their exact mean and variance.
"""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.functions.results import DRAW_POINTS, WIN_POINTS
from pitchframe.functions.scorelines import expected_goals, win_weights
from pitchframe.kernels.seasons import count_finishing_positions
from pitchframe.operators.relational import (
    skew_safe_join,
    repartition_by_keys,
    union_by_name,
)
from pitchframe.settings import SEED
from pitchframe.workspace import materialize_with_metrics

# Keeps the standard error of each probability at or below 0.008.
SEASONS = 4000
# In leagues with at most this many teams, every game is simulated individually.
_SMALL_LEAGUE_SIZE = 32
_TEAM = ["league", "team_name"]
_TEAM_COLUMNS = ["home_team", "away_team"]
_PROBABILITY_COLUMNS = ["home_win", "away_win"]


def _margin_thresholds() -> list[float]:
    """Return CDF lower bounds for winning margins of 1, 2, ... goals, from the scoreline weights."""
    weights = Counter()
    for (winner_goals, loser_goals), weight in win_weights().items():
        weights[winner_goals - loser_goals] += weight
    return list(
        accumulate((weights[margin] for margin in range(1, max(weights))), initial=0.0)
    )


def _winning_margin(sample: Column) -> Column:
    """Map a uniform sample to a winning margin."""
    return sum((sample >= threshold).cast("int") for threshold in _margin_thresholds())


def _game_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "league", "home_team", "away_team")


def _build_season_components(
    teams: DataFrame, games: DataFrame, seed: int
) -> DataFrame:
    """Return, per team, a row per individually simulated game and one with the moments of the rest."""
    game_hash = _game_hash(seed).alias("game")
    sides = F.explode(F.create_map("home_team", F.lit(1), "away_team", F.lit(-1)))
    appearances = games.select("*", game_hash, sides.alias("team_name", "side"))
    is_single = F.pmod("game", "size") < _SMALL_LEAGUE_SIZE
    single_game = F.when(
        is_single, F.struct("game", "side", "home_win", "away_win")
    ).alias("single")

    decisive_prob = F.col("home_win") + F.col("away_win")
    expected_result = F.col("side") * (F.col("home_win") - F.col("away_win"))
    win_prob = (decisive_prob + expected_result) / 2
    draw_prob = 1 - decisive_prob
    expected_points = WIN_POINTS * win_prob + DRAW_POINTS * draw_prob
    moments = {
        "points_mean": expected_points,
        "points_variance": WIN_POINTS**2 * win_prob
        + DRAW_POINTS**2 * draw_prob
        - expected_points**2,
        "result_mean": expected_result,
        "result_variance": decisive_prob - expected_result**2,
    }
    # Union with the team rows to retain teams that have no games.
    components = union_by_name([appearances, teams]).groupBy(*_TEAM, single_game)
    return components.agg(
        *(F.zeroifnull(F.sum(term)).alias(name) for name, term in moments.items())
    )


def _simulate_season_totals(
    components: DataFrame, seasons: int, seed: int
) -> DataFrame:
    """Simulate each team's ``points`` and ``goal_diff`` per ``season`` within its own partition."""
    single_game = F.col("single")
    hash_bits = F.xxhash64("single.game", "season")
    sample = F.shiftrightunsigned(hash_bits, 32) / 2**32
    is_home_win = sample < single_game["home_win"]
    is_away_win = sample >= 1 - single_game["away_win"]
    result = single_game["side"] * (is_home_win.cast("int") - is_away_win.cast("int"))
    margin = _winning_margin(hash_bits.bitwiseAND(2**32 - 1) / 2**32)
    points = F.when(result > 0, WIN_POINTS).when(result == 0, DRAW_POINTS).otherwise(0)

    u1, u2 = (
        deterministic_uniform(F.struct(*_TEAM, "season"), seed + offset)
        for offset in (1, 2)
    )
    normal = F.sqrt(-2 * F.log1p(-u1)) * F.cos(math.tau * u2)

    def sum_metric(game_value: Column, metric: str, scale: float = 1) -> Column:
        remainder = F.col(f"{metric}_mean") + normal * F.sqrt(
            F.abs(f"{metric}_variance")
        )
        return F.sum(
            F.when(single_game.isNull(), F.rint(scale * remainder)).otherwise(
                game_value
            )
        )

    goals = expected_goals()
    season_numbers = F.explode(F.sequence(F.lit(1), F.lit(seasons)))
    exploded = repartition_by_keys(components, *_TEAM).withColumn(
        "season", season_numbers
    )
    return exploded.groupBy(*_TEAM, "season").agg(
        sum_metric(points, "points").alias("points"),
        sum_metric(result * margin, "result", goals.winner - goals.loser).alias(
            "goal_diff"
        ),
    )


def simulate_position_probabilities(
    teams: DataFrame, games: DataFrame, seasons: int = SEASONS, seed: int = SEED
) -> DataFrame:
    """Estimate the ``probability`` of each final ``position`` per ``league`` and ``team_name``.

    ``games`` contains ``league``, ``home_team``, ``away_team`` and the win probabilities. Teams are
    ranked by points, then goal difference, then name.
    """
    if seasons < 1:
        raise ValueError("at least one season must be drawn")
    teams = teams.select(_TEAM)
    league_sizes = teams.groupBy("league").agg(F.count("*").cast("int").alias("size"))
    large_leagues = league_sizes.filter(F.col("size") > _SMALL_LEAGUE_SIZE)
    large_leagues, metrics = materialize_with_metrics(
        large_leagues, leagues=F.count("*")
    )
    if not metrics["leagues"]:
        return _simulate_by_league(teams, games, seasons, seed)
    small_inputs = [
        skew_safe_join(df, large_leagues, "league", "left_anti")
        for df in (teams, games)
    ]
    small_results = _simulate_by_league(*small_inputs, seasons, seed)
    return union_by_name(
        [small_results, _simulate_by_team(teams, games, large_leagues, seasons, seed)]
    )


def _simulate_by_league(
    teams: DataFrame, games: DataFrame, seasons: int, seed: int
) -> DataFrame:
    """Simulate small leagues. Only teams and games are shuffled, regardless of the season count."""
    thresholds = _margin_thresholds()
    points = (WIN_POINTS, DRAW_POINTS)

    def simulate_league(league: pa.Table) -> pa.Table:
        names = sorted(league["team_name"].drop_null().to_pylist())
        size = len(names)
        team_index = {name: index for index, name in enumerate(names)}
        league_games = league.filter(league["game"].is_valid())
        side_indices = (
            [team_index[name] for name in league_games[column].to_pylist()]
            for column in _TEAM_COLUMNS
        )
        game_arrays = [
            league_games["game"].to_numpy(),
            *side_indices,
            *(league_games[column].to_numpy() for column in _PROBABILITY_COLUMNS),
        ]
        return pa.table(
            {
                "league": pa.repeat(league["league"][0], size**2),
                "team_name": [name for name in names for _ in names],
                "position": np.tile(np.arange(1, size + 1, dtype=np.int32), size),
                "probability": count_finishing_positions(
                    size, game_arrays, seasons, thresholds, points
                )
                / seasons,
            }
        )

    hashed_games = games.select(
        "league",
        *_TEAM_COLUMNS,
        *_PROBABILITY_COLUMNS,
        F.xxhash64(_game_hash(seed)).alias("game"),
    )
    leagues = repartition_by_keys(
        union_by_name([teams, hashed_games]), "league"
    ).groupBy("league")
    return leagues.applyInArrow(
        simulate_league,
        "league string, team_name string, position int, probability double",
    )


def _simulate_by_team(
    teams: DataFrame, games: DataFrame, league_sizes: DataFrame, seasons: int, seed: int
) -> DataFrame:
    """Simulate the leagues in ``league_sizes``, distributing the work by team and season."""
    teams = skew_safe_join(teams, league_sizes, "league", "left_semi")
    components = _build_season_components(
        teams, skew_safe_join(games, league_sizes, "league", "inner"), seed
    )
    totals = _simulate_season_totals(components, seasons, seed)
    order = [F.desc("points"), F.desc("goal_diff"), "team_name"]
    position = F.row_number().over(
        Window.partitionBy("league", "season").orderBy(*order)
    )
    position_counts = (
        totals.withColumn("position", position).groupBy(*_TEAM, "position").count()
    )
    all_positions = F.explode(F.sequence(F.lit(1), "size")).alias("position")
    team_positions = skew_safe_join(teams, league_sizes, "league").select(
        *_TEAM, all_positions
    )
    return team_positions.join(position_counts, team_positions.columns, "left").select(
        *team_positions.columns, (F.zeroifnull("count") / seasons).alias("probability")
    )
