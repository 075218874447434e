"""Tests that small-league simulation matches the large-league path without a row per season."""

from itertools import permutations, product

from pitchframe.operators.finishing_odds import (
    _simulate_by_team,
    simulate_position_probabilities,
)
from tests.support import create_df, measured_work, collect_sorted_rows


def test_small_league_simulation_does_not_shuffle_season_rows(spark):
    team_names = ["Zeta", "alpha", "Öl", "🦊", "ﬁr"]
    teams_df = create_df(
        spark, "league string, team_name string", product("LM", team_names)
    )
    pairs = product("LM", enumerate(permutations(team_names, 2)))
    games_df = create_df(
        spark,
        "league string, home_team string, away_team string, home_win double, away_win double",
        [(league, *pair, n / 19, (1 - n / 19) / 2) for league, (n, pair) in pairs],
    )
    with measured_work(spark) as metrics:
        actual = collect_sorted_rows(
            simulate_position_probabilities(teams_df, games_df, seasons=1000, seed=7)
        )
    assert 0 < metrics["shuffled"] < 200
    sizes_df = create_df(spark, "league string, size int", product("LM", [5]))
    assert actual == collect_sorted_rows(
        _simulate_by_team(teams_df, games_df, sizes_df, seasons=1000, seed=7)
    )
