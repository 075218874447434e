"""Tests for team strength ratings against a direct solution of the linear system."""

import numpy as np
import pytest

from pitchframe.plans.inputs import read_matches
from pitchframe.plans.matches import team_strength_ratings
from tests.support import assert_same_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_ratings_match_linear_system_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = [
        "home_team_api_id",
        "away_team_api_id",
        "home_team_goal",
        "away_team_goal",
    ]
    results = read_matches(spark, data_dir).select(columns).dropna().collect()
    teams = sorted({team for result in results for team in result[:2]})
    matchup_counts = np.zeros((len(teams), len(teams)))
    scores = np.zeros(len(teams))
    for home, away, home_goals, away_goals in results:
        team_indices = [teams.index(home), teams.index(away)]
        matchup_counts[team_indices, team_indices[::-1]] += 1
        scores[team_indices] += (
            1 + np.sign([home_goals - away_goals, away_goals - home_goals])
        ) / 2
    games_played = matchup_counts.sum(axis=1)
    ratings = np.linalg.solve(np.diag(games_played) - matchup_counts / 2, scores / 2)
    expected = zip(
        teams,
        map(int, games_played),
        (scores / games_played).tolist(),
        ratings.tolist(),
    )
    assert_same_rows(team_strength_ratings(spark, data_dir), expected)
