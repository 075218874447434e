"""Tests for the arithmetic invariants of actual and projected league standings."""

from collections import Counter
from datetime import datetime
from itertools import permutations, product, repeat

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.functions.scorelines import win_weights
from pitchframe.operators.finishing_odds import simulate_position_probabilities
from pitchframe.plans import sql, standings
from tests.awkward import build_response_body
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_dataset,
)

GAMES_SCHEMA = "league string, home_team string, away_team string, home_win double, away_win double"


def _make_match_row(match_id, *teams_and_goals):
    loaded_at = datetime(2024, 9, 1 + match_id)
    return (match_id, 7, "2024/2025", 1, "2024-09-01", *teams_and_goals, loaded_at)


def test_standings_deduplicate_corrected_scores_and_ignore_missing_scores(
    spark, tmp_path
):
    match_rows = [
        _make_match_row(1, 10, 20, 0, 0),
        _make_match_row(2, 10, 20, 2, 1),
        _make_match_row(3, 30, 10, None, 4),
    ]
    standings_df = standings.season_standings(
        spark, write_dataset(tmp_path, match_history=match_rows)
    )
    assert collect_sorted_rows(standings_df.drop("league_id", "season")) == [
        (10, 1, 1, 1, 0, 0, 2, 1, 1, 3),
        (20, 3, 1, 0, 0, 1, 1, 2, -1, 0),
        (30, 2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_projected_totals_reconcile_and_unmapped_teams_are_written(
    spark, awkward_dir, tmp_path
):
    projected = standings.project_standings(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    for _, league_pdf in projected.groupby("league"):
        assert sorted(league_pdf.position) == list(range(1, len(league_pdf) + 1))
        assert (league_pdf.played == 2 * (len(league_pdf) - 1)).all()
        assert league_pdf.wins.sum() == pytest.approx(league_pdf.losses.sum())
        assert league_pdf.goals_for.sum() == pytest.approx(
            league_pdf.goals_against.sum()
        )
        assert list(league_pdf.points) == pytest.approx(
            list(3 * league_pdf.wins + league_pdf.draws)
        )
    unmapped = {
        row.team_name
        for row in spark.read.parquet(f"{tmp_path}/unmapped_teams").collect()
    }
    assert "Nowhere" in unmapped and not unmapped & set(projected.team_name)


def test_two_round_robin_cycles_match_full_season_projection(spark, awkward_dir):
    full_season_df = standings.project_standings(spark, awkward_dir)
    size, league = max(
        (size, league)
        for league, size in full_season_df.groupBy("league").count().collect()
    )
    rounds = 2 * (size - 1 + size % 2)
    scheduled_df = standings.project_scheduled_standings(spark, awkward_dir, rounds)
    league_filter = F.col("league").isin(league, "Lone")
    assert_same_rows(
        scheduled_df.where(league_filter), full_season_df.where(league_filter)
    )


def test_projects_single_matchday_for_three_teams_without_history(spark, tmp_path):
    league_rows = [
        {"league": "L", "team_name": name} for name in ("Ash", "Birch", "Cedar", "Lost")
    ]
    teams = enumerate(["Ash", "Birch", "Cedar"])
    data_dir = write_dataset(tmp_path / "in", league_tables=league_rows, teams=teams)
    standings_df = standings.project_scheduled_standings(
        spark, data_dir, 1, str(tmp_path)
    )
    # Win probabilities are clamped to their lower bounds (0.2, 0.15), the draw to its upper bound (0.4).
    assert_same_rows(
        standings_df.select("position", "played", "wins", "draws", "points"),
        [
            (1, 1, 4 / 15, 8 / 15, 20 / 15),
            (2, 1, 3 / 15, 8 / 15, 17 / 15),
            (3, 0, 0.0, 0.0, 0.0),
        ],
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unmapped_teams")) == [
        ("L", "Lost")
    ]


def test_single_league_projection_matches_all_leagues_run(spark, awkward_dir):
    all_rows = (
        connect_duckdb(awkward_dir).sql(sql.build_query("project_standings")).fetchall()
    )
    ((league, _),) = Counter(row[0] for row in all_rows).most_common(1)
    single_league_df = standings.project_standings(spark, awkward_dir, league=league)
    assert_same_rows(single_league_df, [row for row in all_rows if row[0] == league])
    with pytest.raises(ValueError, match="no teams found"):
        standings.project_standings(spark, awkward_dir, league="No Such League")


def test_newer_pulls_update_forecast_and_stale_pulls_are_ignored(spark, tmp_path):
    def run_forecast(day, *names, **options):
        body = build_response_body(*({"team": {"name": name}} for name in names))
        data_dir = write_dataset(
            tmp_path / str(day),
            league_tables=[("L", 1, "Ash"), ("L", 2, "Birch"), ("M", 1, "Ash")],
            standings_pulls=[
                (day, day, datetime(2025, 3, day), 1, "l", "L", 200, body)
            ],
            teams=enumerate(["Ash", "Birch", "Cedar", "Elm"]),
        )
        df = standings.refresh_and_project_leagues(
            spark, data_dir, f"{tmp_path}/out", **options
        )
        return df.select(*df.columns[:3], "position", "points", "previous_points")

    # With no match history, one home game plus one away game yields 37/15 expected points.
    refreshed_rows = [
        ("L", "Ash", 20, 1, 74 / 15, 37 / 15),
        ("L", "Cedar", 20, 2, 74 / 15, None),
        ("L", "Elm", 20, 3, 74 / 15, None),
        ("L", "Lost", 20, None, None, None),
    ]
    unchanged_row = ("M", "Ash", None, 1, 0.0, 0.0)
    assert_same_rows(
        run_forecast(20, "Ash", "Cedar", "Elm", "Lost"),
        [*refreshed_rows, unchanged_row],
    )
    assert_same_rows(run_forecast(1, "Birch", league="L"), refreshed_rows)


def test_position_probabilities_approximate_exact_distribution(spark):
    strengths = {"a": 0.25, "b": 0.45, "c": 0.35}
    games = [
        ("L", h, a, strengths[h] + 0.1, strengths[a] - 0.1)
        for h, a in permutations("abc", 2)
    ]
    state_probs = {((0, 0),) * 3: 1.0}
    for _, home_team, away_team, home_win, away_win in games:
        margin_probs = Counter({0: 1 - home_win - away_win})
        for (winner_goals, loser_goals), weight in win_weights().items():
            margin_probs.update(
                {
                    winner_goals - loser_goals: home_win * weight,
                    loser_goals - winner_goals: away_win * weight,
                }
            )
        previous_probs = state_probs
        state_probs = Counter()
        for (state, probability), (margin, weight) in product(
            previous_probs.items(), margin_probs.items()
        ):
            next_state = dict(zip("abc", state))
            for team, goal_diff in ((home_team, margin), (away_team, -margin)):
                next_state[team] = (
                    next_state[team][0] + 3 * (goal_diff > 0) + (goal_diff == 0),
                    next_state[team][1] + goal_diff,
                )
            state_probs[tuple(next_state.values())] += probability * weight
    expected = Counter({("lone", 1): 1.0})
    for state, probability in state_probs.items():
        ranking = sorted(
            (-points, -goal_diff, team)
            for team, (points, goal_diff) in zip("abc", state)
        )
        expected.update(
            {
                (team, position): probability
                for position, (*_, team) in enumerate(ranking, 1)
            }
        )

    teams = create_df(
        spark, "league string, team_name string", [*product("L", "abc"), ("M", "lone")]
    )
    actual = simulate_position_probabilities(
        teams, create_df(spark, GAMES_SCHEMA, games)
    ).collect()
    assert {row[1:3]: row.probability for row in actual} == pytest.approx(
        dict(expected), abs=0.025
    )


@pytest.mark.parametrize("size", [34, 90])
def test_large_league_position_probabilities_approximate_per_game_monte_carlo(
    spark, size
):
    rng = np.random.default_rng(0)
    num_simulations = 4000
    strengths = np.r_[0.2, 0.17, rng.uniform(-0.05, 0.05, size - 2)]
    home_ids, away_ids = np.transpose(list(permutations(range(size), 2)))
    strength_diff = strengths[home_ids] - strengths[away_ids]
    home_win = 0.45 + strength_diff
    away_win = 0.3 - strength_diff
    weights = win_weights()
    margins = rng.choice(
        [winner_goals - loser_goals for winner_goals, loser_goals in weights],
        1000,
        p=list(weights.values()),
    )
    expected = np.zeros((size, size))
    for _ in range(num_simulations):
        samples = rng.random(len(home_ids))
        home_margins = rng.choice(margins, len(home_ids)) * (
            1 * (samples < home_win) - (samples >= 1 - away_win)
        )
        team_ids = np.r_[home_ids, away_ids]
        goal_diffs = np.r_[home_margins, -home_margins]
        rank_scores = np.bincount(
            team_ids, 10_000 * (3 * (goal_diffs > 0) + (goal_diffs == 0)) + goal_diffs
        )
        expected[np.argsort(-rank_scores, kind="stable"), np.arange(size)] += (
            1 / num_simulations
        )

    names = np.array([f"{team:02}" for team in range(size)])
    games = zip(repeat("L"), names[home_ids], names[away_ids], home_win, away_win)
    teams = create_df(spark, "league string, team_name string", product("L", names))
    actual = collect_sorted_rows(
        simulate_position_probabilities(teams, create_df(spark, GAMES_SCHEMA, games))
    )
    probabilities = [row[3] for row in sorted(actual)]
    assert np.abs(np.reshape(probabilities, (size, size)) - expected).max() < 0.03


def test_finishing_odds_sum_to_one_per_team_and_position(spark, awkward_dir):
    probabilities = standings.finishing_position_odds(spark, awkward_dir).toPandas()
    projected = (
        connect_duckdb(awkward_dir).sql(sql.build_query("project_standings")).df()
    )
    assert len(probabilities) == (projected.groupby("league").size() ** 2).sum()
    for column in ("team_name", "position"):
        sums = probabilities.groupby(["league", column]).probability.sum()
        assert set(sums.index) == set(zip(projected.league, projected[column]))
        assert (sums - 1).abs().max() < 1e-9
