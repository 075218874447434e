"""Tests for round-robin schedules."""

from collections import defaultdict
from itertools import combinations

import pytest

from pitchframe.operators.schedule import build_round_robin
from pitchframe.operators.timeline import SLICE_ROWS_SETTING
from pitchframe.plans.standings import round_robin_schedule
from tests.support import connect_duckdb, create_df, collect_sorted_rows, settings

LEAGUE_MEMBERS = [
    (f"of {size}", f"team {n}") for size in (1, 2, 3, 6, 7, 20, 45) for n in range(size)
]


def _assert_valid_schedule(schedule, members):
    games = defaultdict(dict)
    for league, round_no, slot, home, away in schedule:
        assert slot not in games[league, round_no]
        games[league, round_no][slot] = (home, away)
    for league in {league for league, _ in members}:
        teams = {
            team
            for team_league, team in members
            if team_league == league and team is not None
        }
        cycle_length = len(teams) - 1 + len(teams) % 2
        for round_no in range(1, 39):
            pairings = games[league, round_no]
            round_teams = [team for pairing in pairings.values() for team in pairing]
            assert sorted(pairings) == list(range(1, len(teams) // 2 + 1))
            assert (
                len(set(round_teams)) == len(round_teams) and set(round_teams) <= teams
            )
            if round_no > cycle_length:
                previous_leg = games[league, round_no - cycle_length]
                assert pairings == {
                    slot: pairing[::-1] for slot, pairing in previous_leg.items()
                }
        matchups = [
            tuple(sorted(game))
            for n in range(cycle_length)
            for game in games[league, n + 1].values()
        ]
        assert len(set(matchups)) == len(matchups)
        assert cycle_length > 38 or set(matchups) == set(combinations(sorted(teams), 2))


def test_each_pair_plays_once_per_cycle_regardless_of_row_order(spark):
    schema = "league string, team_name string"
    schedule = collect_sorted_rows(
        build_round_robin(create_df(spark, schema, LEAGUE_MEMBERS))
    )
    _assert_valid_schedule(schedule, LEAGUE_MEMBERS)
    with settings(spark, {SLICE_ROWS_SETTING: 4}):
        dirty_df = create_df(
            spark, schema, [*LEAGUE_MEMBERS[::-1], *LEAGUE_MEMBERS[::3], ("of 2", None)]
        )
        assert collect_sorted_rows(build_round_robin(dirty_df)) == schedule


def test_schedule_is_valid_for_provider_leagues(spark, awkward_dir):
    members = (
        connect_duckdb(awkward_dir)
        .sql("SELECT league, team_name FROM league_tables")
        .fetchall()
    )
    _assert_valid_schedule(
        collect_sorted_rows(round_robin_schedule(spark, awkward_dir)), members
    )


@pytest.mark.parametrize("rounds", [0, 39])
def test_out_of_range_round_count_is_rejected(spark, awkward_dir, rounds):
    with pytest.raises(ValueError, match="between 1 and 38"):
        round_robin_schedule(spark, awkward_dir, rounds)
