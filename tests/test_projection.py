"""Tests for the shuffle volume and completeness of head-to-head joins in season projections."""

from pitchframe.operators.odds import OddsBook
from pitchframe.operators.projection import (
    project_full_season,
    project_scheduled_season,
)
from pitchframe.operators.schedule import build_double_round_robin
from tests.histories import generate_matches
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    measured_work,
    settings,
)

ENTRANT_SCHEMA = (
    "league string, team_name string, resolved_name string, form_factor double"
)


def _book(spark, num_matches, clubs):
    teams = create_df(spark, "teams", [(club, f"Club {club}") for club in range(clubs)])
    history = generate_matches(spark, num_matches, clubs)
    aliases = create_df(spark, "team_aliases", [])
    return OddsBook.from_history(history, teams, aliases).materialized()


def test_head_to_head_records_of_non_skewed_clubs_are_shuffled_twice(spark):
    odds_book = _book(spark, 60_000, clubs=200)
    entrant_rows = [
        (f"League {club // 4}", f"Team {club}", f"Club {club}", 0.0)
        for club in range(200)
    ]
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        assert (
            project_full_season(
                create_df(spark, ENTRANT_SCHEMA, entrant_rows), odds_book
            ).count()
            == 200
        )
    assert 0 < metrics["shuffled"] < 2.5 * odds_book.records.count()


def test_full_season_matches_scheduled_projection_with_skewed_clubs(spark):
    odds_book = _book(spark, 600, clubs=15)
    entrant_rows = [
        (f"League {league}", f"Team {i}", f"Club {club}", i / 10)
        for league in range(12)
        for i, club in enumerate([0, 0, 1, league + 2, league + 3])
    ]
    entrants = create_df(spark, ENTRANT_SCHEMA, entrant_rows)
    expected = project_scheduled_season(
        entrants, odds_book, build_double_round_robin(entrants)
    )
    assert_same_rows(project_full_season(entrants, odds_book), expected)
