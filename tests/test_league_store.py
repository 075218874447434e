"""Tests for the file count and file-listing overhead of league partitions."""

from pitchframe.incremental.league_store import LeagueStore
from pitchframe.sources.standings_feed import parse_responses
from tests.support import create_df, measured_work


def test_league_partition_has_one_file_and_no_dedicated_listing_task(spark, tmp_path):
    num_leagues = 40 + 8 * spark.sparkContext.defaultParallelism
    rows = [{"league": f"League {i}", "team_name": "Ash"} for i in range(num_leagues)]
    store = LeagueStore(spark, str(tmp_path))
    empty_pulls_df = create_df(spark, "standings_pulls", [])
    store.refresh(
        parse_responses(empty_pulls_df), create_df(spark, "league_tables", rows)
    )
    original_conf = spark.conf.getAll
    with measured_work(spark) as metrics:
        leagues_df = store.read()
    assert 0 < metrics["tasks"] < num_leagues / 2
    assert leagues_df.count() == len(list(tmp_path.glob("leagues/*/*"))) == num_leagues
    assert spark.conf.getAll == original_conf
