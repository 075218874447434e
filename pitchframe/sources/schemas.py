"""Schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
STRING = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "match_history": build_schema(
        match_id=BIGINT,
        league_id=BIGINT,
        season=STRING,
        stage=INT,
        date=STRING,
        home_team_api_id=BIGINT,
        away_team_api_id=BIGINT,
        home_team_goal=BIGINT,
        away_team_goal=BIGINT,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "teams": build_schema(team_api_id=BIGINT, team_long_name=STRING, league_id=BIGINT),
    "team_attributes": build_schema(
        attr_id=BIGINT,
        team_api_id=BIGINT,
        date=STRING,
        build_up_play_speed=INT,
        build_up_play_passing=INT,
        chance_creation_passing=INT,
        chance_creation_shooting=INT,
        defence_pressure=INT,
    ),
    "team_aliases": build_schema(alias_id=BIGINT, alias=STRING, target=STRING),
    "fixtures": build_schema(
        fixture_id=BIGINT,
        league=STRING,
        home_team=STRING,
        away_team=STRING,
        requested_at=TIMESTAMP_NTZ,
    ),
    "league_tables": build_schema(
        league=STRING,
        rank=INT,
        team_name=STRING,
        points=INT,
        played=INT,
        win=INT,
        draw=INT,
        lose=INT,
        goals_diff=INT,
        form=STRING,
        last_update=STRING,
    ),
    "standings_pulls": build_schema(
        pull_id=BIGINT,
        run_id=BIGINT,
        fetched_at=TIMESTAMP_NTZ,
        league_id=BIGINT,
        league_key=STRING,
        league=STRING,
        status_code=INT,
        body=STRING,
    ),
    "players": build_schema(
        player_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        name=STRING,
        last_season=BIGINT,
        current_club_id=BIGINT,
        player_code=STRING,
        country_of_birth=STRING,
        city_of_birth=STRING,
        country_of_citizenship=STRING,
        date_of_birth=STRING,
        sub_position=STRING,
        position=STRING,
        foot=STRING,
        height_in_cm=DOUBLE,
        contract_expiration_date=STRING,
        agent_name=STRING,
        image_url=STRING,
        url=STRING,
        current_club_domestic_competition_id=STRING,
        current_club_name=STRING,
        market_value_in_eur=BIGINT,
        highest_market_value_in_eur=BIGINT,
    ),
    "player_valuations": build_schema(
        player_id=BIGINT,
        date=DATE,
        market_value_in_eur=BIGINT,
        current_club_id=BIGINT,
        player_club_domestic_competition_id=STRING,
    ),
    "transfers": build_schema(
        player_id=BIGINT,
        transfer_date=DATE,
        transfer_season=STRING,
        from_club_id=BIGINT,
        to_club_id=BIGINT,
        from_club_name=STRING,
        to_club_name=STRING,
        transfer_fee=DOUBLE,
        market_value_in_eur=DOUBLE,
        player_name=STRING,
    ),
    "landed_files": build_schema(
        file_id=BIGINT, path=STRING, landed_at=TIMESTAMP_NTZ, content=STRING
    ),
    "competitions": build_schema(
        competition_id=STRING,
        competition_code=STRING,
        name=STRING,
        sub_type=STRING,
        type=STRING,
        country_id=BIGINT,
        country_name=STRING,
        domestic_league_code=STRING,
        confederation=STRING,
        url=STRING,
        is_major_national_league=BOOLEAN,
    ),
}
