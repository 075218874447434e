"""Streaming jobs that process match results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchframe.functions.results import (
    DRAW_POINTS,
    WIN_POINTS,
    league_points,
    recency_weighted_form,
)
from pitchframe.incremental.results import STORED_MATCH_KEY, with_match_day
from pitchframe.operators.form import recent_results
from pitchframe.operators.matches import (
    LOAD_ORDER,
    GOAL_COLUMNS,
    MATCH_ORDER,
    TEAM_ID_COLUMNS,
    explode_appearances,
    filter_valid_matches,
)
from pitchframe.operators.relational import union_by_name
from pitchframe.operators.standings import (
    LEAGUE_SEASON_KEY,
    TEAM_RECORD_COLUMNS,
    team_record_aggregates,
)
from pitchframe.settings import FORM_WINDOW
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP_NTZ,
    INT,
    STRING,
    build_schema,
)
from pitchframe.streaming.base import TableStream
from pitchframe.workspace import materialize


class LiveStandings(TableStream):
    """Maintains league standings, retracting a match's previous result when it is corrected."""

    _TEAM = [*LEAGUE_SEASON_KEY, "team_api_id"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        match_schema = build_schema(
            match_day=DATE,
            match_date=TIMESTAMP_NTZ,
            loaded_at=TIMESTAMP_NTZ,
            season=STRING,
            **dict.fromkeys(
                ["match_id", "league_id", *TEAM_ID_COLUMNS, *GOAL_COLUMNS], BIGINT
            ),
        )
        team_record_schema = build_schema(
            league_id=BIGINT,
            season=STRING,
            team_api_id=BIGINT,
            **dict.fromkeys(TEAM_RECORD_COLUMNS, BIGINT),
        )
        self._entries = KeyedTable(
            spark, f"{folder}/matches", match_schema, STORED_MATCH_KEY
        )
        self._records = KeyedTable(
            spark, f"{folder}/tables", team_record_schema, self._TEAM
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = with_match_day(filter_valid_matches(batch_df))
        updates_df = materialize(
            self._entries.newer_rows(matches_df, LOAD_ORDER, before=batch_id)
        )
        retractions_df = updates_df.dropna(subset="previous").select(
            "previous.*", F.lit(-1).alias("sign")
        )
        signed_df = union_by_name(
            [updates_df.withColumn("sign", F.lit(1)), retractions_df]
        )
        increments_df = (
            explode_appearances(signed_df)
            .groupBy(*self._TEAM)
            .agg(*team_record_aggregates(F.col("sign")))
        )
        self._entries.upsert(updates_df, batch_id)
        self._records.add(increments_df, batch_id)

    def read(self) -> DataFrame:
        return (
            self._records.read()
            .filter(F.col("played") > 0)
            .withColumn("points", league_points())
        )


class LiveForm(TableStream):
    """Maintains each team's form from its last ``window`` results, merging late data in match order."""

    def __init__(
        self, spark: SparkSession, folder: str, window: int = FORM_WINDOW
    ) -> None:
        super().__init__(folder)
        result_schema = build_schema(
            match_date=TIMESTAMP_NTZ, match_id=BIGINT, points=INT
        )
        team_schema = build_schema(team_api_id=BIGINT, recent=ArrayType(result_schema))
        self._teams = KeyedTable(spark, f"{folder}/teams", team_schema, ["team_api_id"])
        self._window = window

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        results_by_team = recent_results(
            filter_valid_matches(batch_df), self._window
        ).groupBy("team_api_id")
        incoming_results = F.collect_list(F.struct(*MATCH_ORDER, "points")).alias(
            "arrived"
        )
        incoming_df = materialize(results_by_team.agg(incoming_results))
        teams_df = incoming_df.join(
            self._teams.rows_for(incoming_df, before=batch_id), "team_api_id", "left"
        )
        merged_results = F.array_union("arrived", F.coalesce("recent", "arrived"))
        latest_results = F.slice(
            F.sort_array(merged_results, asc=False), 1, self._window
        )
        changed_df = teams_df.filter(~latest_results.eqNullSafe(F.col("recent")))
        self._teams.upsert(changed_df.withColumn("recent", latest_results), batch_id)

    def read(self) -> DataFrame:
        recent_points = F.col("recent.points")
        form = recency_weighted_form(
            [F.get(recent_points, index) for index in range(self._window)]
        )
        return self._teams.read().select(
            "team_api_id",
            F.array_join(F.transform(recent_points, _points_to_form_letter), "").alias(
                "form_letters"
            ),
            form.alias("form"),
            F.col("recent")[0]["match_date"].alias("last_match_date"),
        )


def _points_to_form_letter(points: Column) -> Column:
    return (
        F.when(points == WIN_POINTS, "W")
        .when(points == DRAW_POINTS, "D")
        .otherwise("L")
    )
