"""Streaming jobs that process standings API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import BIGINT, DATE, TIMESTAMP_NTZ, STRING, build_schema
from pitchframe.sources.standings_feed import (
    ENTRIES_SCHEMA,
    get_failed_pulls,
    is_successful_pull,
    get_latest_successful_pulls,
    parse_responses,
    explode_entries,
)
from pitchframe.streaming.base import TableStream
from pitchframe.workspace import materialize


class CurrentStandings(TableStream):
    """Maintains each league's latest valid standings as one row, so they are replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        league_schema = build_schema(
            league_id=BIGINT,
            fetched_at=TIMESTAMP_NTZ,
            pull_id=BIGINT,
            entries=ENTRIES_SCHEMA,
        )
        self._leagues = KeyedTable(
            spark, f"{folder}/leagues", league_schema, ["league_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        responses_df = parse_responses(batch_df)
        self.quarantine(get_failed_pulls(responses_df), batch_id)
        latest_df = materialize(get_latest_successful_pulls(responses_df, "league_id"))
        updates_df = self._leagues.newer_rows(
            latest_df, ["fetched_at", "pull_id"], before=batch_id
        )
        self._leagues.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        standings_df = explode_entries(self._leagues.read()).drop(
            "fetched_at", "last_update"
        )
        leading_cols = ["league_id", "entry_no"]
        return standings_df.select(
            *leading_cols, *standings_df.drop(*leading_cols).columns
        )


class PullHealth(TableStream):
    """Maintains daily counts of successful, refused and unusable pulls, deduplicated by pull ID."""

    _COUNTS = ("pull_count", "good_count", "refused_count", "unusable_count")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        pull_schema = build_schema(pull_id=BIGINT, fetch_day=DATE, failure=STRING)
        daily_counts_schema = build_schema(
            fetch_day=DATE, **dict.fromkeys(self._COUNTS, BIGINT)
        )
        self._pulls = KeyedTable(spark, f"{folder}/pulls", pull_schema, ["pull_id"])
        self._days = KeyedTable(
            spark, f"{folder}/days", daily_counts_schema, ["fetch_day"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes_df = parse_responses(batch_df).select(
            "pull_id", F.col("fetched_at").cast("date").alias("fetch_day"), "failure"
        )
        new_pulls_df = self._pulls.unseen(
            materialize(outcomes_df.distinct()), before=batch_id
        )
        is_refused = F.col("failure") == "refused"
        conditions = zip(
            self._COUNTS,
            (F.lit(True), is_successful_pull(), is_refused, ~is_refused),
            strict=True,
        )
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions
        ]
        self._days.add(
            self._pulls.upsert(new_pulls_df, batch_id)
            .groupBy("fetch_day")
            .agg(*count_exprs),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._days.read()
