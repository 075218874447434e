"""Maintain the latest result per match as results are resubmitted or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators.matches import LOAD_ORDER, GOAL_COLUMNS, MATCH_KEY
from pitchframe.operators.relational import union_by_name
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    TIMESTAMP_NTZ,
    build_schema,
)
from pitchframe.workspace import materialize, scratch_scope

# A batch spans few days but arbitrary IDs, so stored keys lead with the day to enable pruning.
STORED_MATCH_KEY = ["match_day", *MATCH_KEY]
_SEEN_IDS_SCHEMA = build_schema(match_day=DATE, match_id=BIGINT)
_RESULT_SCHEMA = build_schema(
    match_day=DATE,
    match_date=TIMESTAMP_NTZ,
    home_team_api_id=BIGINT,
    away_team_api_id=BIGINT,
    match_id=BIGINT,
    home_team_goal=BIGINT,
    away_team_goal=BIGINT,
    entries=BIGINT,
    corrected=BOOLEAN,
    loaded_at=TIMESTAMP_NTZ,
)


def with_match_day(matches: DataFrame) -> DataFrame:
    """Add the ``match_day`` column required by ``STORED_MATCH_KEY``."""
    return matches.withColumn("match_day", F.col("match_date").cast("date"))


def _merge_match_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Aggregate individual entries and existing summaries into one summary per match."""
    goals = F.struct(*GOAL_COLUMNS)
    merged = partial_summaries.groupBy(*STORED_MATCH_KEY).agg(
        F.max(F.struct(*LOAD_ORDER, *GOAL_COLUMNS)).alias("latest"),
        F.sum("entries").alias("entries"),
        (F.bool_or("corrected") | (F.min(goals) != F.max(goals))).alias("corrected"),
    )
    return merged.select(*STORED_MATCH_KEY, "latest.*", "entries", "corrected")


class ResultStore:
    """Stores current results and tracks processed entry IDs to avoid double counting."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._results = KeyedTable(
            spark, f"{folder}/results", _RESULT_SCHEMA, STORED_MATCH_KEY
        )
        self._seen = KeyedTable(
            spark, f"{folder}/seen", _SEEN_IDS_SCHEMA, _SEEN_IDS_SCHEMA.names
        )

    @scratch_scope()
    def merge(self, matches: DataFrame) -> None:
        """Upsert valid matches. The merge is idempotent and independent of arrival order."""
        batch_id = self._results.next_batch()
        entries = with_match_day(matches).select(
            *STORED_MATCH_KEY, *LOAD_ORDER, *GOAL_COLUMNS
        )
        new_entries = materialize(self._seen.unseen(entries, before=batch_id))
        new_summaries = new_entries.withColumns(
            {"entries": F.lit(1), "corrected": F.lit(False)}
        )
        stored_summaries = self._results.rows_for(new_entries, before=batch_id)
        # Write the results last: until they are committed, the next merge reuses this batch ID.
        self._seen.upsert(new_entries, batch_id)
        self._results.upsert(
            _merge_match_summaries(union_by_name([stored_summaries, new_summaries])),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the latest entry per match with its ``entries`` count and ``corrected`` flag."""
        return self._results.read().drop("match_day", "loaded_at")
