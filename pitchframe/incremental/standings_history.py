"""SCD Type 2 history of each team's rank, points and games played."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators.timeline import Timeline
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import BIGINT, TIMESTAMP_NTZ, INT, STRING, build_schema
from pitchframe.sources.standings_feed import (
    get_successful_pulls,
    explode_unique_team_entries,
)
from pitchframe.workspace import materialize, scratch_scope

_TEAM = ["league_id", "team_name"]
_PULL_ORDER = ["fetched_at", "pull_id"]
_TRACKED_COLUMNS = ["rank", "points", "played"]
_SNAPSHOT_SCHEMA = build_schema(
    league_id=BIGINT,
    team_name=STRING,
    fetched_at=TIMESTAMP_NTZ,
    pull_id=BIGINT,
    rank=INT,
    points=INT,
    played=INT,
)
_VERSION_SCHEMA = build_schema(
    league_id=BIGINT,
    team_name=STRING,
    version_no=INT,
    rank=INT,
    points=INT,
    played=INT,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)


def build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse a team's consecutive snapshots with equal tracked values into numbered versions."""
    timeline = Timeline(snapshots, _TEAM, _PULL_ORDER)
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    has_changed = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(timeline.window())
    )
    changes = timeline.look_back(
        {"changed": has_changed}, depth=1, reads=_TRACKED_COLUMNS
    ).filter("changed")
    numbered = Timeline.materialized(changes, _TEAM, _PULL_ORDER).numbered("version_no")
    version_starts = numbered.select(
        *_TEAM,
        F.col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
    )
    version_ends = version_starts.select(
        *_TEAM,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return version_starts.join(version_ends, [*_TEAM, "version_no"], "left")


class StandingsHistory:
    """Stores versions and their source snapshots, as a late-arriving pull can split a version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = KeyedTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, [*_TEAM, "version_no"]
        )
        self._sightings = KeyedTable(
            spark, f"{folder}/sightings", _SNAPSHOT_SCHEMA, [*_TEAM, "pull_id"]
        )

    @scratch_scope()
    def merge(self, responses: DataFrame) -> None:
        """Merge pulls, however late, and rebuild the history of only the affected teams.

        A new snapshot never reduces a team's version count, so upserts are sufficient.
        """
        batch_id = self._versions.next_batch()
        new_snapshots = self._sightings.upsert(
            explode_unique_team_entries(get_successful_pulls(responses)), batch_id
        )
        snapshots = materialize(
            self._sightings.rows_for(new_snapshots.select(_TEAM), before=batch_id + 1)
        )
        self._versions.upsert(build_scd2_versions(snapshots), batch_id)

    def read(self) -> DataFrame:
        """Return all versions; ``valid_to`` is null for a team's current version."""
        return self._versions.read()
