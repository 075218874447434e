"""JSON log of ingestion runs, with data freshness reporting."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pitchframe.functions.dates import days_and_hours_between, timestamp_literal
from pitchframe.operators.relational import union_by_name
from pitchframe.sources import folders
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import BIGINT, TIMESTAMP_NTZ, STRING, build_schema
from pitchframe.sources.standings_feed import is_successful_pull
from pitchframe.sources.tables import store_table
from pitchframe.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_ENTRY_SCHEMA = build_schema(
    run_id=BIGINT,
    last_update=TIMESTAMP_NTZ,
    status=STRING,
    leagues_updated=ArrayType(STRING),
    leagues_failed=ArrayType(STRING),
)


def _explode_league_outcomes(entries_df: DataFrame) -> DataFrame:
    """Explode log entries into one row per run and league, as :func:`summarize_runs` expects."""
    league_key = F.explode(F.concat("leagues_updated", "leagues_failed")).alias(
        "league_key"
    )
    exploded_df = entries_df.select(
        "*", F.col("last_update").alias("fetched_at"), league_key
    )
    return exploded_df.withColumn(
        "updated", F.array_contains("leagues_updated", F.col("league_key"))
    )


def summarize_runs(outcomes_df: DataFrame) -> DataFrame:
    """Return each ingestion run's last fetch time, status, and updated and failed leagues.

    A league counts as failed only if none of its pulls in the run succeeded.
    """
    leagues_df = outcomes_df.groupBy("run_id", "league_key").agg(
        F.max("fetched_at").alias("fetched_at"), F.bool_or("updated").alias("updated")
    )

    def collect_leagues(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("league_key"))))

    return leagues_df.groupBy("run_id").agg(
        F.max("fetched_at").alias("last_update"),
        F.when(F.bool_and("updated"), "success")
        .otherwise("incomplete")
        .alias("status"),
        collect_leagues(F.col("updated")).alias("leagues_updated"),
        collect_leagues(~F.col("updated")).alias("leagues_failed"),
    )


def staleness(updated_at: Column, as_of: datetime) -> list[Column]:
    """Return aggregates for the last update time and its age at ``as_of`` in whole days and hours."""
    last_update = F.max(updated_at)
    days, hours = days_and_hours_between(last_update, timestamp_literal(as_of))
    return [
        last_update.alias("last_update"),
        days.alias("days_since"),
        hours.alias("hours_since"),
    ]


class IngestionLog:
    """JSON-backed log with one entry per ingestion run."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark, self._folder = spark, log_dir
        # Reads skip corrupt records and files; record() detects, counts and quarantines them.
        options = {
            **_MICROSECOND_TIMESTAMP_OPTIONS,
            "mode": "DROPMALFORMED",
            "ignoreCorruptFiles": "true",
        }
        self._entries = KeyedTable(
            spark,
            log_dir,
            _ENTRY_SCHEMA,
            ["run_id"],
            file_format="json",
            file_options=options,
        )

    @scratch_scope()
    def record(self, responses_df: DataFrame) -> None:
        """Log new runs and merge late-arriving pulls into their existing run entries.

        The merge is idempotent and order-independent. Corrupt entries and files are listed in
        ``_quarantine`` so that their runs can be reprocessed.
        """
        batch_id = self._entries.next_batch()
        if batch_id and (corrupt_count := self.damage().count()):
            quarantine_path = f"{self._folder}/_quarantine/{batch_id}"
            store_table(self.damage(), quarantine_path)
            log.warning(
                "%d damaged entries or files of the log: see %s",
                corrupt_count,
                quarantine_path,
            )
        outcomes_df = responses_df.select(
            "run_id", "league_key", "fetched_at", is_successful_pull().alias("updated")
        )
        updates_df = summarize_runs(outcomes_df)
        if batch_id:
            outcomes_df = materialize(outcomes_df)
            logged_df = materialize(
                self._entries.rows_for(outcomes_df, before=batch_id)
            )
            updates_df = summarize_runs(
                union_by_name([outcomes_df, _explode_league_outcomes(logged_df)])
            ).subtract(logged_df)
        self._entries.upsert(updates_df, batch_id)

    def damage(self) -> DataFrame:
        """Return each corrupt entry's ``path`` and ``line``; ``line`` is null for unreadable files."""
        paths = [*map(folders.literal_path, self._entries.locations())]
        reader = self._spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        path_col = F.col("_metadata.file_path").alias("path")
        lines_df = reader.text(paths).select(path_col, F.col("value").alias("line"))
        files_df = reader.load(paths, "binaryFile").select(path_col)
        validation_schema = StructType(
            [*_ENTRY_SCHEMA, *build_schema(_corrupt_record=STRING)]
        )
        entry = F.from_json("line", validation_schema, _MICROSECOND_TIMESTAMP_OPTIONS)
        has_missing_field = F.greatest(
            *(entry[name].isNull() for name in _ENTRY_SCHEMA.names)
        )
        is_corrupt = has_missing_field | entry["_corrupt_record"].isNotNull()
        return files_df.join(lines_df, "path", "left").filter(is_corrupt)

    def read(self) -> DataFrame:
        """Return the valid log entries for all runs."""
        # Reference every field, or Spark's column pruning would hide corruption in unused ones.
        return self._entries.read().dropna()

    def describe(self, as_of: datetime) -> str:
        """Return a one-line summary of the last update and its age, or why it is unavailable."""
        if not self._entries.next_batch():
            return "there is no ingestion log yet"
        if not self.damage().isEmpty():
            return "the ingestion log is corrupt"
        last_update, days, hours = (
            self.read().agg(*staleness(F.col("last_update"), as_of)).first()
        )
        if last_update is None:
            return "the ingestion log is empty"
        return f"last update {last_update:%Y-%m-%d %H:%M:%S}, {days} days and {hours} hours ago"
