"""Current league standings, stored as one directory of CSV files with headers per league."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators.relational import (
    skew_safe_join,
    repartition_by_keys,
    union_by_name,
)
from pitchframe.sources import folders
from pitchframe.sources.csv_tables import csv_writer, read_csv
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    SCHEMAS,
    STRING,
    build_schema,
)
from pitchframe.sources.standings_feed import (
    get_latest_successful_pulls,
    explode_entries,
)

_SCHEMA = SCHEMAS["league_tables"]
_SOURCE_SCHEMA = build_schema(league=STRING, fetched_at=TIMESTAMP_NTZ, pull_id=BIGINT)
_ROWS_PER_FILE = 10_000


def _folder_name() -> Column:
    """Build a filesystem-safe partition name from a league slug and a hash for uniqueness."""
    slug = F.left(F.regexp_replace("league", "[^A-Za-z0-9]+", "_"), F.lit(60))
    return F.concat_ws("-", slug, F.md5("league"))


def _with_file_number(standings: DataFrame) -> DataFrame:
    """Salt oversized leagues across several files. Pulled standings are never that large."""
    file_counts = standings.groupBy("league").agg(
        F.ceil(F.count("*") / _ROWS_PER_FILE).alias("files")
    )
    # The input partition ID distinguishes duplicate rows and is stable across retries.
    salted = standings.withColumn(
        "salt", F.xxhash64(*_SCHEMA.names, F.spark_partition_id())
    )
    file_number = F.pmod("salt", "files").alias("file")
    return skew_safe_join(salted, file_counts, "league").select(
        *_SCHEMA.names, file_number
    )


class LeagueStore:
    """Stores standings in ``leagues``, overwritten per league, and lineage in ``league_pulls``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/leagues"
        self._sources = KeyedTable(
            spark, f"{folder}/league_pulls", _SOURCE_SCHEMA, ["league"]
        )

    def refresh(self, responses: DataFrame, initial_standings: DataFrame) -> None:
        """Overwrite each league whose latest successful pull to date is in ``responses``.

        Responses may be duplicated or out of order. Until the first refresh completes, the other
        leagues are bootstrapped from ``initial_standings``. Spark stages each partition directory
        and moves it into place as a unit, so no league is left partially written.
        """
        batch_id = self._sources.next_batch()
        candidate_pulls = get_latest_successful_pulls(responses, "league")
        newer_pulls = self._sources.newer_rows(
            candidate_pulls, ["fetched_at", "pull_id"], before=batch_id
        )
        self._sources.upsert(newer_pulls, batch_id)
        latest_pulls = candidate_pulls.join(
            self.sources(), ["league", "pull_id"], "left_semi"
        )
        standings = explode_entries(latest_pulls).select(
            *_SCHEMA.names, F.lit(0).alias("file")
        )
        if not folders.is_complete(self._spark, self._folder):
            bootstrap_rows = skew_safe_join(
                _with_file_number(initial_standings),
                latest_pulls.select("league"),
                "league",
                "anti",
            )
            standings = union_by_name([standings, bootstrap_rows])
        partitioned = repartition_by_keys(
            standings.withColumn("folder", _folder_name()), "folder", "file"
        ).drop("file")
        writer = csv_writer(
            partitioned.sortWithinPartitions("folder", "rank")
        ).partitionBy("folder")
        writer = writer.options(**folders.small_file_options(self._spark, self._folder))
        writer.option("partitionOverwriteMode", "dynamic").save(self._folder)
        folders.mark_complete(self._spark, self._folder)

    def sources(self) -> DataFrame:
        """Return the ``pull_id`` and ``fetched_at`` for each ``league`` overwritten by a pull."""
        return self._sources.read()

    def read(self) -> DataFrame:
        """Read all leagues into one DataFrame. Empty strings are read as null."""
        with folders.listing_in_batches(self._spark):
            return read_csv(self._spark, self._folder, _SCHEMA)
