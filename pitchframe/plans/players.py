"""Jobs that consolidate the player tables and track player history."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.missing import NOT_AVAILABLE
from pitchframe.operators import cleaning, players, valuations
from pitchframe.operators.combinations import all_combinations, shape_of_combinations
from pitchframe.operators.market import with_report_fields
from pitchframe.operators.players import COLLISION_PREFIXES, PLAYER_KEY, PLAYER_TABLES
from pitchframe.operators.profiling import for_each_table, missing_values, shape
from pitchframe.operators.relational import union_by_name
from pitchframe.settings import AS_OF
from pitchframe.sources import landed_files
from pitchframe.sources.csv_tables import (
    find_csv_tables,
    read_csv,
    read_csv_tables,
    write_csv,
)
from pitchframe.sources.schemas import SCHEMAS
from pitchframe.sources.tables import read_table, read_tables, store_table, write_tables
from pitchframe.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    run_concurrently,
    repartition_for_parallelism,
)

log = logging.getLogger(__name__)

# Path of each player export table, relative to the raw CSV directory.
RAW_FOLDERS = {
    "player_valuations": "market/history/player_valuations",
    "players": "market/players",
    "transfers": "market/history/transfers",
    "competitions": "lookups/competitions",
}
EXPORT_SHARDS = 10
MAX_COLUMNS = 10_000


def _write_csv_with_count(
    rows: DataFrame, folder: str, compression: str = "none"
) -> DataFrame:
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    written_df = write_csv(observed_df, folder, compression=compression)
    log.info(
        "%s: %d rows, %d columns", folder, observation.get["rows"], len(rows.columns)
    )
    return written_df


def land_raw_tables(
    spark: SparkSession, data_dir: str, raw_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Write player export tables as CSV with headers and return DataFrames that read them back."""

    def land_table(name: str) -> tuple[str, DataFrame]:
        df = repartition_for_parallelism(read_table(spark, data_dir, name))
        return name, _write_csv_with_count(df, f"{raw_dir}/{RAW_FOLDERS[name]}")

    return dict(run_concurrently(spark, *(partial(land_table, name) for name in names)))


def consolidate_csv_tree(
    spark: SparkSession, raw_dir: str, table_dir: str
) -> DataFrame:
    """Join all CSV tables under ``raw_dir`` that have a ``player_id`` into one Parquet table.

    Raises ``ValueError`` before writing anything if no table has that column.
    """
    files = find_csv_tables(spark, raw_dir)
    tables = read_csv_tables(spark, files, SCHEMAS)
    keyed_tables = {}
    for name in dict.fromkeys(
        [*(name for name in PLAYER_TABLES if name in tables), *sorted(tables)]
    ):
        if PLAYER_KEY in tables[name].columns:
            keyed_tables[name] = cleaning.blanks_to_null(tables[name])
        else:
            log.info("skipping %s: it has no %s column", name, PLAYER_KEY)
    if not keyed_tables:
        raise ValueError(f"no CSV table under {raw_dir} has a {PLAYER_KEY} column")

    observation = Observation()
    renamed = cleaning.prefix_collisions(keyed_tables, PLAYER_KEY, COLLISION_PREFIXES)
    consolidated = store_table(
        cleaning.deduplicate_and_join(renamed, PLAYER_KEY, observation), table_dir
    )
    log.info("rows kept per table: %s", observation.get)
    files_used = sum(len(files[name]) for name in keyed_tables)
    _log_consolidation(sum(map(len, files.values())), files_used, consolidated)
    return consolidated


def _log_consolidation(files_seen: int, files_used: int, df: DataFrame) -> None:
    counts = (files_seen, files_used, df.count(), len(df.columns))
    log.info("%d files seen, %d files used, %d final rows, %d final columns", *counts)


def consolidate_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the player export tables into one wide table with one row per player.

    Lands the export as CSV files under ``raw`` and writes the result to ``players``.
    """
    folder = resolve_output_dir(spark, output_dir)
    land_raw_tables(spark, data_dir, f"{folder}/raw", RAW_FOLDERS)
    return consolidate_csv_tree(spark, f"{folder}/raw", f"{folder}/players")


def consolidate_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate externally supplied CSV files into the latest record per player and table.

    Returns one row per field, with string values. Writes the pivoted records to ``players``,
    invalid records to ``quarantine``, files without a ``player_id`` to ``skipped_files``, and
    per-table counts to ``record_counts``. If no file has a ``player_id``, logs a warning and
    writes nothing.
    """
    files = read_table(spark, data_dir, "landed_files")
    status = F.col("status")
    records, file_counts = materialize_with_metrics(
        landed_files.parse_keyed_records(files, PLAYER_KEY),
        used=F.count_if(status == "header"),
        skipped=F.count_if(status == "skipped"),
    )
    latest = materialize(landed_files.get_latest_records(records, PLAYER_KEY))
    if not file_counts["used"]:
        log.warning(
            "nothing is written, since no landed file has a %s column", PLAYER_KEY
        )
        return landed_files.unpivot_fields(latest, PLAYER_KEY)

    headers = landed_files.unpivot_fields(
        records.filter(status == "header"), PLAYER_KEY
    )
    columns = sorted(
        headers.select("table_name", "column_name").distinct().take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the files have over {MAX_COLUMNS} columns, too many for one table"
        )
    is_invalid = status.isin("bad_shape", "bad_key")
    valid_count = F.count_if(status == "ok")
    latest_count = F.count_if(status == "kept")
    by_table = union_by_name(
        [records, latest.withColumn("status", F.lit("kept"))]
    ).groupBy("table_name")
    outputs = write_tables(
        resolve_output_dir(spark, output_dir),
        players=cleaning.pivot_records(latest, PLAYER_KEY, columns),
        quarantine=records.filter(is_invalid).select(
            "path", "record_no", "status", "fields"
        ),
        skipped_files=records.filter(status == "skipped").select("file_id", "path"),
        record_counts=by_table.agg(
            (valid_count + F.count_if(is_invalid)).alias("read"),
            latest_count.alias("kept"),
            (valid_count - latest_count).alias("superseded"),
            F.count_if(is_invalid).alias("quarantined"),
        ),
    )
    _log_consolidation(
        file_counts["used"] + file_counts["skipped"],
        file_counts["used"],
        outputs["players"],
    )
    return landed_files.unpivot_fields(latest, PLAYER_KEY)


def combine_player_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export every combination of a player's valuations, profile and transfers to ``combined``.

    Each row repeats the profile, so the CSV files are compressed unless ``compression`` is "none".
    """
    folder = resolve_output_dir(spark, output_dir)
    raw_tables = land_raw_tables(spark, data_dir, f"{folder}/raw", PLAYER_TABLES)
    log.info(
        "renamed: %s",
        cleaning.collision_renames(raw_tables, PLAYER_KEY, COLLISION_PREFIXES),
    )
    tables = cleaning.prefix_collisions(
        raw_tables, PLAYER_KEY, COLLISION_PREFIXES
    ).values()
    combined = all_combinations(list(map(cleaning.blanks_to_null, tables)), PLAYER_KEY)
    return _write_csv_with_count(combined, f"{folder}/combined", compression)


def player_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each player table and the expected shape of their combined export."""
    tables = {name: read_table(spark, data_dir, name) for name in PLAYER_TABLES}
    combined_shape = shape_of_combinations(list(tables.values()), PLAYER_KEY)
    return for_each_table(tables, shape).union(
        combined_shape.select(F.lit("combined"), "*")
    )


def export_aggregated_players(
    aggregated: DataFrame, folder: str, shards: int | None = None
) -> DataFrame:
    """Write CSV shards with headers and ``N/A`` for missing values, and read them back typed.

    If ``shards`` is not set, each task writes its own output. The returned DataFrame also treats
    literal ``N/A`` strings from the input as null.
    """
    write_csv(cleaning.format_missing_values(aggregated), folder, files=shards)
    return read_csv(
        aggregated.sparkSession, folder, aggregated.schema, missing=NOT_AVAILABLE
    )


def compress_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = EXPORT_SHARDS,
) -> DataFrame:
    """Aggregate to one row per player: latest values and the last five clubs, positions and fees.

    Writes the ``compressed`` export and ``missing_values``, counted before they are filled.
    """
    folder = resolve_output_dir(spark, output_dir)
    aggregated = materialize(
        players.aggregate_player_records(*read_tables(spark, data_dir, *PLAYER_TABLES))
    )
    run_concurrently(
        spark,
        lambda: write_csv(missing_values(aggregated), f"{folder}/missing_values"),
        lambda: export_aggregated_players(aggregated, f"{folder}/compressed", shards),
    )
    return aggregated


def player_report_base(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each player's birth and contract expiration timestamps, age and highest recent fee."""
    aggregated = players.aggregate_player_records(
        *read_tables(spark, data_dir, *PLAYER_TABLES)
    )
    return with_report_fields(aggregated, as_of).select(
        PLAYER_KEY,
        "date_of_birth",
        "contract_expiration_date",
        "age",
        "max_transfer_fee",
    )


def latest_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest valuation, with all fields taken from the same record."""
    return valuations.get_latest_valuations(
        read_table(spark, data_dir, "player_valuations")
    )


def recent_player_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's last five values, clubs and fees, without duplicates from join fan-out."""
    return players.build_recent_histories(
        *read_tables(spark, data_dir, "player_valuations", "transfers")
    )


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's continuous spells at a club, with start and end market values."""
    return valuations.compute_club_spells(
        read_table(spark, data_dir, "player_valuations")
    )


def transfer_fee_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transfer fee with the player's market value as of the transfer date."""
    tables = read_tables(spark, data_dir, "transfers", "player_valuations")
    return valuations.join_valuations_as_of_transfer(*tables)
