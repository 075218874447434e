"""Full refresh pipeline: ingestion, player cleaning and match features, written to one folder."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchframe.incremental.ingestion_log import IngestionLog
from pitchframe.operators.profiling import for_each_table, shape
from pitchframe.plans.ingestion import standings_refresh
from pitchframe.plans.matches import match_features
from pitchframe.plans.players import RAW_FOLDERS, consolidate_csv_tree, land_raw_tables
from pitchframe.sources import folders
from pitchframe.workspace import resolve_output_dir, run_concurrently

log = logging.getLogger(__name__)


def _land_missing_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Land any player export tables that are missing or partially written."""
    missing_tables = [
        name
        for name, path in RAW_FOLDERS.items()
        if not folders.has_data(spark, f"{folder}/raw/{path}")
    ]
    log.info("raw tables to land: %s", ", ".join(missing_tables) or "none")
    land_raw_tables(spark, data_dir, f"{folder}/raw", missing_tables)


def _ingest(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Land any missing player export tables and always refresh the standings."""
    standings, _ = run_concurrently(
        spark,
        lambda: standings_refresh(spark, data_dir, folder),
        lambda: _land_missing_tables(spark, data_dir, folder),
    )
    return standings


def _clean(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Consolidate the player tables, unless the output is already up to date with the raw tables."""
    _land_missing_tables(spark, data_dir, folder)
    table_dir = f"{folder}/players"
    completed_at = folders.get_completion_time(spark, table_dir)
    landed_at = [
        folders.get_completion_time(spark, f"{folder}/raw/{path}")
        for path in RAW_FOLDERS.values()
    ]
    if completed_at and completed_at >= max(filter(None, landed_at), default=0):
        log.info("cleaning is already finished")
        return spark.read.parquet(folders.literal_path(table_dir))
    return consolidate_csv_tree(spark, f"{folder}/raw", table_dir)


_STAGE_FUNCTIONS = {
    "ingestion": _ingest,
    "cleaning": _clean,
    "features": match_features,
}
STAGES = tuple(_STAGE_FUNCTIONS)


def run_stages(
    spark: SparkSession, data_dir: str, output_dir: str, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Run the selected stages in pipeline order and return the shape of each stage's output.

    An interrupted run can be resumed by rerunning with the same output directory.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(f"choose stages from {', '.join(STAGES)}")
    log.info(
        IngestionLog(spark, f"{output_dir}/ingestion_log").describe(datetime.now(UTC))
    )
    outputs = {
        stage: run(spark, data_dir, output_dir)
        for stage, run in _STAGE_FUNCTIONS.items()
        if stage in stages
    }
    return for_each_table(outputs, shape).withColumnRenamed("table_name", "stage")


def full_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full refresh in two passes: stop after cleaning, then resume to completion."""
    folder = resolve_output_dir(spark, output_dir)
    run_stages(spark, data_dir, folder, ["ingestion", "cleaning"])
    return run_stages(spark, data_dir, folder)
