"""Streaming ingestion of Parquet files from an inbox directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pitchframe.incremental.batches import batch_number
from pitchframe.sources import folders

Consumer = Callable[[DataFrame], DataStreamWriter]


def read_inbox(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Recursively read a directory's Parquet files as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    return reader.parquet(folders.literal_path(folder), recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    source_df: DataFrame,
    key: str,
    arrival_col: str,
    folder: str,
    consumer: Consumer,
    batches: int,
) -> None:
    """Replay a stored table's undelivered rows through a streaming job in arrival order.

    Each run first delivers any batches that an interrupted run left in ``backlog``. It then splits
    rows whose ``key`` is not yet in ``inbox`` into new batches and moves them there one at a time.
    The query stops after each batch and resumes from its checkpoint, as it does under a scheduler.
    """
    spark = source_df.sparkSession
    backlog_dir = f"{folder}/backlog"
    inbox_dir = f"{folder}/inbox"
    folders.create(spark, inbox_dir)

    def process_inbox() -> None:
        run_available_now(consumer(read_inbox(spark, inbox_dir, source_df.schema)))

    def deliver_batches(run_id: str) -> bool:
        pending_dirs = folders.list_children(spark, f"{backlog_dir}/{run_id}")
        for batch_id in sorted(
            int(name.removeprefix("delivery=")) for name in pending_dirs
        ):
            folders.move(
                spark,
                f"{backlog_dir}/{run_id}/delivery={batch_id}",
                f"{inbox_dir}/{run_id}-{batch_id}",
            )
            process_inbox()
        return bool(pending_dirs)

    previous_runs = folders.list_children(spark, backlog_dir)
    undelivered_df = source_df
    if previous_runs:
        if folders.is_complete(spark, f"{backlog_dir}/{previous_runs[-1]}"):
            deliver_batches(previous_runs[-1])
        reader = spark.read.schema(source_df.schema).option("recursiveFileLookup", True)
        undelivered_df = source_df.join(
            reader.parquet(folders.literal_path(inbox_dir)), key, "left_anti"
        )

    run_id = f"{len(previous_runs):06d}"
    batched_df = undelivered_df.withColumn(
        "delivery", batch_number(undelivered_df, arrival_col, batches)
    )
    batched_df.write.partitionBy("delivery").parquet(f"{backlog_dir}/{run_id}")
    folders.mark_complete(spark, f"{backlog_dir}/{run_id}")
    if not deliver_batches(run_id):
        process_inbox()
