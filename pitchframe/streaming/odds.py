"""Streaming job that scores odds requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pitchframe.operators.odds import OddsBook
from pitchframe.sources.schemas import BIGINT, DOUBLE, TIMESTAMP_NTZ, build_schema

_RESPONSE_SCHEMA = build_schema(
    fixture_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    home_win=DOUBLE,
    draw=DOUBLE,
    away_win=DOUBLE,
)


class OddsScoringStream:
    """Scores requests with a stream-static join to an odds book materialized once, not per batch.

    The job is stateless, and Spark's file sink appends each response exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, odds_book: OddsBook) -> None:
        self._spark = spark
        self.folder = folder
        self._book = odds_book.materialized()

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts the query."""
        responses_df = self._book.score(requests_df).select(_RESPONSE_SCHEMA.names)
        return responses_df.writeStream.format("parquet").options(
            path=f"{self.folder}/answers",
            checkpointLocation=f"{self.folder}/checkpoint",
        )

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        return self._spark.read.schema(_RESPONSE_SCHEMA).parquet(
            f"{self.folder}/answers"
        )
