"""Streaming job that processes landed valuation files."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.incremental.valuations import VALUATION_LINEAGE_SCHEMA, VALUATION_KEY
from pitchframe.operators.valuations import get_latest_valuations
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.landed_files import (
    ARRIVAL_ORDER,
    get_accepted_records,
    get_rejected_records,
    parse_valuation_records,
)
from pitchframe.streaming.base import TableStream
from pitchframe.workspace import materialize


class CurrentValuations(TableStream):
    """Maintains each player's latest valuation by date, breaking ties by latest arrival."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._players = KeyedTable(
            spark, f"{folder}/players", VALUATION_LINEAGE_SCHEMA, ["player_id"]
        )

    def start_from(self, valuations_df: DataFrame) -> None:
        """Bootstrap a new table from stored valuations. Do nothing if the table already exists."""
        if self._players.next_batch() == 0:
            latest_df = get_latest_valuations(
                valuations_df.dropna(subset=VALUATION_KEY)
            )
            self._players.upsert(latest_df.to(VALUATION_LINEAGE_SCHEMA), 0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(parse_valuation_records(batch_df))
        self.quarantine(get_rejected_records(records_df), batch_id)
        # Offset the batch ID because table batch 0 is reserved for the initial state.
        order_cols = ["date", *ARRIVAL_ORDER]
        table_batch_id = batch_id + 1
        updates_df = self._players.newer_rows(
            get_accepted_records(records_df), order_cols, before=table_batch_id
        )
        self._players.upsert(updates_df, table_batch_id)

    def read(self) -> DataFrame:
        return self._players.read().select(
            *VALUATION_KEY, "market_value_in_eur", "current_club_id", "file_id"
        )
