"""Incrementally update the valuation table from landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.operators.relational import latest_per_key
from pitchframe.operators.valuations import VALUATION_ORDER
from pitchframe.sources.keyed_table import KeyedTable
from pitchframe.sources.landed_files import ARRIVAL_ORDER
from pitchframe.sources.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    INT,
    SCHEMAS,
    STRING,
    build_schema,
)

VALUATION_KEY = ["player_id", "date"]
# A valuation plus three source lineage columns, which are null for rows from the initial load.
VALUATION_LINEAGE_SCHEMA = StructType(
    [
        *SCHEMAS["player_valuations"],
        *build_schema(landed_at=TIMESTAMP_NTZ, file_id=BIGINT, record_no=INT),
    ]
)
_SCHEMA = StructType([*VALUATION_LINEAGE_SCHEMA, *build_schema(action=STRING)])


class ValuationStore:
    """Stores one valuation per player and date.

    Each row tracks its source record, so merges are idempotent and independent of file order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, VALUATION_KEY)

    def start_from(self, valuations: DataFrame) -> None:
        """Bootstrap a new store from valuations with non-null keys; no-op for an existing store."""
        if self._table.next_batch() == 0:
            valid_valuations = valuations.dropna(subset=VALUATION_KEY)
            latest_valuations = latest_per_key(
                valid_valuations, VALUATION_KEY, VALUATION_ORDER
            )
            self._table.upsert(
                latest_valuations.withColumn("action", F.lit("kept")).to(_SCHEMA), 0
            )

    def merge(self, records: DataFrame) -> None:
        """Upsert the latest accepted record per player and date, replacing the entire row."""
        batch_id = self._table.next_batch()
        in_initial_load = F.col("previous.action") != "inserted"
        changes = self._table.newer_rows(records, ARRIVAL_ORDER, before=batch_id)
        action = F.when(in_initial_load, "updated").otherwise("inserted")
        self._table.upsert(changes.withColumn("action", action), batch_id)

    def read(self) -> DataFrame:
        """Return the valuations; ``action`` marks each as kept, updated or inserted."""
        return self._table.read().drop(*ARRIVAL_ORDER)
