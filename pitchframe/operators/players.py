"""Aggregate profiles, valuations and transfers into one row per player."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.histories import format_history, whole_euros
from pitchframe.functions.missing import nullify_nan
from pitchframe.operators.cleaning import blanks_to_null, prefix_collisions
from pitchframe.operators.relational import latest_per_key
from pitchframe.settings import HISTORY_LENGTH

PLAYER_KEY = "player_id"
# Table merge order, and the prefixes used to resolve column name collisions.
PLAYER_TABLES = ("player_valuations", "players", "transfers")
COLLISION_PREFIXES = {"players": "stats_", "transfers": "transfers_"}


def _collect_latest_rows(
    df: DataFrame, order: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    """Collect the ``order`` columns of each player's latest rows into a descending array."""
    valid_df = df.select(PLAYER_KEY, *order).filter(F.col(PLAYER_KEY).isNotNull())
    latest_df = latest_per_key(valid_df, [PLAYER_KEY], order, limit)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order)), asc=False)
    return latest_df.groupBy(PLAYER_KEY).agg(sorted_rows.alias(output_col))


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Drop exact duplicate transfers and replace NaN fees with null."""
    return transfers.distinct().withColumn("transfer_fee", nullify_nan("transfer_fee"))


def _collect_recent_transfers(transfers: DataFrame, limit: int) -> DataFrame:
    order = ["transfer_date", "transfer_fee"]
    return _collect_latest_rows(
        deduplicate_transfers(transfers), order, limit, "transfers"
    )


def get_max_recent_fees(transfers: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return ``max_transfer_fee`` over each player's latest transfers; null if any fee is null."""
    fees = F.col("transfers.transfer_fee")
    max_fee = F.when(F.forall(fees, F.isnotnull), F.array_max(fees))
    return _collect_recent_transfers(transfers, limit).select(
        PLAYER_KEY, max_fee.alias("max_transfer_fee")
    )


def build_recent_histories(
    valuations: DataFrame, transfers: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Build recent value, club and fee histories per player, aggregating each table separately."""
    order = ["date", "market_value_in_eur", "current_club_id"]
    latest_valuations = _collect_latest_rows(
        valuations.distinct(), order, limit, "valuations"
    )
    return latest_valuations.join(
        _collect_recent_transfers(transfers, limit), PLAYER_KEY, "full"
    ).select(
        PLAYER_KEY,
        format_history("valuations.market_value_in_eur").alias("market_value_history"),
        format_history("valuations.current_club_id").alias("current_club_id_history"),
        format_history("transfers.transfer_fee", whole_euros).alias(
            "transfer_fee_history"
        ),
    )


def _top_combinations(limit: int) -> Column:
    """Return the top ``limit`` combinations of ``valuations``, ``transfers`` and profile ``copies``.

    Combinations are sorted by valuation date, transfer date and the other fields, all descending.
    """

    def pair_with_transfers(valuation: Column) -> Column:
        return F.transform(
            "transfers",
            lambda transfer: F.struct(
                valuation["date"].alias("date"),
                transfer["transfer_date"].alias("transfer_date"),
                valuation.alias("valuation"),
                transfer.alias("transfer"),
            ),
        )

    sorted_pairs = F.sort_array(
        F.flatten(F.transform("valuations", pair_with_transfers)), asc=False
    )
    repeat_count = F.least("copies", F.lit(limit)).cast("int")
    repeated = F.transform(
        F.slice(sorted_pairs, 1, limit), lambda pair: F.array_repeat(pair, repeat_count)
    )
    return F.slice(F.flatten(repeated), 1, limit)


def aggregate_player_records(
    valuations: DataFrame,
    profiles: DataFrame,
    transfers: DataFrame,
    limit: int = HISTORY_LENGTH,
) -> DataFrame:
    """Aggregate all combinations of a player's valuations, profile and transfers into one row.

    The row holds the latest combination, plus club, position and fee histories over the latest
    ``limit`` combinations. Only the latest ``limit`` rows of each table can contribute, so the
    tables are filtered first to avoid the full Cartesian product. Profile rows for the same player
    must be exact duplicates.
    """
    tables = dict(
        zip(PLAYER_TABLES, map(blanks_to_null, (valuations, profiles, transfers)))
    )
    tables = prefix_collisions(tables, PLAYER_KEY, COLLISION_PREFIXES).values()
    valuations, profiles, transfers = tables
    valuation_cols, profile_cols, transfer_cols = (
        table.drop(PLAYER_KEY).columns for table in tables
    )

    deduplicated_profiles = profiles.groupBy(PLAYER_KEY).agg(
        F.first(F.struct(*profile_cols)).alias("profile"), F.count("*").alias("copies")
    )
    latest_transfers = _collect_latest_rows(
        transfers, _move_to_front("transfer_date", transfer_cols), limit, "transfers"
    )
    players = (
        _collect_latest_rows(
            valuations, _move_to_front("date", valuation_cols), limit, "valuations"
        )
        .join(latest_transfers, PLAYER_KEY)
        .join(deduplicated_profiles, PLAYER_KEY)
        .withColumn("combinations", _top_combinations(limit))
    )
    histories = {
        "current_club_id": format_history("combinations.valuation.current_club_id"),
        "position": format_history(
            F.array_repeat("profile.position", F.size("combinations"))
        ),
        "transfer_fee": format_history(
            "combinations.transfer.transfer_fee", whole_euros
        ),
    }
    latest_structs = (F.col("valuations")[0], F.col("profile"), F.col("transfers")[0])
    latest_cols = [
        struct_col[name].alias(name)
        for struct_col, names in zip(
            latest_structs, (valuation_cols, profile_cols, transfer_cols), strict=True
        )
        for name in names
        if name not in histories
    ]
    return players.select(
        PLAYER_KEY,
        *latest_cols,
        *(expr.alias(f"{name}_history") for name, expr in histories.items()),
    )


def _move_to_front(first_col: str, columns: Sequence[str]) -> list[str]:
    return [first_col, *(name for name in columns if name != first_col)]
