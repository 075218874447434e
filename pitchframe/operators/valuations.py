"""Player market trends derived from valuation and transfer history.

The windows here run over one row per day, year or age, so window partitions stay small even for
the players and clubs with the most records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.dates import age_years
from pitchframe.operators.market import MARKET_VALUE_COLUMN
from pitchframe.operators.players import deduplicate_transfers
from pitchframe.operators.relational import (
    skew_safe_join,
    latest_per_key,
    union_by_name,
)
from pitchframe.operators.statistics import QUARTILES, summarize_distribution

CLUB_ID = "current_club_id"
COMPETITION_ID = "player_club_domestic_competition_id"
# Sort order for a player's valuations; the last one takes precedence.
VALUATION_ORDER = ["date", MARKET_VALUE_COLUMN, CLUB_ID, COMPETITION_ID]
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Sketches keep 2**14 hashes: counts are exact below that, and within 0.8% (one sigma) above.
_SKETCH_LG_NOM_ENTRIES = 14


def _valuation_year() -> Column:
    return F.year("date").alias("valuation_year")


def get_latest_valuations(valuations: DataFrame) -> DataFrame:
    """Return each player's latest valuation row, without filling nulls from older rows."""
    return latest_per_key(
        valuations.dropna(subset="player_id"), ["player_id"], VALUATION_ORDER
    )


def compute_club_spells(valuations: DataFrame) -> DataFrame:
    """Group each player's consecutive valuations at a club into spells with first and last values."""
    valid = valuations.dropna(subset=["player_id", "date", CLUB_ID])
    daily = latest_per_key(valid, ["player_id", "date"], [MARKET_VALUE_COLUMN, CLUB_ID])
    player_window = Window.partitionBy("player_id").orderBy("date")
    club_changed = ~F.col(CLUB_ID).eqNullSafe(F.lag(CLUB_ID).over(player_window))
    spells = daily.withColumn("moved", club_changed).withColumn(
        "spell_no", F.count_if("moved").over(player_window).cast("int")
    )
    return spells.groupBy("player_id", "spell_no", CLUB_ID).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by(MARKET_VALUE_COLUMN, "date").alias("first_value"),
        F.max_by(MARKET_VALUE_COLUMN, "date").alias("last_value"),
        F.count("*").alias("valuation_count"),
    )


def join_valuations_as_of_transfer(
    transfers: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Join each transfer to the player's latest market value on or before the transfer date.

    This as-of join unions valuation and transfer dates and forward-fills values per player,
    instead of joining every transfer to every earlier valuation.
    """
    unique_transfers = deduplicate_transfers(
        transfers.dropna(subset=["player_id", "transfer_date"])
    )
    transfer_dates = transfers.select("player_id", F.col("transfer_date").alias("date"))
    events = union_by_name(
        [
            valuations.dropna(subset=MARKET_VALUE_COLUMN),
            transfer_dates.withColumn("moved", F.lit(True)),
        ]
    )
    events = events.dropna(subset=["player_id", "date"]).groupBy("player_id", "date")
    events = events.agg(
        F.max(MARKET_VALUE_COLUMN).alias(MARKET_VALUE_COLUMN),
        F.max("moved").alias("moved"),
    )

    player_window = Window.partitionBy("player_id").orderBy("date")
    valuation_date = F.when(F.col(MARKET_VALUE_COLUMN).isNotNull(), F.col("date"))
    filled = events.select(
        "player_id",
        F.col("date").alias("transfer_date"),
        F.max(valuation_date).over(player_window).alias("valuation_date"),
        F.last(MARKET_VALUE_COLUMN, ignorenulls=True)
        .over(player_window)
        .alias("market_value"),
        "moved",
    )
    return skew_safe_join(
        unique_transfers, filled.filter("moved"), ["player_id", "transfer_date"]
    ).select(
        "player_id",
        "transfer_date",
        "from_club_id",
        "to_club_id",
        "transfer_fee",
        "valuation_date",
        "market_value",
        F.try_divide("transfer_fee", "market_value").alias("fee_ratio"),
    )


def compute_transfer_balances(transfers: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures, spending and income per club and transfer season."""
    unique_transfers = deduplicate_transfers(transfers.dropna(subset="transfer_season"))
    club_by_side = F.create_map(F.lit(True), "to_club_id", F.lit(False), "from_club_id")
    club_transfers = unique_transfers.select(
        "*", F.explode(club_by_side).alias("buys", "club_id")
    )
    is_buyer = F.col("buys")
    fee = F.col("transfer_fee")
    balances = (
        club_transfers.dropna(subset="club_id")
        .groupBy("club_id", "transfer_season")
        .agg(
            F.count_if(is_buyer).alias("arrivals"),
            F.count_if(~is_buyer).alias("departures"),
            F.zeroifnull(F.sum(F.when(is_buyer, fee))).alias("spent"),
            F.zeroifnull(F.sum(F.when(~is_buyer, fee))).alias("received"),
        )
    )
    return balances.withColumn("net_spend", F.col("spent") - F.col("received"))


def compute_yearly_squad_values(valuations: DataFrame) -> DataFrame:
    """Sum players' last valuations of each year by club, and add the year-over-year change."""
    valid = valuations.dropna(
        subset=["player_id", "date", MARKET_VALUE_COLUMN, CLUB_ID]
    ).select("*", _valuation_year())
    year_end = latest_per_key(
        valid, ["player_id", "valuation_year"], ["date", MARKET_VALUE_COLUMN, CLUB_ID]
    )
    squads = year_end.groupBy(CLUB_ID, "valuation_year").agg(
        F.count("*").alias("player_count"),
        F.sum(MARKET_VALUE_COLUMN).alias("squad_value"),
    )
    prior_year_window = (
        Window.partitionBy(CLUB_ID).orderBy("valuation_year").rangeBetween(-1, -1)
    )
    change = F.col("squad_value") - F.max("squad_value").over(prior_year_window)
    return squads.withColumn("value_change", change)


def compute_value_curves(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Compute mean and exact median value by position and age at valuation, flagging peak ages."""
    valid = valuations.dropna(subset=["player_id", "date", MARKET_VALUE_COLUMN])
    daily = valid.groupBy("player_id", "date").agg(
        F.max(MARKET_VALUE_COLUMN).alias(MARKET_VALUE_COLUMN)
    )
    profiles = players.select("player_id", "sub_position", "date_of_birth")
    enriched = skew_safe_join(daily, profiles, "player_id", "inner")
    enriched = enriched.withColumn("age", age_years("date_of_birth", "date"))
    summary = summarize_distribution(
        enriched, ["sub_position", "age"], MARKET_VALUE_COLUMN, {"median": 0.5}
    )
    rank_window = Window.partitionBy("sub_position").orderBy(F.desc("median"), "age")
    return summary.select(
        "sub_position",
        "age",
        F.col("value_count").alias("valuation_count"),
        F.col("mean").alias("mean_value"),
        F.col("median").alias("median_value"),
        (F.row_number().over(rank_window) == 1).alias("is_peak"),
    )


def estimate_quartiles(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Estimate value quartiles per position and year using mergeable, bounded-size sketches."""
    positions = players.select("player_id", "sub_position").dropna()
    enriched = skew_safe_join(
        valuations.dropna(subset=["date", MARKET_VALUE_COLUMN]),
        positions,
        "player_id",
        "inner",
    )
    estimates = F.percentile_approx(
        MARKET_VALUE_COLUMN, list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return enriched.groupBy("sub_position", _valuation_year()).agg(
        F.count("*").alias("valuation_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def estimate_coverage(valuations: DataFrame, competitions: DataFrame) -> DataFrame:
    """Estimate distinct players, clubs and cumulative players valued per competition and year.

    Theta sketches are built in a single pass, and the cumulative count unions the yearly sketches.
    """
    valid = valuations.dropna(subset=["player_id", "date"])
    enriched = skew_safe_join(
        valid.withColumnRenamed(COMPETITION_ID, "competition_id"),
        competitions.select("competition_id", "country_name"),
        "competition_id",
        "inner",
    )
    yearly = enriched.groupBy("competition_id", _valuation_year(), "country_name").agg(
        F.count("*").alias("valuation_count"),
        F.theta_sketch_agg("player_id", _SKETCH_LG_NOM_ENTRIES).alias("players"),
        F.theta_sketch_agg(CLUB_ID, _SKETCH_LG_NOM_ENTRIES).alias("clubs"),
    )
    cumulative_window = Window.partitionBy("competition_id").orderBy("valuation_year")
    sketches = {
        "player_count": F.col("players"),
        "club_count": F.col("clubs"),
        "players_to_date": F.theta_union_agg("players", _SKETCH_LG_NOM_ENTRIES).over(
            cumulative_window
        ),
    }
    estimates = {
        name: F.theta_sketch_estimate(sketch) for name, sketch in sketches.items()
    }
    return yearly.withColumns(estimates).drop("players", "clubs")
