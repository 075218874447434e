"""The player market report. Every table is computed from :func:`prepare_market_players`."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.dates import age_years, timestamp_literal, parse_instant
from pitchframe.functions.histories import largest_in_history
from pitchframe.functions.missing import nullify_nan, nullify_missing_text
from pitchframe.operators import statistics
from pitchframe.operators.relational import union_by_name, top_n
from pitchframe.settings import AS_OF

MARKET_VALUE_COLUMN = "market_value_in_eur"
TOP_COUNT = 10
HISTOGRAM_BINS = 50
CORRELATION_COLUMNS = ("age", "height_in_cm", MARKET_VALUE_COLUMN, "max_transfer_fee")
_LABEL_COLUMNS = ("name", "current_club_name", "sub_position", "country_of_citizenship")
REPORT_FIELDS = ("player_id", *_LABEL_COLUMNS, *CORRELATION_COLUMNS)


def prepare_market_players(profiles: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Return one row per player with the report fields, normalizing missing values to null.

    Rows for the same player must be exact duplicates. Only the columns a table uses are read and
    shuffled.
    """
    birth_date = parse_instant("date_of_birth")
    return profiles.select(
        "player_id",
        *(nullify_missing_text(name).alias(name) for name in _LABEL_COLUMNS),
        birth_date.alias("date_of_birth"),
        age_years(birth_date, timestamp_literal(as_of)).alias("age"),
        nullify_nan("height_in_cm").alias("height_in_cm"),
        MARKET_VALUE_COLUMN,
    ).dropDuplicates(["player_id"])


def with_report_fields(
    compressed_players: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Parse the date columns of compressed players and add ``age`` and ``max_transfer_fee``."""
    date_columns = ("date_of_birth", "contract_expiration_date")
    return compressed_players.withColumns(
        {name: parse_instant(name) for name in date_columns}
    ).withColumns(
        {
            "age": age_years("date_of_birth", timestamp_literal(as_of)),
            "max_transfer_fee": largest_in_history("transfer_fee_history"),
        }
    )


def _round_to_cents(amount: Column | str) -> Column:
    return F.bround(amount, 2)


def headline_figures(players: DataFrame) -> DataFrame:
    """Compute the player and club counts and the mean and maximum market value."""
    return players.agg(
        F.count("*").alias("total_players"),
        F.count_distinct("current_club_name").alias("unique_clubs"),
        F.avg(MARKET_VALUE_COLUMN).alias("avg_market_value"),
        F.max(MARKET_VALUE_COLUMN).alias("max_market_value"),
    )


def by_position(players: DataFrame) -> DataFrame:
    """Compute player and value counts and the mean and exact median market value per position."""
    summary = statistics.summarize_distribution(
        players, ["sub_position"], MARKET_VALUE_COLUMN, {"median": 0.5}
    )
    return summary.select(
        "sub_position",
        F.col("row_count").alias("player_count"),
        "value_count",
        _round_to_cents("mean").alias("mean_value"),
        _round_to_cents("median").alias("median_value"),
    )


def by_age(players: DataFrame) -> DataFrame:
    """Compute the player count and mean market value per age."""
    ages = players.filter(F.col("age").isNotNull()).groupBy("age")
    return ages.agg(
        F.count("*").alias("player_count"),
        F.avg(MARKET_VALUE_COLUMN).alias("mean_value"),
    )


def by_club(players: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of market values per club name."""
    clubs = players.filter(F.col("current_club_name").isNotNull()).groupBy(
        "current_club_name"
    )
    return clubs.agg(
        F.count(MARKET_VALUE_COLUMN).alias("value_count"),
        _round_to_cents(F.avg(MARKET_VALUE_COLUMN)).alias("mean_value"),
        F.zeroifnull(F.sum(MARKET_VALUE_COLUMN)).alias("total_value"),
    )


def value_histogram(players: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count players in equal-width market value bins."""
    return statistics.compute_histogram(
        players, MARKET_VALUE_COLUMN, bins, "player_count"
    )


def position_boxes(players: DataFrame) -> DataFrame:
    """Compute box plot statistics of market value per position."""
    return statistics.compute_box_plot_stats(
        players, ["sub_position"], MARKET_VALUE_COLUMN
    )


def age_value_points(players: DataFrame) -> DataFrame:
    """Count players at each distinct point of the age vs. market value chart."""
    return statistics.value_counts(
        players, ["age", MARKET_VALUE_COLUMN], "player_count"
    )


def correlations(players_with_fees: DataFrame) -> DataFrame:
    """Compute the correlation matrix of age, height, market value and highest recent fee."""
    return statistics.compute_correlation_matrix(players_with_fees, CORRELATION_COLUMNS)


def most_valuable(players: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top players by market value."""
    candidates = players.select(
        "player_id", "name", "current_club_name", MARKET_VALUE_COLUMN
    )
    return top_n(candidates, MARKET_VALUE_COLUMN, "player_id", count)


def richest_clubs(players: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top clubs by total market value."""
    totals = by_club(players).select("current_club_name", "total_value")
    return top_n(totals, "total_value", "current_club_name", count)


def commonest_citizenships(players: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top citizenships by player count."""
    counts = statistics.value_counts(
        players, ["country_of_citizenship"], "player_count"
    )
    return top_n(counts, "player_count", "country_of_citizenship", count)


def highest_fees(players_with_fees: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top players by highest recent transfer fee, excluding null names."""
    named_players = players_with_fees.filter(F.col("name").isNotNull())
    candidates = named_players.select("player_id", "name", "max_transfer_fee")
    return top_n(candidates, "max_transfer_fee", "player_id", count)


REPORTS = {
    "basic": headline_figures,
    "position": by_position,
    "age": by_age,
    "club": by_club,
    "top_value": most_valuable,
    "top_fee": highest_fees,
}
CHARTS = {
    "value_histogram": value_histogram,
    "position_boxes": position_boxes,
    "age_value_points": age_value_points,
    "top_clubs": richest_clubs,
    "top_nationalities": commonest_citizenships,
    "correlations": correlations,
}
# Maps each report to its item key expression and the source column of each metric.
_REPORT_METRICS = {
    "basic": (
        "'all'",
        {
            "total_players": "total_players",
            "unique_clubs": "unique_clubs",
            "mean": "avg_market_value",
            "max": "max_market_value",
        },
    ),
    "position": (
        "sub_position",
        {"mean": "mean_value", "median": "median_value", "count": "value_count"},
    ),
    "age": ("age", {"mean": "mean_value"}),
    "club": (
        "current_club_name",
        {"count": "value_count", "mean": "mean_value", "sum": "total_value"},
    ),
    "top_value": ("player_id", {"value": MARKET_VALUE_COLUMN}),
    "top_fee": ("player_id", {"fee": "max_transfer_fee"}),
}


def combine_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the ``REPORTS`` tables into one long table of report, item, metric and figure."""
    unpivoted_reports = []
    for report, (item_expr, metrics) in _REPORT_METRICS.items():
        map_entries = ", ".join(
            f"'{metric}', double({source})" for metric, source in metrics.items()
        )
        unpivoted_reports.append(
            reports[report].selectExpr(
                f"'{report}' AS report",
                f"string({item_expr}) AS item",
                f"explode(map({map_entries})) AS (metric, figure)",
            )
        )
    return union_by_name(unpivoted_reports)
