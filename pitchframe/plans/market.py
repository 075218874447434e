"""Player market analytics jobs."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import market, valuations
from pitchframe.operators.names import resolve_names
from pitchframe.operators.players import (
    PLAYER_TABLES,
    aggregate_player_records,
    get_max_recent_fees,
)
from pitchframe.operators.profiling import materialize_and_profile
from pitchframe.operators.relational import skew_safe_join
from pitchframe.operators.standings import aggregate_points_by_name
from pitchframe.plans.inputs import read_matches, read_players
from pitchframe.plans.players import export_aggregated_players
from pitchframe.settings import AS_OF, CURRENT_SEASON
from pitchframe.sources.csv_tables import write_csv
from pitchframe.sources.tables import read_table, read_tables
from pitchframe.workspace import resolve_output_dir, run_concurrently


def _read_players_with_fees(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    fees = get_max_recent_fees(read_table(spark, data_dir, "transfers"))
    return read_players(spark, data_dir, as_of).join(fees, "player_id", "left")


def _read_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_valuations")


def player_market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    shards: int | None = None,
) -> DataFrame:
    """Aggregate player records, export them to ``compressed``, and run the market report on them.

    The number of exported files depends on the data size, unless ``shards`` is set.
    """
    output_path = resolve_output_dir(spark, output_dir)
    aggregated_players = aggregate_player_records(
        *read_tables(spark, data_dir, *PLAYER_TABLES)
    )
    exported = export_aggregated_players(
        aggregated_players, f"{output_path}/compressed", shards
    )
    return write_market_report(exported, output_path, as_of)


def write_market_report(
    aggregated_players: DataFrame, output_path: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the full market report from aggregated player records, and return all its metrics.

    The data ``profile`` and each table under ``reports`` and ``charts`` are overwritten as single
    CSV files with headers, except for the age and value points, which scale with the player count
    and are written in parallel. An entry is appended to ``run_log``. The tables are computed
    concurrently.
    """
    spark = aggregated_players.sparkSession
    started_at = datetime.now(UTC)
    enriched = market.with_report_fields(aggregated_players, as_of)
    players, profile = materialize_and_profile(enriched, market.REPORT_FIELDS)
    builders = {
        **{f"charts/{name}": build for name, build in market.CHARTS.items()},
        **{f"reports/{name}": build for name, build in market.REPORTS.items()},
        "profile": lambda _: profile,
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        num_files = None if name == "charts/age_value_points" else 1
        return name, write_csv(
            builders[name](players), f"{output_path}/{name}", files=num_files
        )

    write_tasks = [partial(write_table, name) for name in builders]
    written_tables = dict(
        run_concurrently(spark, *write_tasks, at_once=len(write_tasks))
    )
    log_entry = spark.range(0, 1, numPartitions=1).select(
        F.lit(started_at.isoformat()).alias("started_at"),
        F.lit((datetime.now(UTC) - started_at).total_seconds()).alias("seconds"),
        players.agg(F.count("*")).scalar().alias("players"),
        F.lit(sorted(written_tables)).alias("tables"),
    )
    log_entry.write.mode("append").json(f"{output_path}/run_log")
    return market.combine_report_metrics(
        {name: written_tables[f"reports/{name}"] for name in market.REPORTS}
    )


def market_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player and club counts, and the mean and maximum market value."""
    return market.headline_figures(read_players(spark, data_dir))


def position_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player count and the mean and median market value per position."""
    return market.by_position(read_players(spark, data_dir))


def value_by_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean market value by age."""
    return market.by_age(read_players(spark, data_dir, as_of))


def club_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sum of market values per club."""
    return market.by_club(read_players(spark, data_dir))


def market_value_histogram(
    spark: SparkSession, data_dir: str, bins: int = market.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of market values with equal-width bins."""
    return market.value_histogram(read_players(spark, data_dir), bins)


def position_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of market value per position."""
    return market.position_boxes(read_players(spark, data_dir))


def age_value_density(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the players at each point of the age vs. market value chart."""
    return market.age_value_points(read_players(spark, data_dir, as_of))


def player_correlations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Correlate age, height, market value and largest recent transfer fee across players."""
    return market.correlations(_read_players_with_fees(spark, data_dir, as_of))


def top_valuable_players(
    spark: SparkSession, data_dir: str, count: int = market.TOP_COUNT
) -> DataFrame:
    """Return the players with the highest market value."""
    return market.most_valuable(read_players(spark, data_dir), count)


def top_clubs_by_value(
    spark: SparkSession, data_dir: str, count: int = market.TOP_COUNT
) -> DataFrame:
    """Return the clubs with the highest total player value."""
    return market.richest_clubs(read_players(spark, data_dir), count)


def top_nationalities(
    spark: SparkSession, data_dir: str, count: int = market.TOP_COUNT
) -> DataFrame:
    """Return the most frequent citizenships among players."""
    return market.commonest_citizenships(read_players(spark, data_dir), count)


def top_transfers(
    spark: SparkSession, data_dir: str, count: int = market.TOP_COUNT
) -> DataFrame:
    """Return the players with the highest fee among their five most recent transfers."""
    return market.highest_fees(_read_players_with_fees(spark, data_dir), count)


def club_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrivals, departures, spending and income per club and transfer season."""
    return valuations.compute_transfer_balances(
        read_table(spark, data_dir, "transfers")
    )


def squad_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's total squad value per year and its year-over-year change."""
    return valuations.compute_yearly_squad_values(_read_valuations(spark, data_dir))


def position_age_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market value by age for each position from all valuations, and flag the peak."""
    return valuations.compute_value_curves(
        _read_valuations(spark, data_dir), read_players(spark, data_dir)
    )


def squad_value_vs_results(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Join clubs to the match database by name to compare squad value with points per game."""
    aliases, teams = read_tables(spark, data_dir, "team_aliases", "teams")
    clubs = market.by_club(read_players(spark, data_dir)).select(
        F.col("current_club_name").alias("name"),
        F.col("total_value").alias("squad_value"),
    )
    season_points = aggregate_points_by_name(
        read_matches(spark, data_dir).filter(F.col("season") == season), teams
    )
    season_points = season_points.withColumnRenamed("name", "resolved_name")
    return skew_safe_join(
        resolve_names(clubs, aliases, teams), season_points, "resolved_name"
    ).select(
        F.col("name").alias("current_club_name"),
        "resolved_name",
        "squad_value",
        F.zeroifnull("games").alias("games"),
        (F.col("points") / F.col("games")).alias("points_per_game"),
    )


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value quartiles per position and year over all valuations."""
    players = read_players(spark, data_dir)
    return valuations.estimate_quartiles(_read_valuations(spark, data_dir), players)


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players, clubs and cumulative players valued per competition and year."""
    competitions = read_table(spark, data_dir, "competitions")
    return valuations.estimate_coverage(_read_valuations(spark, data_dir), competitions)
