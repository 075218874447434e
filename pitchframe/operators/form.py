"""Current form: a recency-weighted score of each team's latest results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.results import points, recency_weighted_form
from pitchframe.operators.matches import MATCH_ORDER, explode_appearances
from pitchframe.operators.relational import latest_per_key
from pitchframe.settings import FORM_WINDOW


def recent_results(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Return each team's latest matches and ``points`` earned; ``recency`` 1 is the most recent."""
    results = explode_appearances(matches).select(
        "team_api_id", *MATCH_ORDER, points().alias("points")
    )
    return latest_per_key(results, ["team_api_id"], MATCH_ORDER, window_size, "recency")


def _form_aggregates(window_size: int) -> list[Column]:
    # Pivot by recency first so identical results give exactly the same value in any row order.
    points_by_recency = [
        F.max(F.when(F.col("recency") == rank, F.col("points")))
        for rank in range(1, window_size + 1)
    ]
    return [
        F.count("*").cast("int").alias("games"),
        recency_weighted_form(points_by_recency).alias("form"),
    ]


def form_by_team(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Compute ``games`` and ``form`` per ``team_api_id``."""
    return (
        recent_results(matches, window_size)
        .groupBy("team_api_id")
        .agg(*_form_aggregates(window_size))
    )


def form_by_name(
    matches: DataFrame, teams: DataFrame, window_size: int = FORM_WINDOW
) -> DataFrame:
    """Compute ``games`` and ``form`` per ``name``, across all team ids with that name.

    A name's latest matches are a subset of its ids' latest matches, so only those are joined. A
    match between two ids with the same name counts once, using the better result.
    """
    names = teams.select("team_api_id", F.col("team_long_name").alias("name"))
    named_results = recent_results(matches, window_size).join(
        names.dropna(), "team_api_id"
    )
    results = named_results.groupBy("name", *MATCH_ORDER).agg(
        F.max("points").alias("points")
    )
    latest_results = latest_per_key(
        results, ["name"], MATCH_ORDER, window_size, "recency"
    )
    return latest_results.groupBy("name").agg(*_form_aggregates(window_size))
