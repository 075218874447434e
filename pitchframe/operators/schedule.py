"""Round-robin schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.relational import skew_safe_join, repartition_by_keys
from pitchframe.operators.timeline import Timeline
from pitchframe.workspace import materialize

SEASON_ROUNDS = 38


def build_double_round_robin(league_teams: DataFrame) -> DataFrame:
    """Build a full season in which each distinct team in a ``league`` hosts every other team.

    Opponent indices are exploded per team, so a large league is not self-joined in a single task.
    """
    indexed_teams, league_sizes = _assign_team_slots(league_teams)
    home_teams = repartition_by_keys(
        skew_safe_join(indexed_teams, league_sizes, "league", "inner"), "league", "seat"
    )
    opponent_index = F.explode(
        F.array_remove(F.sequence(F.lit(1), "size"), F.col("seat"))
    )
    games = home_teams.select(
        "league", F.col("team_name").alias("home_team"), opponent_index.alias("seat")
    )
    away_teams = indexed_teams.withColumnRenamed("team_name", "away_team")
    return skew_safe_join(games, away_teams, ["league", "seat"]).drop("seat")


def _assign_team_slots(league_teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return teams indexed in name order (``seat``) and the ``size`` of leagues with 2+ teams."""
    teams = (
        league_teams.select("league", "team_name")
        .filter(F.col("team_name").isNotNull())
        .distinct()
    )
    indexed_teams = materialize(
        Timeline(teams, ["league"], ["team_name"]).numbered("seat")
    )
    return indexed_teams, indexed_teams.groupBy("league").agg(
        F.count("*").alias("size")
    ).filter(F.col("size") > 1)


def build_round_robin(
    league_teams: DataFrame, rounds: int = SEASON_ROUNDS
) -> DataFrame:
    """Pair the distinct ``team_name`` values of each ``league`` using the circle method.

    Teams are arranged around a circle in name order; with an even count, the last is fixed at the
    centre. In each round the pivot team plays the centre team, or has a bye if there is none, and
    the rest are paired symmetrically about the pivot. Each team's opponent is computed from its
    index, so the cost is linear in the schedule size. Home and away swap after each full rotation.
    """
    if not 1 <= rounds <= SEASON_ROUNDS:
        raise ValueError(f"rounds must lie between 1 and {SEASON_ROUNDS}, not {rounds}")
    indexed_teams, league_sizes = _assign_team_slots(league_teams)
    team_rounds = skew_safe_join(
        indexed_teams, league_sizes, "league", "inner"
    ).withColumn("round_no", F.explode(F.sequence(F.lit(1), F.lit(rounds))))

    team_index = F.col("seat")
    league_size = F.col("size")
    round_index = F.col("round_no") - 1
    circle_size = league_size - 1 + league_size % 2
    pivot = round_index % circle_size + 1
    distance = F.pmod(team_index - pivot, circle_size)
    is_fixed = team_index > circle_size
    is_pivot = team_index == pivot
    opponent_index = (
        F.when(is_fixed, pivot)
        .when(is_pivot, circle_size + 1)
        .otherwise(F.pmod(pivot - distance - 1, circle_size) + 1)
    )
    game_slot = F.when(is_fixed | is_pivot, league_size / 2).otherwise(
        F.least(distance, circle_size - distance)
    )
    venue_offset = F.when(is_fixed, pivot + 1).when(is_pivot, pivot).otherwise(distance)
    home_teams = team_rounds.filter(
        (venue_offset + F.floor(round_index / circle_size)) % 2 == 1
    ).select(
        "league",
        "round_no",
        game_slot.cast("int").alias("slot"),
        F.col("team_name").alias("home_team"),
        opponent_index.alias("seat"),
    )
    games = skew_safe_join(home_teams, indexed_teams, ["league", "seat"], "inner")
    return games.select(
        "league", "round_no", "slot", "home_team", F.col("team_name").alias("away_team")
    )
