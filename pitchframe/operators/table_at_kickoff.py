"""Point-in-time league standings for the home and away teams at each match's kick-off.

A season of typical length is processed as a single group, accumulating its table in kick-off order.

Longer seasons are distributed across the cluster. Teams with equal points and goal difference form
a *tie group* (the ``level`` column). Each result moves a team between tie groups, so running sums
give the size of each group at every kick-off. Positions are derived from those counts, and the
number of tie groups stays small regardless of how many teams a league has.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.results import DRAW_POINTS, WIN_POINTS
from pitchframe.operators.matches import (
    GOAL_COLUMNS,
    MATCH_ORDER,
    TEAM_ID_COLUMNS,
    explode_appearances,
    pivot_appearances,
)
from pitchframe.operators.relational import skew_safe_join, union_by_name
from pitchframe.operators.standings import LEAGUE_SEASON_KEY, records
from pitchframe.operators.timeline import Timeline
from pitchframe.workspace import materialize, materialize_with_metrics

_RANKING_COLUMNS = ["points", "goal_diff"]
_TOTAL_COLUMNS = ["played", *_RANKING_COLUMNS]
_METRIC_COLUMNS = [*_TOTAL_COLUMNS, "position", "points_behind"]
_KICKOFF_KEY = [*LEAGUE_SEASON_KEY, "kickoff"]
_OUTPUT_COLUMNS = [
    "match_id",
    *(f"{side}_{name}" for side in ("home", "away") for name in _METRIC_COLUMNS),
]
# Maximum number of matches in a league season that is processed as a single group.
_SHORT_SEASON_THRESHOLD = 1_200


def compute_prematch_positions(
    matches: DataFrame, short_season: int = _SHORT_SEASON_THRESHOLD
) -> DataFrame:
    """Compute both teams' record, position and points behind the leader per match with a stage.

    Only strictly earlier results count, and tied teams share a position. ``matches`` must be
    deduplicated.
    """
    valid_matches = matches.filter(F.col("stage").isNotNull())
    valid_matches = materialize(
        valid_matches.select(
            *LEAGUE_SEASON_KEY, *MATCH_ORDER, *TEAM_ID_COLUMNS, *GOAL_COLUMNS
        )
    )
    long_seasons = (
        valid_matches.groupBy(*LEAGUE_SEASON_KEY)
        .count()
        .filter(F.col("count") > short_season)
    )
    long_seasons, metrics = materialize_with_metrics(
        long_seasons.select(LEAGUE_SEASON_KEY), seasons=F.count("*")
    )
    if not metrics["seasons"]:
        return _compute_positions_by_season(valid_matches)
    short_season_matches, long_season_matches = (
        skew_safe_join(valid_matches, long_seasons, LEAGUE_SEASON_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [
            _compute_positions_by_season(short_season_matches),
            _compute_positions_by_tie_group(materialize(long_season_matches)),
        ]
    )


def _compute_positions_by_season(matches: DataFrame) -> DataFrame:
    """Compute positions for short seasons, shuffling each match once."""

    def compute_standings(season: pa.Table) -> pa.Table:
        kickoff_times, kickoff_idx = np.unique(
            season["match_date"].to_numpy(), return_inverse=True
        )
        team_ids, team_idx_by_side = np.unique(
            [season[id_col].to_numpy() for id_col in TEAM_ID_COLUMNS],
            return_inverse=True,
        )
        team_idx_by_side = team_idx_by_side.reshape(2, -1)
        home_margin = season["lead"].fill_null(0).to_numpy()
        has_result = season["lead"].is_valid().to_numpy()
        deltas = np.zeros(
            (len(_TOTAL_COLUMNS), len(kickoff_times) + 1, len(team_ids)), np.int64
        )
        for team_idx, margin in zip(team_idx_by_side, (home_margin, -home_margin)):
            match_points = has_result * (
                WIN_POINTS * (margin > 0) + DRAW_POINTS * (margin == 0)
            )
            for metric_deltas, increment in zip(
                deltas, (has_result.astype(np.int64), match_points, margin)
            ):
                np.add.at(metric_deltas, (kickoff_idx + 1, team_idx), increment)
        running_totals = deltas.cumsum(axis=1)
        columns = [season["match_id"]]
        all_points, all_goal_diffs = running_totals[1:, kickoff_idx]
        for team_idx in team_idx_by_side:
            played, points, goal_diff = running_totals[:, kickoff_idx, team_idx]
            is_ahead = (
                all_points + (all_goal_diffs > goal_diff[:, None]) > points[:, None]
            )
            columns += [
                played,
                points,
                goal_diff,
                is_ahead.sum(1) + 1,
                all_points.max(1) - points,
            ]
        return pa.table(columns, _OUTPUT_COLUMNS)

    home_margin = (F.col(GOAL_COLUMNS[0]) - F.col(GOAL_COLUMNS[1])).alias("lead")
    by_season = matches.select(
        *LEAGUE_SEASON_KEY, *MATCH_ORDER, *TEAM_ID_COLUMNS, home_margin
    ).groupBy(*LEAGUE_SEASON_KEY)
    return by_season.applyInArrow(
        compute_standings, ", ".join(f"{name} long" for name in _OUTPUT_COLUMNS)
    )


def _compute_positions_by_tie_group(matches: DataFrame) -> DataFrame:
    """Compute positions from tie group sizes, for seasons of any length."""
    team_states = materialize(_build_team_states(matches))
    ranked_states = skew_safe_join(
        team_states.drop("after", "is_debut"),
        _rank_tie_groups(team_states),
        [*_KICKOFF_KEY, *_RANKING_COLUMNS],
    )
    appearances = skew_safe_join(
        explode_appearances(matches),
        ranked_states,
        [*LEAGUE_SEASON_KEY, "match_date", "team_api_id"],
    )
    home_cols, away_cols = (
        {f"{side}_{name}": name for name in _METRIC_COLUMNS}
        for side in ("home", "away")
    )
    return pivot_appearances(appearances, home_cols, away_cols)


def _build_team_states(matches: DataFrame) -> DataFrame:
    """Return a team's prior totals and new tie group (``after``) for each ``kickoff`` it plays."""
    match_date_key = [*LEAGUE_SEASON_KEY, "match_date"]
    kickoffs = Timeline.materialized(
        matches.select(match_date_key).distinct(), LEAGUE_SEASON_KEY, ["match_date"]
    )
    kickoff_totals = skew_safe_join(
        records(matches, match_date_key), kickoffs.numbered("kickoff"), match_date_key
    )
    cumulative_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team_api_id").orderBy(
        "kickoff"
    )
    return kickoff_totals.select(
        *match_date_key,
        "kickoff",
        "team_api_id",
        *(
            (F.sum(name).over(cumulative_window) - kickoff_totals[name]).alias(
                f"_{name}"
            )
            for name in _TOTAL_COLUMNS
        ),
        F.struct(
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in _RANKING_COLUMNS
            )
        ).alias("after"),
        (F.row_number().over(cumulative_window) == 1).alias("is_debut"),
    ).withColumnsRenamed({f"_{name}": name for name in _TOTAL_COLUMNS})


def _rank_tie_groups(team_states: DataFrame) -> DataFrame:
    """Compute ``position`` and ``points_behind`` for every non-empty tie group at each kick-off."""
    kickoff = F.col("kickoff")
    prematch_group = F.struct(*_RANKING_COLUMNS)
    transitions = [
        (F.lit(1).cast("long"), prematch_group, F.col("is_debut").cast("int")),
        (kickoff + 1, prematch_group, F.lit(-1)),
        (kickoff + 1, F.col("after"), F.lit(1)),
    ]
    transition_structs = (
        F.struct(valid_from.alias("since"), tie_group.alias("level"), delta.alias("by"))
        for valid_from, tie_group, delta in transitions
    )
    size_deltas = team_states.select(
        *LEAGUE_SEASON_KEY, F.inline(F.array(*transition_structs))
    )
    size_deltas = size_deltas.groupBy(*LEAGUE_SEASON_KEY, "level", "since").agg(
        F.sum("by").alias("by")
    )
    last_kickoffs = team_states.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max(kickoff).alias("last")
    )

    tie_group_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "level").orderBy("since")
    valid_to = F.coalesce(F.lead("since").over(tie_group_window) - 1, "last")
    exploded_kickoff = F.explode(F.sequence("since", "until")).alias("kickoff")
    group_sizes = (
        skew_safe_join(size_deltas, last_kickoffs, LEAGUE_SEASON_KEY)
        .withColumns({"teams": F.sum("by").over(tie_group_window), "until": valid_to})
        .filter((F.col("teams") > 0) & (F.col("since") <= F.col("until")))
        .select(*LEAGUE_SEASON_KEY, "level.*", "teams", exploded_kickoff)
    )
    ranking_window = Window.partitionBy(*_KICKOFF_KEY).orderBy(
        *map(F.desc, _RANKING_COLUMNS)
    )
    return group_sizes.select(
        *_KICKOFF_KEY,
        *_RANKING_COLUMNS,
        (F.sum("teams").over(ranking_window) - F.col("teams") + 1).alias("position"),
        (F.max("points").over(ranking_window) - F.col("points")).alias("points_behind"),
    )
