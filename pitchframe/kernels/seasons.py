"""Monte Carlo season simulation for one small league."""

from collections.abc import Sequence

import numpy as np

_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    np.uint64,
)
# Scale points so that one point outweighs any goal difference possible in a small league.
_POINT_SCALE = 1 << 16
_GAMES_PER_BATCH = 8


def _rotate_left(bits: np.ndarray) -> np.ndarray:
    return (bits << 23) | (bits >> 41)


def generate_season_randoms(
    game_hashes: np.ndarray, num_seasons: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive the high and low halves of ``xxhash64(game, season)`` from Spark's ``xxhash64(game)``."""
    season_ids = np.arange(1, num_seasons + 1, dtype=np.uint64)
    bits = _rotate_left(game_hashes.view(np.uint64) + _PRIME_5 + 4)[
        :, None
    ] ^ _rotate_left(season_ids * _PRIME_1)
    bits *= _PRIME_2
    bits += _PRIME_3
    high = np.empty_like(bits)
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        bits ^= np.right_shift(bits, shift, out=high)
        bits *= prime
    bits ^= np.right_shift(bits, 32, out=high)
    return high, bits.astype(np.uint32)


def count_finishing_positions(
    num_teams: int,
    games: Sequence[np.ndarray],
    num_seasons: int,
    margin_cdf: Sequence[float],
    points: tuple[int, int],
) -> np.ndarray:
    """Count how often each team finishes in each position; ties go to the lower team index.

    ``games`` holds the game hashes, home and away team indices, and home and away win
    probabilities. The winning margin is the number of ``margin_cdf`` thresholds that a uniform
    sample meets or exceeds. ``points`` holds the points awarded for a win and a draw.
    """
    game_hashes, home_teams, away_teams, home_win_prob, away_win_prob = games
    win_thresholds, loss_thresholds = np.ceil(
        np.array([home_win_prob, 1 - away_win_prob]) * 2**32
    ).astype(np.uint64)
    margin_thresholds = np.ceil(np.array(margin_cdf) * 2**32).astype(np.uint32)
    win_points, draw_points = (np.int32(value * _POINT_SCALE) for value in points)
    ranking_scores = np.zeros((num_teams, num_seasons), np.int32)
    for start in range(0, len(game_hashes), _GAMES_PER_BATCH):
        batch = slice(start, start + _GAMES_PER_BATCH)
        outcome_samples, margin_samples = generate_season_randoms(
            game_hashes[batch], num_seasons
        )
        home_won = outcome_samples < win_thresholds[batch, None]
        away_won = outcome_samples >= loss_thresholds[batch, None]
        margin = sum(
            (margin_samples >= threshold).view(np.int8)
            for threshold in margin_thresholds
        )
        home_goal_diff = margin * (home_won.view(np.int8) - away_won.view(np.int8))
        draw_scores = draw_points * (home_won == away_won)
        for teams, has_won, goal_diff in (
            (home_teams, home_won, home_goal_diff),
            (away_teams, away_won, -home_goal_diff),
        ):
            for team, game_scores in zip(
                teams[batch], win_points * has_won + draw_scores + goal_diff
            ):
                ranking_scores[team] += game_scores
    team_by_position = np.argsort(-ranking_scores.T, axis=1, kind="stable")
    return np.bincount(
        (team_by_position * num_teams + np.arange(num_teams)).ravel(),
        minlength=num_teams**2,
    )
