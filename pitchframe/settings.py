"""Defaults shared by the jobs. Each can be overridden by an argument."""

import math
from dataclasses import dataclass
from datetime import datetime

# Fixed UTC reference time for ages and staleness, so reruns are reproducible.
AS_OF = datetime(2025, 4, 1)
CURRENT_SEASON = "2024/2025"
SEASON_START = datetime(2024, 7, 1)
# Number of matches in a team's recent form window, and number of entries in a player history.
FORM_WINDOW = 5
HISTORY_LENGTH = 5
SEED = 42


@dataclass(frozen=True)
class OddsFormula:
    """Weights and fallback probabilities for the hand-tuned odds formula."""

    default_home_win: float = 0.45
    default_draw: float = 0.25
    default_away_win: float = 0.30
    current_form_weight: float = 0.4
    history_weight: float = 0.2
    home_advantage_weight: float = 0.15
    recent_matches_weight: float = 0.25
    smoothing: float = 0.3
    form_window: int = FORM_WINDOW

    def __post_init__(self) -> None:
        if not math.isclose(
            self.default_home_win + self.default_draw + self.default_away_win, 1
        ):
            raise ValueError("the three default odds must sum to 1")
        if not 0 <= self.smoothing <= 1:
            raise ValueError("smoothing must lie between 0 and 1")
        if self.form_window < 1:
            raise ValueError("form_window must be at least 1")

    @property
    def form_weight(self) -> float:
        """Sum of the two form weights, since both apply to the team's weighted form."""
        return self.current_form_weight + self.recent_matches_weight


DEFAULT_FORMULA = OddsFormula()
