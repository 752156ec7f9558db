"""Scoring settings: cohort bounds, eligibility, bonuses and weights."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The seven continental competitions that count as European experience.
EUROPEAN_COMPETITIONS = ("CL", "CLQ", "EL", "ELQ", "ECLQ", "USC", "UCOL")

# Sub-positions that never earn the height bonus.
WINGERS = ("Right Winger", "Left Winger")


@dataclass(frozen=True)
class Weights:
    """Weight of each scoring feature, in the order the score adds them."""

    goals_p90: float = 5.0
    assists_p90: float = 3.0
    ambi_bonus: float = 2.0
    height_bonus: float = 1.0
    euro_bonus: float = 1.0
    contract_bonus: float = 0.5
    yellows_p90: float = -1.0
    reds_p90: float = -5.0

    def items(self) -> list[tuple[str, float]]:
        """(feature, weight) pairs in summation order."""
        return [
            ("goals_p90", self.goals_p90),
            ("assists_p90", self.assists_p90),
            ("ambi_bonus", self.ambi_bonus),
            ("height_bonus", self.height_bonus),
            ("euro_bonus", self.euro_bonus),
            ("contract_bonus", self.contract_bonus),
            ("yellows_p90", self.yellows_p90),
            ("reds_p90", self.reds_p90),
        ]


# Feature columns in report order.
FEATURES = (
    "goals_p90",
    "assists_p90",
    "yellows_p90",
    "reds_p90",
    "euro_bonus",
    "ambi_bonus",
    "height_bonus",
    "contract_bonus",
)


@dataclass(frozen=True)
class ScoringConfig:
    """Every threshold the scouting rules use.

    ``card_rate`` is ``"mean"`` for the project's rule (the mean card count per
    game divided by career minutes, times 90) or ``"per90"`` for total cards per
    90 minutes played.
    """

    min_age: int = 16
    max_age: int = 23
    position: str = "Attack"
    youth_max: int = 18
    min_minutes: float = 450.0
    european_codes: tuple[str, ...] = EUROPEAN_COMPETITIONS
    euro_min_appearances: int = 10
    wingers: tuple[str, ...] = WINGERS
    height_over: int = 182
    contract_days: int = 365
    card_rate: str = "mean"
    weights: Weights = field(default_factory=Weights)

    def with_weights(self, **changes: float) -> ScoringConfig:
        return replace(self, weights=replace(self.weights, **changes))


DEFAULT = ScoringConfig()

# The formula as written in the project's documentation: cards per 90 minutes
# and a height bonus only above 183 cm.
DOCUMENTED = ScoringConfig(card_rate="per90", height_over=183)

# The run date catalog jobs use when none is given, pinned so that reruns
# reproduce. The weekly job passes its own date.
STANDARD_RUN_DATE = "2026-12-31"
