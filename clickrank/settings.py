"""Shared job settings, validated on construction."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import datetime, timezone

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Start of day 0 of a log; `ts` is the offset from this instant in seconds.
LOG_ORIGIN = datetime(2025, 3, 1, tzinfo=timezone.utc)

CLIP = 0.05
EXPLORE_SHARE = 0.1
METRIC_DEPTH = 10
PAGE_SIZE = 20
SEED = 7
TOP_GRADE = 2


def validate_clip(clip: float) -> None:
    """Reject a propensity floor that would allow division by zero or a click weight below 1."""
    if not 0 < clip <= 1:
        raise ValueError(f"clip must lie in (0, 1], got {clip}")


def validate_positive(**values: int) -> None:
    """Raise a `ValueError` naming the setting if a size or count is below 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


@dataclass(frozen=True)
class Prior:
    """Pseudo-counts for smoothing a rate: `successes` out of `impressions`."""

    successes: float
    impressions: float

    def __post_init__(self) -> None:
        if not 0 <= self.successes <= self.impressions or self.impressions == 0:
            raise ValueError(
                f"a prior needs impressions, and no more successes than that: {self}"
            )

    @property
    def mean(self) -> float:
        """The prior mean, used as the rate when there are no observations."""
        return self.successes / self.impressions


@dataclass(frozen=True)
class Priors:
    """Priors for the three smoothed features."""

    item_ctr: Prior = Prior(2, 40)
    item_book_rate: Prior = Prior(1, 80)
    user_prior_ctr: Prior = Prior(1, 20)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted model."""

    trees: int = 30
    depth: int = 5
    subsampling: float = 0.8
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_positive(trees=self.trees, depth=self.depth)
        if not 0 < self.subsampling <= 1:
            raise ValueError(f"subsampling must lie in (0, 1], got {self.subsampling}")


@dataclass(frozen=True)
class Settings:
    """Experiment configuration for a log spanning `days` days."""

    days: int = 30
    train_fraction: float = 0.8
    clip: float = CLIP
    boosting: Boosting = Boosting()
    priors: Priors = Priors()

    def __post_init__(self) -> None:
        validate_clip(self.clip)
        if not 0 < self.train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie in (0, 1], got {self.train_fraction}"
            )
        if self.cutoff < 1:
            raise ValueError(
                f"{self.train_fraction} of {self.days} days leaves no training day"
            )

    @classmethod
    def from_dict(cls, values: dict) -> Settings:
        """Deserialize settings from the output of `dataclasses.asdict`."""
        priors = Priors(
            **{name: Prior(**prior) for name, prior in values["priors"].items()}
        )
        return cls(
            **{**values, "boosting": Boosting(**values["boosting"]), "priors": priors}
        )

    @property
    def cutoff(self) -> int:
        """The first held-out day, derived from the settings and never from the data."""
        return math.floor(round(self.days * self.train_fraction, 9))

    def with_cutoff(self, cutoff: int, days: int) -> Settings:
        """Return a copy of these settings for a log of `days` days split at `cutoff`."""
        return replace(self, days=days, train_fraction=cutoff / days)


DEFAULTS = Settings()
PRIORS = DEFAULTS.priors
