"""The windows, thresholds and formulas that define a trend."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from storytide.functions.instants import HOUR, to_micros
from storytide.functions.text import MIN_KEYWORD_LENGTH, SEPARATORS


@dataclass(frozen=True)
class TrendRules:
    """Rules for tokenizing keywords and comparing recent activity with its baseline.

    The baseline excludes the `recent` window but is still averaged over the whole `lookback`,
    so constant activity scores slightly above zero and is labelled as rising.
    """

    recent: timedelta = timedelta(hours=24)
    lookback: timedelta = timedelta(days=7)
    flat_margin: Fraction = Fraction(1, 10)
    min_age_hours: float = 0.01
    separators: str = SEPARATORS
    min_keyword_length: int = MIN_KEYWORD_LENGTH

    def __post_init__(self) -> None:
        if not timedelta(0) < self.recent <= self.lookback:
            raise ValueError(
                "the recent window must be positive and no longer than the lookback"
            )
        if self.min_age_hours <= 0 or self.flat_margin < 0:
            raise ValueError(
                "min_age_hours must be positive and flat_margin not negative"
            )
        if self.min_keyword_length < 1:
            raise ValueError("a keyword has at least one character")

    @property
    def _window_ratio(self) -> Fraction:
        return Fraction(to_micros(self.lookback), to_micros(self.recent))

    def spike_score(self, recent_count: Column, baseline_count: Column) -> Column:
        """Return the recent hourly rate minus the baseline hourly rate.

        The numerator is an integer, so mathematically equal scores are also equal as doubles.
        """
        ratio = self._window_ratio
        scaled_diff = (
            recent_count.cast("long") * ratio.numerator
            - baseline_count.cast("long") * ratio.denominator
        )
        return scaled_diff / (ratio.denominator * (self.lookback / HOUR))

    def lead(
        self, recent_count: Column, baseline_count: Column, factor: Fraction
    ) -> Column:
        """Return an integer with the sign of (recent rate - `factor` * baseline rate)."""
        threshold = factor / self._window_ratio
        return (
            recent_count.cast("long") * threshold.denominator
            - baseline_count.cast("long") * threshold.numerator
        )

    def direction(self, recent_count: Column, baseline_count: Column) -> Column:
        """Return `rising` or `falling` if hourly rates differ beyond `flat_margin`, else `flat`."""
        return (
            F.when(
                self.lead(recent_count, baseline_count, 1 + self.flat_margin) > 0,
                "rising",
            )
            .when(
                self.lead(recent_count, baseline_count, 1 - self.flat_margin) < 0,
                "falling",
            )
            .otherwise("flat")
        )


DEFAULT_RULES = TrendRules()
