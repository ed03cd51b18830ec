"""Thresholds that determine which changes are reported."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Windows and thresholds shared by the detectors, the digest and the checks.

    Attributes:
        recent_days: Length of the short star-growth window.
        baseline_days: Length of the baseline window that recent growth is compared with.
        spike_multiple: Recent growth above this multiple of the baseline is a spike.
        stale_after_days: Days without a push after which a repository is stale.
        abandoned_after_days: Days without a push after which a repository's changes drop one materiality level.
        min_score: Minimum materiality score (1 to 4) for inclusion in the digest.
        warn_after_hours: Age of a source's latest row that triggers a freshness warning.
        error_after_hours: Age of a source's latest row that blocks publishing when freshness is enforced.
        budget_floor: Remaining API requests below which a collector is expected to stop.
        buckets: Number of buckets for tables bucketed by repository, fixed at table creation. An update rewrites
            every affected bucket, so a bucket should hold no more than a few hundred megabytes.
        open_days: Minimum lookback window of a refresh, in days before the log's latest date; up to six more may be
            retained. Late-arriving rows within the window add no cost, while an older row forces its repository's
            full history to be reread.
    """

    recent_days: int = 7
    baseline_days: int = 90
    spike_multiple: float = 3
    stale_after_days: int = 180
    abandoned_after_days: int = 365
    min_score: int = 2
    warn_after_hours: float = 36
    error_after_hours: float = 72
    budget_floor: int = 100
    buckets: int = 8
    open_days: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.recent_days <= self.baseline_days:
            raise ValueError(
                "recent_days must be positive and no longer than baseline_days"
            )
        if not 1 <= self.min_score <= 4:
            raise ValueError("min_score must lie between 1 and 4")
        if self.warn_after_hours > self.error_after_hours:
            raise ValueError("warn_after_hours must not exceed error_after_hours")
        if self.buckets < 1:
            raise ValueError("buckets must be positive")
        if self.open_days < 0:
            raise ValueError("open_days must not be negative")


DEFAULTS = Settings()
