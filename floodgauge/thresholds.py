"""Detection thresholds. A rule fires when its metric is strictly above its threshold."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Per-source, per-minute limits and the parameters of the adaptive baseline."""

    requests: int
    ports: int
    new_source_requests: int
    spike_factor: float = 10
    baseline_sigmas: float = 2
    baseline_minutes: int = 5
    baseline_min_samples: int = 10


# "documented" holds the operating limits for real traffic. "coded" holds the live detector's
# built-in limits, set low so that even a short replay raises alerts.
DOCUMENTED_THRESHOLDS = Thresholds(requests=100, ports=10, new_source_requests=50)
CODED_THRESHOLDS = Thresholds(requests=5, ports=3, new_source_requests=2)
THRESHOLD_PROFILES = {"documented": DOCUMENTED_THRESHOLDS, "coded": CODED_THRESHOLDS}
