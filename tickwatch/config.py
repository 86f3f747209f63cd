"""Rule and triage parameters, with the defaults the detection job ships with."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds of the three detection rules.

    lookback_ms      trade/quote pairing window, both bounds inclusive
    deviation        price-deviation alert threshold (strict, relative to the mid)
    high_deviation   deviation above which a price alert is HIGH (strict)
    window_seconds   tumbling window of the volume-spike rule
    spike_threshold  executions per window above which a spike is flagged (strict)
    watermark_seconds  tolerated event-time disorder of the live feeds
    bucket_ms        width of the time buckets that turn the interval join into an
                     equi-join; defaults to the lookback
    pairing          how bounded tables evaluate the price and no-quote rules:
                     "summary" (as-of lookups and mid ranges per trade, pairs
                     only for trades that need them; n log n in the rows),
                     "join" (every pair; cheapest when quotes are sparse) or
                     "auto" (measure quote density, then pick).  Streams always
                     use the join.
    """

    lookback_ms: int = 100
    deviation: float = 0.01
    high_deviation: float = 0.03
    window_seconds: int = 10
    spike_threshold: int = 20
    watermark_seconds: int = 5
    bucket_ms: int | None = None
    pairing: str = "auto"

    @property
    def join_bucket_ms(self) -> int:
        return max(1, self.bucket_ms or self.lookback_ms)


@dataclass(frozen=True)
class TriageConfig:
    """Alert-triage parameters: messages per poll and the polling interval."""

    poll_size: int = 50
    poll_interval_seconds: int = 15
    dispatch_timeout_seconds: float = 5.0


DEFAULT_DETECTION = DetectionConfig()
DEFAULT_TRIAGE = TriageConfig()
