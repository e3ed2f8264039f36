"""Detection settings for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from doorward.operators.events import MAX_SECONDS_AHEAD, filter_plausible_time
from doorward.operators.rules import BURST_THRESHOLD, HIGH_SEVERITY_THRESHOLD, Windowing


@dataclass(frozen=True)
class Policy:
    """Windowing, burst thresholds and tolerance for sender clock skew.

    Events timestamped more than ``max_seconds_ahead`` after their arrival are archived but not counted.
    Set it to None to count them too. Either way they do not advance the watermark, so they cannot make other events late.
    """

    windowing: Windowing = Windowing()
    burst_threshold: int = BURST_THRESHOLD
    high_above: int = HIGH_SEVERITY_THRESHOLD
    max_seconds_ahead: int | None = MAX_SECONDS_AHEAD

    def trusted(self, events: DataFrame) -> DataFrame:
        if self.max_seconds_ahead is None:
            return events
        return filter_plausible_time(events, self.max_seconds_ahead)


ALLOW_FUTURE_EVENTS_POLICY = Policy(max_seconds_ahead=None)
