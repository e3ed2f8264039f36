"""The two detection rules and the action counters, for both batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import time_bucket
from doorward.operators.events import (
    Blacklist,
    filter_action,
    filter_blacklisted,
    is_action,
    is_ahead_of_arrival,
    with_blacklisted,
)
from doorward.schemas import BLACKLIST_RULE, BURST_RULE, LOGIN_FAIL, WINDOW_SCHEMA

WINDOW_SECONDS = 30
LATENESS_SECONDS = 30

# Failed logins per window above which an alert is raised and marked high severity, respectively.
BURST_THRESHOLD = 5
HIGH_SEVERITY_THRESHOLD = 10

BLACKLIST_SEVERITY = "high"

# Distinct ports per window above which activity counts as a port sweep.
SWEEP_THRESHOLD = 10

ARRIVALS = "arrivals"
# Histogram bins for one week of windows. The closest bins are merged only if a batch touches more windows.
_REPORTED_WINDOWS = 20_160


@dataclass(frozen=True)
class Windowing:
    """Configuration for epoch-aligned event-time windows, with all durations in seconds.

    Windows overlap if ``slide`` is set. A stream evicts a window's state and drops its late events
    once it has seen an event ``lateness`` past the window end; None disables the watermark. If
    ``reports_arrivals`` is set, each micro-batch reports its event count per window end in the
    ``ARRIVALS`` observed metric, so that dropped events can be counted.
    """

    length: int = WINDOW_SECONDS
    slide: int | None = None
    lateness: int | None = LATENESS_SECONDS
    reports_arrivals: bool = False

    @property
    def step(self) -> int:
        """The interval between consecutive window starts, in seconds."""
        return self.slide or self.length


def with_watermark(
    events: DataFrame, delay_seconds: int | None = LATENESS_SECONDS
) -> DataFrame:
    """Add an event-time watermark to a stream. Batch input is returned unchanged.

    An event timestamped ahead of its ``received_at`` is kept, but does not advance the watermark.
    Otherwise one bad timestamp would make all subsequent events late, even after a restart.
    """
    if delay_seconds is None or not events.isStreaming:
        return events
    if "received_at" not in events.columns:
        return events.withWatermark("event_time", f"{delay_seconds} seconds")
    trusted_time = F.when(~is_ahead_of_arrival(), F.col("event_time")).otherwise(
        F.timestamp_seconds(F.lit(0))
    )
    watermarked = events.withColumn("_clock", trusted_time).withWatermark(
        "_clock", f"{delay_seconds} seconds"
    )
    # Spark evicts windows based on the column that carries the watermark metadata.
    return watermarked.withMetadata(
        "event_time", watermarked.schema["_clock"].metadata
    ).drop("_clock")


def flatten_window(counts: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading window_start and window_end columns."""
    bounds = [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select(*bounds, *counts.drop("window").columns)


def windowed_count(
    events: DataFrame,
    keys: Sequence[str],
    windowing: Windowing = Windowing(),
    **measures: Column,
) -> DataFrame:
    """Count timestamped events per window and key, along with any additional aggregates.

    Counts are partially aggregated within each task before the shuffle, so hot keys do not cause
    skew.
    """
    window = F.window(
        "event_time", f"{windowing.length} seconds", f"{windowing.step} seconds"
    )
    aggregates = {"count": F.count("*"), **measures}
    events = with_watermark(events, windowing.lateness)
    if windowing.reports_arrivals and events.isStreaming:
        last_end = (
            time_bucket("event_time", windowing.step) * windowing.step
            + windowing.length
        )
        events = events.observe(
            ARRIVALS,
            F.histogram_numeric(last_end, F.lit(_REPORTED_WINDOWS)).alias("by_end"),
        )
    grouped = events.groupBy(window, *keys)
    return flatten_window(
        grouped.agg(*[value.alias(name) for name, value in aggregates.items()])
    )


def filter_over_threshold(
    counts: DataFrame, threshold: int | Column = BURST_THRESHOLD
) -> DataFrame:
    return counts.filter(F.col("count") > threshold)


def burst_severity(
    count: Column, high_threshold: int = HIGH_SEVERITY_THRESHOLD
) -> Column:
    return F.when(count > high_threshold, "high").otherwise("medium")


def with_severity(
    counts: DataFrame, high_threshold: int = HIGH_SEVERITY_THRESHOLD
) -> DataFrame:
    return counts.withColumn("severity", burst_severity(F.col("count"), high_threshold))


def count_login_failures(
    events: DataFrame, windowing: Windowing = Windowing(), **measures: Column
) -> DataFrame:
    """Count failed logins per window and IP. Only failed logins advance the watermark."""
    return windowed_count(
        filter_action(events, LOGIN_FAIL), ["ip"], windowing, **measures
    )


def detect_failed_login_bursts(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    threshold: int = BURST_THRESHOLD,
    high_threshold: int = HIGH_SEVERITY_THRESHOLD,
    **measures: Column,
) -> DataFrame:
    """Return an alert for each window in which an IP has more than ``threshold`` failed logins."""
    bursts = filter_over_threshold(
        count_login_failures(events, windowing, **measures), threshold
    )
    return with_severity(bursts.withColumn("rule", F.lit(BURST_RULE)), high_threshold)


def to_blacklist_alerts(hit_counts: DataFrame) -> DataFrame:
    return hit_counts.withColumns(
        {"rule": F.lit(BLACKLIST_RULE), "severity": F.lit(BLACKLIST_SEVERITY)}
    )


def detect_blacklist_hits(
    events: DataFrame, blacklist: Blacklist, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return an alert for each window in which a blacklisted IP has any event."""
    hits = filter_blacklisted(events, blacklist)
    return to_blacklist_alerts(windowed_count(hits, ["ip"], windowing))


def detect_burst_and_blacklist_alerts(
    events: DataFrame,
    blacklist: Blacklist,
    windowing: Windowing = Windowing(),
    threshold: int = BURST_THRESHOLD,
    high_threshold: int = HIGH_SEVERITY_THRESHOLD,
) -> DataFrame:
    """Evaluate the burst and blacklist rules in a single pass over the events, with a shared watermark."""
    return build_alerts_from_counts(
        count_failures_and_hits(events, blacklist, windowing), threshold, high_threshold
    )


def count_failures_and_hits(
    events: DataFrame, blacklist: Blacklist, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count login ``failures`` and blacklist ``hits`` per window and IP. Both are additive across batches."""
    candidates = with_blacklisted(events, blacklist).filter(
        is_action(LOGIN_FAIL) | F.col("blacklisted")
    )
    measures = {
        "failures": F.count_if(is_action(LOGIN_FAIL)),
        "hits": F.count_if("blacklisted"),
    }
    return windowed_count(candidates, ["ip"], windowing, **measures).drop("count")


def build_alerts_from_counts(
    counts: DataFrame,
    threshold: int = BURST_THRESHOLD,
    high_threshold: int = HIGH_SEVERITY_THRESHOLD,
) -> DataFrame:
    failures, hits = F.col("failures"), F.col("hits")

    def build_alert(rule: str, count: Column, severity: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"), count.alias("count"), severity.alias("severity")
        )

    alerts = F.array(
        F.when(
            failures > threshold,
            build_alert(BURST_RULE, failures, burst_severity(failures, high_threshold)),
        ),
        F.when(hits > 0, build_alert(BLACKLIST_RULE, hits, F.lit(BLACKLIST_SEVERITY))),
    )
    return counts.select(*WINDOW_SCHEMA, "ip", F.inline(alerts)).filter(
        F.col("rule").isNotNull()
    )


def count_actions(events: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Count events per window and action, including unknown actions."""
    return windowed_count(events, ["action"], windowing)


def union_alerts(*rule_outputs: DataFrame) -> DataFrame:
    """Union the alerts of several rules. An IP may appear once for each rule."""
    return reduce(DataFrame.unionByName, rule_outputs)
