"""Queries for the ten dashboard panels, each over an inclusive time range.

Panels do not deduplicate their input. The stored tables hold every running total, so pass
them through ``latest_per_window`` first to count each alert or counter once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.severity import severity_name, severity_rank
from doorward.operators.events import filter_time_range
from doorward.plans.dashboard.shaping import with_status_band

# Inclusive lower bounds for each tile colour. Below the lowest threshold, a tile is green.
TOTAL_ALERTS_THRESHOLDS = {10: "yellow", 50: "red"}
CRITICAL_ALERTS_THRESHOLDS = {1: "orange", 10: "red"}
UNIQUE_IPS_THRESHOLDS = {5: "yellow", 20: "red"}
TOP_IPS_THRESHOLDS = {20: "red"}


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    @classmethod
    def last(
        cls, duration: timedelta = timedelta(hours=1), end: datetime | None = None
    ) -> TimeRange:
        end = end or datetime.now(UTC)
        return cls(end - duration, end)

    def inserted(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``created_at`` is within the range."""
        return filter_time_range(df, "created_at", self.start, self.end)

    def started(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``window_start`` is within the range."""
        return filter_time_range(df, "window_start", self.start, self.end)


def total_alerts(alerts: DataFrame, period: TimeRange) -> DataFrame:
    tile = period.inserted(alerts).agg(F.count("*").alias("total_alerts"))
    return with_status_band(tile, "total_alerts", TOTAL_ALERTS_THRESHOLDS)


def critical_alerts(
    alerts: DataFrame, period: TimeRange, severity: str = "critical"
) -> DataFrame:
    matching_alerts = period.inserted(alerts).filter(F.col("severity") == severity)
    tile = matching_alerts.agg(F.count("*").alias("critical"))
    return with_status_band(tile, "critical", CRITICAL_ALERTS_THRESHOLDS)


def total_events(counts: DataFrame, period: TimeRange) -> DataFrame:
    """Sum the counters in the range. The total is null, not 0, if there are none."""
    return period.started(counts).agg(F.sum("count").alias("total_events"))


def unique_ips(alerts: DataFrame, period: TimeRange) -> DataFrame:
    tile = period.inserted(alerts).agg(F.count_distinct("ip").alias("unique_ips"))
    return with_status_band(tile, "unique_ips", UNIQUE_IPS_THRESHOLDS)


def alerts_over_time(alerts: DataFrame, period: TimeRange) -> DataFrame:
    return (
        period.started(alerts)
        .groupBy(F.col("window_start").alias("time"), "severity")
        .agg(F.count("*").alias("alert_count"))
        .orderBy("time")
    )


def alerts_by_severity(alerts: DataFrame, period: TimeRange) -> DataFrame:
    return period.inserted(alerts).groupBy("severity").count().orderBy(F.desc("count"))


def alert_legend(alerts: DataFrame, period: TimeRange) -> DataFrame:
    """Return the total of each alert chart series. Unlike ``alerts_by_severity``, this filters on window start."""
    return period.started(alerts).groupBy("severity").count().orderBy(F.desc("count"))


def events_over_time(counts: DataFrame, period: TimeRange) -> DataFrame:
    return (
        period.started(counts)
        .groupBy(F.col("window_start").alias("time"), "action")
        .agg(F.sum("count").alias("event_count"))
        .orderBy("time")
    )


def event_volume_by_action(counts: DataFrame, period: TimeRange) -> DataFrame:
    totals = period.started(counts).groupBy("action").agg(F.sum("count").alias("total"))
    return totals.orderBy(F.desc("total"))


def top_ips(
    alerts: DataFrame, period: TimeRange, k: int = 20, ranked: bool = False
) -> DataFrame:
    """Return the top ``k`` (IP, rule) pairs by row count.

    ``max_severity`` uses severity rank if ``ranked`` is set. Otherwise it is lexicographic, so 'medium' > 'high'.
    """
    max_severity = (
        severity_name(F.max(severity_rank())) if ranked else F.max("severity")
    )
    top_pairs = (
        period.inserted(alerts)
        .groupBy("ip", "rule")
        .agg(F.count("*").alias("count"), max_severity.alias("max_severity"))
        .orderBy(F.desc("count"), "ip", "rule")
        .limit(k)
    )
    return with_status_band(top_pairs, "count", TOP_IPS_THRESHOLDS)


def recent_alerts(alerts: DataFrame, period: TimeRange, k: int = 50) -> DataFrame:
    return (
        period.inserted(alerts)
        .select("created_at", "ip", "rule", "severity", "count")
        .orderBy(F.desc("created_at"), "ip", "rule", "count", "severity")
        .limit(k)
    )
