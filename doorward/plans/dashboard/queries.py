"""Dashboard queries over a data directory, as of the end of March 2025."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from doorward.functions.severity import SEVERITIES
from doorward.plans.dashboard import panels, refresh
from doorward.plans.dashboard.panels import TimeRange
from doorward.plans.dashboard.shaping import pivot_series
from doorward.schemas import ACTIONS
from doorward.sources.catalog import read_table

AS_OF = datetime(2025, 3, 31, tzinfo=UTC)
LAST_HOUR = TimeRange.last(end=AS_OF)
LAST_30_DAYS = TimeRange.last(timedelta(days=30), AS_OF)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_HOUR
) -> DataFrame:
    """Refresh all ten panels and return the union of their rows."""
    return refresh.refresh_dashboard(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "event_counts"),
        period,
    )


def dashboard_refresh_corrected(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Refresh all ten panels with running totals deduplicated to one row per alert or counter."""
    alerts = read_table(spark, data_dir, "alerts")
    counts = read_table(spark, data_dir, "event_counts")
    return refresh.refresh_dashboard(alerts, counts, period, corrected=True)


def total_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert rows inserted in the last 30 days and add the tile's status colour."""
    return panels.total_alerts(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the critical alert rows inserted in the last 30 days and add the tile's status colour."""
    return panels.critical_alerts(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored counters for the last 30 days."""
    return panels.total_events(
        read_table(spark, data_dir, "event_counts"), LAST_30_DAYS
    )


def unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct IPs with alerts in the last 30 days and add the tile's status colour."""
    return panels.unique_ips(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert chart data for the last 30 days: row counts per window start and severity."""
    return panels.alerts_over_time(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert rows per severity for the last 30 days, largest first."""
    return panels.alerts_by_severity(
        read_table(spark, data_dir, "alerts"), LAST_30_DAYS
    )


def events_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event chart data for the last 30 days: summed counters per window start and action."""
    return panels.events_over_time(
        read_table(spark, data_dir, "event_counts"), LAST_30_DAYS
    )


def event_volume_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counters per action for the last 30 days, largest first."""
    return panels.event_volume_by_action(
        read_table(spark, data_dir, "event_counts"), LAST_30_DAYS
    )


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (IP, rule) pairs by alert row count for the last 30 days."""
    return panels.top_ips(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alert rows from the last 30 days."""
    return panels.recent_alerts(read_table(spark, data_dir, "alerts"), LAST_30_DAYS)


def severity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the alert chart data to one column per severity."""
    alert_counts = alerts_over_time(spark, data_dir)
    return pivot_series(
        alert_counts, "time", "severity", "alert_count", SEVERITIES[::-1]
    )


def action_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the event chart data to one column per action."""
    return pivot_series(
        events_over_time(spark, data_dir), "time", "action", "event_count", ACTIONS
    )


def dashboard_tile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the three alert tiles at every past refresh, using a one-hour lookback."""
    return refresh.compute_tile_history(read_table(spark, data_dir, "alerts"))
