"""Full dashboard refresh and alert tile history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    ceil_div,
    floor_div,
    time_bucket,
)
from doorward.operators.changelog import latest_per_window
from doorward.operators.events import filter_not_null
from doorward.plans.dashboard import panels
from doorward.plans.dashboard.panels import TimeRange
from doorward.schemas import ALERTS, EVENT_COUNTS, Schema
from doorward.session import pin

REFRESH_SECONDS = 30

PANEL_ROW_SCHEMA: Schema = {
    "time": "timestamp",
    "ip": "string",
    "rule": "string",
    "severity": "string",
    "action": "string",
    "value": "bigint",
    "status": "string",
}

# Maps panel-specific column names to their names in PANEL_ROW_SCHEMA.
_PANEL_COLUMN_MAPPING = {
    "total_alerts": "value",
    "critical": "value",
    "total_events": "value",
    "unique_ips": "value",
    "alert_count": "value",
    "event_count": "value",
    "total": "value",
    "count": "value",
    "created_at": "time",
    "max_severity": "severity",
}


def refresh_panels(
    alerts: DataFrame,
    counts: DataFrame,
    period: TimeRange | None = None,
    corrected: bool = False,
    with_legend: bool = False,
) -> dict[str, DataFrame]:
    """Return all ten panels by name, optionally with the alert chart's legend. Defaults to the last hour.

    Each table is read once and its rows in range are materialized, so the panels are consistent
    even while the streaming job is writing. If ``corrected`` is set, each alert or counter is
    deduplicated to its highest running total in range, and severities are compared by rank.
    """
    period = period or TimeRange.last()
    in_range = [
        F.col(time_col).between(period.start, period.end)
        for time_col in ("created_at", "window_start")
    ]
    inserted_alerts = started_alerts = pin(alerts.filter(in_range[0] | in_range[1]))
    counts = period.started(counts)
    if corrected:
        inserted_alerts = pin(
            latest_per_window(period.inserted(inserted_alerts), ALERTS)
        )
        started_alerts = latest_per_window(started_alerts, ALERTS)
        counts = latest_per_window(counts, EVENT_COUNTS)
    counts = pin(counts.select("window_start", "action", "count"))
    return {
        "total_alerts": panels.total_alerts(inserted_alerts, period),
        "critical_alerts": panels.critical_alerts(inserted_alerts, period),
        "total_events": panels.total_events(counts, period),
        "unique_ips": panels.unique_ips(inserted_alerts, period),
        "alerts_over_time": panels.alerts_over_time(started_alerts, period),
        "alerts_by_severity": panels.alerts_by_severity(inserted_alerts, period),
        "events_over_time": panels.events_over_time(counts, period),
        "event_volume_by_action": panels.event_volume_by_action(counts, period),
        "top_ips": panels.top_ips(inserted_alerts, period, ranked=corrected),
        "recent_alerts": panels.recent_alerts(inserted_alerts, period),
        **(
            {"alert_legend": panels.alert_legend(started_alerts, period)}
            if with_legend
            else {}
        ),
    }


def refresh_dashboard(
    alerts: DataFrame,
    counts: DataFrame,
    period: TimeRange | None = None,
    corrected: bool = False,
    with_legend: bool = False,
) -> DataFrame:
    """Union all panels into one DataFrame with a ``panel`` column and the ``PANEL_ROW_SCHEMA`` columns."""
    panels_by_name = refresh_panels(alerts, counts, period, corrected, with_legend)
    return reduce(
        DataFrame.union,
        [_to_panel_rows(name, df) for name, df in panels_by_name.items()],
    )


def _to_panel_rows(name: str, panel: DataFrame) -> DataFrame:
    renamed = {
        _PANEL_COLUMN_MAPPING.get(column, column): F.col(column)
        for column in panel.columns
    }
    exprs = [
        renamed.get(column, F.lit(None)).cast(dtype).alias(column)
        for column, dtype in PANEL_ROW_SCHEMA.items()
    ]
    return panel.select(F.lit(name).alias("panel"), *exprs)


def compute_tile_history(
    alerts: DataFrame, refresh_seconds: int = REFRESH_SECONDS, range_seconds: int = HOUR
) -> DataFrame:
    """Compute the three alert tile values at every refresh with at least one row in range.

    Each row is visible for an interval of refreshes. Instead of exploding it to one row per refresh,
    emit a positive delta at the start and a negative delta at the end, then take cumulative sums.
    Intervals are split into blocks of ``range_seconds``, so each block is summed independently.
    """
    if range_seconds % refresh_seconds:
        raise ValueError("The range must be a whole number of refresh intervals.")
    block_size = range_seconds // refresh_seconds
    intervals = _get_visibility_intervals(alerts, refresh_seconds, block_size)

    # To avoid double-counting an IP, an interval counts it only once its preceding intervals have ended.
    preceding_window = (
        Window.partitionBy("block", "ip")
        .orderBy("begin", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = F.col("rows")
    critical_count = F.col("critical")
    zero = F.lit(0)
    deltas = intervals.withColumn(
        "fresh", F.greatest("begin", F.max("end").over(preceding_window))
    ).select(
        "block",
        F.inline(
            F.array(
                _build_delta_struct("begin", row_count, critical_count, 0),
                _build_delta_struct("fresh", zero, zero, 1),
                _build_delta_struct("end", -row_count, -critical_count, -1),
            )
        ),
    )

    tile_cols = ["total_alerts", "critical", "unique_ips"]
    block_window = Window.partitionBy("block").orderBy("refresh")
    running_totals = (
        deltas.groupBy("block", "refresh")
        .agg(*[F.sum(column).alias(column) for column in tile_cols])
        .select(
            "refresh",
            F.lead("refresh").over(block_window).alias("next_step"),
            *[F.sum(column).over(block_window).alias(column) for column in tile_cols],
        )
    )
    return (
        running_totals.filter(F.col("total_alerts") > 0)
        .withColumn("refresh", F.explode(F.sequence("refresh", F.col("next_step") - 1)))
        .select(
            F.timestamp_seconds(F.col("refresh") * refresh_seconds).alias("refresh_at"),
            *tile_cols,
        )
    )


def _get_visibility_intervals(
    alerts: DataFrame, refresh_seconds: int, block_size: int
) -> DataFrame:
    """Count the rows visible during each refresh index interval ``[begin, end)``, per block and IP."""
    begin = ceil_div(F.unix_micros("created_at"), refresh_seconds * MICROS_PER_SECOND)
    end = time_bucket("created_at", refresh_seconds) + block_size + 1
    blocks = F.sequence(floor_div(begin, block_size), floor_div(end - 1, block_size))
    return (
        filter_not_null(alerts, "created_at")
        .withColumn("block", F.explode(blocks))
        .groupBy(
            "block",
            "ip",
            F.greatest(begin, F.col("block") * block_size).alias("begin"),
            F.least(end, (F.col("block") + 1) * block_size).alias("end"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("severity") == "critical").alias("critical"),
        )
    )


def _build_delta_struct(
    refresh_col: str, alert_delta: Column, critical_delta: Column, ip_delta: int
) -> Column:
    return F.struct(
        F.col(refresh_col).alias("refresh"),
        alert_delta.cast("bigint").alias("total_alerts"),
        critical_delta.cast("bigint").alias("critical"),
        F.lit(ip_delta).alias("unique_ips"),
    )
