"""Streaming variants of the burst rule. Events with a null IP advance the watermark but raise no alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.times import HOUR, floor_time
from doorward.operators import rules
from doorward.operators.lookup import lookup
from doorward.schemas import ALERTS, WINDOW_SCHEMA, Schema
from doorward.sources.tables import ParquetTable
from doorward.streaming.policy import Policy
from doorward.streaming.runtime import Launcher
from doorward.streaming.sinks import emit_changelog

ALERT_CHANGELOG_SCHEMA: Schema = {"delivery": "timestamp", **ALERTS.columns}
PER_IP_ALERT_SCHEMA: Schema = {
    **WINDOW_SCHEMA,
    "ip": "string",
    "count": "bigint",
    "threshold": "bigint",
}


def start_alert_changelog(
    events: DataFrame, table: ParquetTable, launcher: Launcher
) -> StreamingQuery:
    """Write a changelog of alert updates. ``delivery`` is the arrival hour of the alert's latest failed login."""
    bursts = rules.detect_failed_login_bursts(
        events, delivery=F.max(floor_time("received_at", HOUR))
    )
    return emit_changelog(
        bursts, table, launcher, "alert_changelog", F.col("ip").isNotNull()
    )


def start_sliding_bursts(
    events: DataFrame,
    table: ParquetTable,
    launcher: Launcher,
    policy: Policy = Policy(),
) -> StreamingQuery:
    """Alert on sliding windows of twice the policy's length, to catch short bursts that cross a window boundary."""
    window_length = policy.windowing.length
    sliding_windowing = replace(
        policy.windowing, length=2 * window_length, slide=window_length
    )
    bursts = rules.detect_failed_login_bursts(
        policy.trusted(events),
        sliding_windowing,
        policy.burst_threshold,
        policy.high_above,
    )
    return emit_changelog(
        bursts, table, launcher, "sliding_bursts", F.col("ip").isNotNull()
    )


def start_per_ip_threshold_bursts(
    events: DataFrame, thresholds: DataFrame, table: ParquetTable, launcher: Launcher
) -> StreamingQuery:
    """Alert when an IP's failed logins exceed its own threshold, or the default if it has none."""
    counts_with_thresholds = lookup(
        rules.count_login_failures(events), thresholds, ["ip"], "left"
    )
    bursts = rules.filter_over_threshold(
        counts_with_thresholds.fillna({"threshold": rules.BURST_THRESHOLD}),
        F.col("threshold"),
    )
    return emit_changelog(
        bursts, table, launcher, "personal_bursts", F.col("ip").isNotNull()
    )
