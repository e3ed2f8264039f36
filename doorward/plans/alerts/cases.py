"""Alerts grouped by offending IP. Stored versions are deduplicated so that each alert counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.severity import severity_name, severity_rank
from doorward.functions.times import MINUTE, time_bucket, utc_day
from doorward.operators.ordered import with_run_start
from doorward.schemas import ALERTS

INCIDENT_GAP_SECONDS = 5 * MINUTE


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*ALERTS.key).agg(
        F.max("count").alias("count"), F.max(severity_rank()).alias("rank")
    )


def group_into_incidents(
    alerts: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each IP's alerts across all rules. A gap longer than ``gap_seconds`` starts a new incident."""
    bucketed_alerts = (
        _deduplicate_alerts(alerts.filter(F.col("window_end") > F.col("window_start")))
        .groupBy("ip", "rule", time_bucket("window_start", gap_seconds))
        .agg(
            F.min("window_start").alias("start"),
            F.max("window_end").alias("end"),
            F.count("*").alias("alerts"),
            F.max("count").alias("count"),
            F.max("rank").alias("rank"),
        )
    )
    return (
        with_run_start(bucketed_alerts, ["ip"], "start", "end", gap_seconds)
        .groupBy("ip", F.col("run_start").alias("incident_start"))
        .agg(
            F.max("end").alias("incident_end"),
            F.sum("alerts").alias("alerts"),
            F.count_distinct("rule").alias("rules"),
            F.max("count").alias("peak_count"),
            severity_name(F.max("rank")).alias("top_severity"),
        )
    )


def top_offenders_by_day(alerts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` IPs with the most alerts on each day."""
    offenders = (
        _deduplicate_alerts(alerts)
        .groupBy(utc_day("window_start").alias("day"), "ip")
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("rule").alias("rules"),
            severity_name(F.max("rank")).alias("top_severity"),
        )
    )
    # Spark keeps only the top k per task before the shuffle, so no single task sorts a whole day.
    position = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("alerts"), "ip")
    )
    return offenders.select(
        "day", position.alias("position"), "ip", "alerts", "rules", "top_severity"
    ).filter(F.col("position") <= k)
