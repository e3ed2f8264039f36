"""Alert lifecycle analysis, based on the changelog of running totals stored for each alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.severity import severity_name, severity_rank
from doorward.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from doorward.operators.changelog import latest_per_window
from doorward.operators.events import filter_not_null
from doorward.operators.ordered import exact_percentiles
from doorward.schemas import ALERTS, Schema

CURRENT_ALERT_SCHEMA: Schema = {
    **ALERTS.columns,
    "id": "bigint",
    "created_at": "timestamp",
    "versions": "bigint",
    "first_created_at": "timestamp",
}
LATENCY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}


def current_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest row per alert, with its version count and earliest creation time."""
    return latest_per_window(
        alerts, ALERTS, versions=F.count("*"), first_created_at=F.min("created_at")
    ).select(*CURRENT_ALERT_SCHEMA)


def find_escalations(alerts: DataFrame) -> DataFrame:
    """Return the alerts whose severity increased after their first stored version.

    Rows without an insertion time or a ranked severity cannot be compared and are ignored.
    """
    ranked = filter_not_null(
        alerts.withColumn("rank", severity_rank()), "created_at", "rank"
    )
    return (
        ranked.groupBy(*ALERTS.key)
        .agg(
            F.min(F.struct("created_at", "count", "id", "rank")).alias("first"),
            F.min(F.struct(-F.col("rank"), "created_at", "rank")).alias("top"),
            F.max("count").alias("final_count"),
        )
        .filter(F.col("top.rank") > F.col("first.rank"))
        .select(
            *ALERTS.key,
            severity_name(F.col("first.rank")).alias("first_severity"),
            F.col("first.created_at").alias("first_at"),
            severity_name(F.col("top.rank")).alias("top_severity"),
            F.col("top.created_at").alias("escalated_at"),
            "final_count",
        )
    )


def latency_by_day(alerts: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per day and rule, measured from window start to the first stored row."""
    latencies = (
        filter_not_null(alerts, "created_at")
        .groupBy(*ALERTS.key)
        .agg(F.min(micros_between("window_start", "created_at")).alias("latency"))
        .withColumn("day", utc_day("window_start"))
    )
    return exact_percentiles(
        latencies, ["day", "rule"], "latency", LATENCY_PERCENTILES, MICROS_PER_SECOND
    ).select(
        "day",
        "rule",
        F.col("total").alias("alerts"),
        *[
            (F.col(name) / MICROS_PER_SECOND).alias(name)
            for name in LATENCY_PERCENTILES
        ],
    )
