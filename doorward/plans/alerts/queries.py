"""Queries over the stored alerts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.alerts import cases, evidence, lifecycle, precision
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table
from doorward.sources.tables import ParquetTable


def compact_alert_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the alert changelog into a table with the latest row per alert."""
    base_dir = out_dir or new_run_dir(spark, "compaction")
    table = ParquetTable(
        spark, f"{base_dir}/current_alerts", lifecycle.CURRENT_ALERT_SCHEMA
    )
    table.replace(lifecycle.current_alerts(read_table(spark, data_dir, "alerts")))
    return table.read()


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts whose severity increased after they were first raised, with the escalation time."""
    return lifecycle.find_escalations(read_table(spark, data_dir, "alerts"))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long alerts took to appear on the dashboard, per day and rule."""
    return lifecycle.latency_by_day(read_table(spark, data_dir, "alerts"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each IP's alerts into incidents, using a five-minute session gap."""
    return cases.group_into_incidents(read_table(spark, data_dir, "alerts"))


def daily_top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 IPs with the most alerts on each day."""
    return cases.top_offenders_by_day(read_table(spark, data_dir, "alerts"))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its IP's archived activity before, during and after the alert window."""
    return evidence.attach_evidence(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "event_archive"),
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the verdicts, to help choose a blocking threshold."""
    return precision.precision_by_rule(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "ip_verdicts"),
    )
