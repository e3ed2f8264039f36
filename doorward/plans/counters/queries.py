"""Rollups and audits of the stored counters in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.counters import audits, rollup
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table
from doorward.sources.tables import ParquetTable


def rollup_counts_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Write a table of hourly totals per action, for charts over long time ranges."""
    run_dir = out_dir or new_run_dir(spark, "rollup")
    table = ParquetTable(spark, f"{run_dir}/hourly_counts", rollup.HOURLY_COUNT_SCHEMA)
    rollup.refresh_hourly_counts(
        table, read_table(spark, data_dir, "event_counts"), start
    )
    return table.read()


def counter_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily overcount caused by summing running totals."""
    return audits.compute_daily_overcount(read_table(spark, data_dir, "event_counts"))


def reconcile_counts_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored counters with the archive to identify days that need a replay."""
    return audits.reconcile_counts(
        read_table(spark, data_dir, "event_counts"),
        read_table(spark, data_dir, "event_archive"),
    )


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the streaming job's counters and how many events a replay would recover."""
    return audits.find_outages(
        read_table(spark, data_dir, "event_counts"),
        read_table(spark, data_dir, "event_archive"),
    )
