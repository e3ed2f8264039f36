"""Queries that validate and load the staged rows in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.serving import loads
from doorward.schemas import ALERTS
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table
from doorward.sources.database import Database, get_configured_database
from doorward.sources.serving import ServingStore, ServingTable, reload_tables

LOAD_TIME = datetime(2025, 3, 31, 6, tzinfo=UTC)


def check_staged_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning each staged row with its constraint violations."""
    return loads.check_staged_rows(
        read_table(spark, data_dir, "staged_alerts"),
        read_table(spark, data_dir, "staged_counts"),
    )


def reload_serving_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite copies of both serving tables with the valid staged rows, and audit the result."""
    store = ServingStore(spark, out_dir or new_run_dir(spark, "reload"))
    store.initialize(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "event_counts"),
    )
    reports = reload_tables(
        {
            store.alerts: read_table(spark, data_dir, "staged_alerts"),
            store.event_counts: read_table(spark, data_dir, "staged_counts"),
        }
    )
    return loads.count_table_rows(reports)


def append_alerts_to_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
    table_name: str = ALERTS.name,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Append the valid staged alerts to a database copy of the alerts table, and read it back."""
    run_dir = out_dir or new_run_dir(spark, "database-load")
    table = ServingTable(
        spark,
        run_dir,
        ALERTS,
        database or get_configured_database(spark, run_dir),
        table_name,
    )
    table.initialize(read_table(spark, data_dir, "alerts"))
    table.append(read_table(spark, data_dir, "staged_alerts"), loaded_at=loaded_at)
    return table.read()
