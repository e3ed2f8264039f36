"""A table of dashboard snapshots, one per refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.plans.dashboard.panels import TimeRange
from doorward.plans.dashboard.refresh import PANEL_ROW_SCHEMA, refresh_dashboard
from doorward.sources.serving import ServingStore
from doorward.sources.tables import ParquetTable


class RefreshLog:
    """Stores the rows of every panel and of the alert chart's legend, tagged with their refresh time."""

    def __init__(self, spark: SparkSession, path: str, store: ServingStore):
        self.store = store
        self.table = ParquetTable(
            spark,
            path,
            {"refresh_at": "timestamp", "panel": "string", **PANEL_ROW_SCHEMA},
        )

    def refresh(self, time_range: TimeRange) -> None:
        """Append a snapshot computed from the day partitions in ``time_range``. Repeating a refresh adds no rows."""
        panels_df = refresh_dashboard(
            *self.store.read(time_range.start, time_range.end),
            time_range,
            with_legend=True,
        )
        snapshot_df = panels_df.withColumn("refresh_at", F.lit(time_range.end)).hint(
            "rebalance"
        )
        self.table.append(snapshot_df, f"refresh-{time_range.end.timestamp()}")

    def read(self) -> DataFrame:
        return self.table.read()
