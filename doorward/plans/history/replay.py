"""Replay the rules over archived events to rebuild or backfill the serving tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import epoch_day, floor_datetime
from doorward.operators import rules
from doorward.operators.changelog import latest_per_window
from doorward.operators.constraints import filter_valid
from doorward.operators.events import Blacklist
from doorward.plans.history.archive import read_archive
from doorward.schemas import TableSpec
from doorward.session import pin
from doorward.sources.partitioned import PartitionedTable
from doorward.sources.serving import LoadReport, ServingTable


class ArchiveReplay:
    """Batch replay of archived events over an optional time range. No events are dropped as late.

    The range is expanded to window boundaries, since a partial window would be undercounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        start: datetime | None = None,
        end: datetime | None = None,
        window_seconds: int = rules.WINDOW_SECONDS,
    ):
        self.windowing = rules.Windowing(window_seconds)
        self.start = start and floor_datetime(start, window_seconds)
        self.end = end and floor_datetime(end, window_seconds) + timedelta(
            seconds=window_seconds, microseconds=-1
        )
        self.events = read_archive(spark, archive, self.start, self.end)

    def alerts(
        self,
        blacklist: Blacklist,
        threshold: int = rules.BURST_THRESHOLD,
        high_threshold: int = rules.HIGH_SEVERITY_THRESHOLD,
    ) -> DataFrame:
        return rules.detect_burst_and_blacklist_alerts(
            self.events, blacklist, self.windowing, threshold, high_threshold
        )

    def counts(self) -> DataFrame:
        return rules.count_actions(self.events, self.windowing)

    def rebuild(self, table: ServingTable, df: DataFrame) -> LoadReport:
        """Replace the stored and quarantined rows within the range, and leave those outside it untouched.

        ``created_at`` is set to ``window_end`` so that reruns are deterministic.
        """
        df = df.withColumn("created_at", F.col("window_end"))
        return (
            table.replace_windows(df, self.start, self.end)
            if self.start or self.end
            else table.replace(df)
        )


class BackfilledTable:
    """Backfill target with one row per alert or counter and an ``outcome`` column recording the merge result."""

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        self.spec = spec
        schema = {**spec.columns, "created_at": "timestamp", "outcome": "string"}
        partition_exprs = {"window_start_day": epoch_day("window_start")}
        self.table = PartitionedTable(
            spark, f"{base_dir}/backfilled_{spec.name}", schema, partition_exprs
        )

    def initialize(self, stored_df: DataFrame) -> None:
        """Seed the table with a serving table's latest row per key, unless already initialized."""
        if self.table.is_new():
            latest_df = latest_per_window(stored_df, self.spec)
            self.table.replace(latest_df.withColumn("outcome", F.lit("kept")))

    def merge(self, replayed_df: DataFrame) -> None:
        """Upsert valid replayed rows: insert missing keys and update rows whose stored count is lower.

        Rows are never deleted and counts never decrease, so the merge is idempotent.
        Only the day partitions present in the replay are read and rewritten.
        """
        keys = list(self.spec.key)
        value_cols = [name for name in self.spec.columns if name not in keys]
        updates = pin(
            filter_valid(replayed_df, self.spec).select(
                *keys, F.struct(*value_cols).alias("new")
            )
        )
        is_new = F.col("count").isNull()
        is_higher = F.col("new.count") > F.col("count")
        exprs = {
            **{
                name: F.when(is_new | is_higher, F.col("new")[name]).otherwise(
                    F.col(name)
                )
                for name in value_cols
            },
            "created_at": F.when(is_new, F.col("window_end")).otherwise(
                F.col("created_at")
            ),
            "outcome": F.when(is_new, "inserted")
            .when(is_higher, "updated")
            .otherwise(F.col("outcome")),
        }
        self.table.overwrite(
            self.table.parts_of(updates),
            lambda df: df.join(updates, keys, "full").withColumns(exprs),
        )
