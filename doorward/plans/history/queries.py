"""Replay and maintenance jobs for the event archive in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.history import archive, quality
from doorward.plans.history.replay import BackfilledTable, ArchiveReplay
from doorward.plans.history.retention import TieredArchive
from doorward.schemas import ALERTS, EVENT_COUNTS
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table, table_path
from doorward.sources.serving import ServingTable

RETENTION_CUTOFFS = datetime(2025, 3, 16, 12, tzinfo=UTC), datetime(
    2025, 3, 17, 12, tzinfo=UTC
)


def replay_archive_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Rebuild the alerts table by running the burst and blacklist rules over the archive."""
    table = ServingTable(spark, out_dir or new_run_dir(spark, "replay"), ALERTS)
    replay = ArchiveReplay(spark, table_path(data_dir, "event_archive"), start, end)
    replay.rebuild(table, replay.alerts(read_table(spark, data_dir, "blacklist")))
    return table.read().select(*ALERTS.columns)


def replay_archive_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Rebuild the event_counts table by recomputing counts from the archive."""
    table = ServingTable(spark, out_dir or new_run_dir(spark, "replay"), EVENT_COUNTS)
    replay = ArchiveReplay(spark, table_path(data_dir, "event_archive"), start, end)
    replay.rebuild(table, replay.counts())
    return table.read().select(*EVENT_COUNTS.columns)


def backfill_alerts_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Backfill alerts missed due to downtime or late data by merging a replay into the stored alerts."""
    target = BackfilledTable(spark, out_dir or new_run_dir(spark, "backfill"), ALERTS)
    target.initialize(read_table(spark, data_dir, "alerts"))
    replay = ArchiveReplay(spark, table_path(data_dir, "event_archive"), start, end)
    target.merge(replay.alerts(read_table(spark, data_dir, "blacklist")))
    return target.table.read()


def backfill_counts_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Backfill counter gaps and undercounts by merging in counts recomputed from the archive."""
    target = BackfilledTable(
        spark, out_dir or new_run_dir(spark, "backfill"), EVENT_COUNTS
    )
    target.initialize(read_table(spark, data_dir, "event_counts"))
    target.merge(
        ArchiveReplay(spark, table_path(data_dir, "event_archive"), start, end).counts()
    )
    return target.table.read()


def partition_archive_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the unpartitioned archive into a date-partitioned table and return partition statistics."""
    run_dir = out_dir or new_run_dir(spark, "daily-history")
    history = archive.daily_history(spark, f"{run_dir}/daily_history")
    archive.partition_by_day(read_table(spark, data_dir, "event_archive"), history)
    return archive.summarize_daily_partitions(history)


def expire_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = RETENTION_CUTOFFS,
) -> DataFrame:
    """Roll up expired events into daily summaries and return a summary of both tiers."""
    tiered_archive = TieredArchive(spark, out_dir or new_run_dir(spark, "retention"))
    tiered_archive.initialize(read_table(spark, data_dir, "event_archive"))
    for cutoff in cutoffs:
        tiered_archive.expire(cutoff)
    return tiered_archive.describe()


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and missing or invalid IPs, actions and ports for each archived day."""
    return quality.quality_by_day(read_table(spark, data_dir, "event_archive"))
