"""Read the archive and partition it by day so that replays can use partition pruning."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import utc_day
from doorward.operators.events import filter_time_range
from doorward.schemas import EVENT_SCHEMA, to_ddl
from doorward.sources.tables import ParquetTable

# Partition value for a null event_time, and prefix of the streaming job's monthly partitions for off-day arrivals.
UNKNOWN_DATE = "unknown"
OFF_DAY_PARTITION_PREFIX = "other-"


def daily_history(spark: SparkSession, path: str) -> ParquetTable:
    """Return an archive table partitioned by the UTC date of event_time."""
    return ParquetTable(
        spark, path, {**EVENT_SCHEMA, "event_date": "string"}, ["event_date"]
    )


def with_archive_partition(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column used by the streaming job.

    The few events not received on the day of their event_time share one partition per month. With daily
    partitions, late data and clock skew would spread every batch over many small files.
    """
    day = utc_day("event_time")
    date = day.cast("string")
    month = F.concat(
        F.lit(OFF_DAY_PARTITION_PREFIX), F.substring(day.cast("string"), 1, 7)
    )
    partition = (
        F.when(day.isNull(), UNKNOWN_DATE)
        .when(day == utc_day("received_at"), date)
        .otherwise(month)
    )
    return events.withColumn("event_date", partition)


def read_archive(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read events from ``start`` to ``end`` inclusive, pruning partitions outside that range.

    ``path`` can be the streaming job's archive, a daily history table, or any Parquet files with the event columns.
    """
    history = daily_history(spark, path)
    events = (
        spark.read.schema(to_ddl(history.schema)).parquet(path)
        if history.is_new()
        else history.read()
    )
    partition = F.col("event_date")
    min_date = F.replace(partition, F.lit(OFF_DAY_PARTITION_PREFIX)).try_cast("date")
    max_date = F.when(
        partition.startswith(OFF_DAY_PARTITION_PREFIX), F.last_day(min_date)
    ).otherwise(min_date)
    is_unprunable = min_date.isNull() & ~partition.eqNullSafe(UNKNOWN_DATE)
    if start is not None:
        events = events.filter(
            is_unprunable | (max_date >= start.astimezone(UTC).date())
        )
    if end is not None:
        events = events.filter(is_unprunable | (min_date <= end.astimezone(UTC).date()))
    return filter_time_range(events, "event_time", start, end).select(*EVENT_SCHEMA)


def partition_by_day(events: DataFrame, history: ParquetTable) -> None:
    """Overwrite ``history`` with ``events`` after verifying the staged copy's row count and checksum."""
    date = F.coalesce(utc_day("event_time").cast("string"), F.lit(UNKNOWN_DATE))
    # Rebalancing coalesces a low-volume date into one file and splits a skewed date across many tasks.
    partitioned = events.withColumn("event_date", date).hint("rebalance", "event_date")
    staged = history.stage(partitioned.sortWithinPartitions("event_date", "event_time"))
    expected = _compute_fingerprint(events)
    written = _compute_fingerprint(history.scan(staged))
    if written != expected:
        raise RuntimeError(
            f"The copy in {staged.path} has {written}, but the archive {expected}."
        )
    history.replace_with_staged(staged)


def summarize_daily_partitions(history: ParquetTable) -> DataFrame:
    """Return the row count, event time range and file count of each date partition."""
    return (
        history.scan(history.generation())
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count_distinct("_metadata.file_name").alias("file_count"),
        )
    )


def _compute_fingerprint(events: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    checksum = F.sum(F.xxhash64(*EVENT_SCHEMA).cast("decimal(28, 0)"))
    return events.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()
