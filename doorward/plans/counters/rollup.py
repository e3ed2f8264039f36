"""Deduplication and hourly rollup of the streaming job's counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_datetime,
    floor_time,
    micros_between,
)
from doorward.operators.rules import WINDOW_SECONDS
from doorward.schemas import Schema
from doorward.sources.tables import ParquetTable

HOURLY_COUNT_SCHEMA: Schema = {
    "hour_start": "timestamp",
    "action": "string",
    "total": "bigint",
    "windows": "bigint",
    "peak_count": "bigint",
    "peak_start": "timestamp",
}


def filter_live_windows(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Keep rows with the streaming job's window duration. Other rows were loaded manually and overlap them."""
    return counts.filter(
        micros_between("window_start", "window_end")
        == window_seconds * MICROS_PER_SECOND
    )


def get_final_live_counts(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the streaming job's final ``count`` for each window and action."""
    live_counts = filter_live_windows(counts, window_seconds)
    return live_counts.groupBy("window_start", "action").agg(
        F.max("count").alias("count")
    )


def hourly_counts(counts: DataFrame) -> DataFrame:
    """Compute the event total and peak window per hour and action. Ties go to the earliest window."""
    return (
        get_final_live_counts(counts)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "action")
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("windows"),
            F.max("count").alias("peak_count"),
            F.min_by("window_start", F.struct(-F.col("count"), "window_start")).alias(
                "peak_start"
            ),
        )
    )


def refresh_hourly_counts(
    table: ParquetTable, counts: DataFrame, start: datetime | None = None
) -> None:
    """Recompute the rollup from the hour containing ``start`` onward, or in full if ``start`` is None."""
    if start is None:
        table.replace(hourly_counts(counts))
    else:
        hour = floor_datetime(start, HOUR)
        table.replace_where(
            F.col("hour_start") >= hour,
            hourly_counts(counts.filter(F.col("window_start") >= hour)),
        )
