"""Audits of the stored counters for overcounts, undercounts and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_time,
    time_bucket,
    utc_day,
)
from doorward.operators.events import filter_not_null
from doorward.operators.ordered import with_previous
from doorward.operators.periods import Period, count_in_periods
from doorward.operators.rules import WINDOW_SECONDS
from doorward.plans.counters.rollup import filter_live_windows, get_final_live_counts
from doorward.schemas import EVENT_COUNTS
from doorward.session import pin


def compute_daily_overcount(counts: DataFrame) -> DataFrame:
    """Compare the sum of all stored running totals with the sum of final totals, per day and action."""
    counters = counts.groupBy(*EVENT_COUNTS.key).agg(
        F.count("*").alias("rows"),
        F.sum("count").alias("summed"),
        F.max("count").alias("final"),
    )
    return (
        counters.groupBy(utc_day("window_start").alias("day"), "action")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.count("*").alias("counters"),
            F.sum("summed").alias("stored_sum"),
            F.sum("final").alias("true_sum"),
        )
        .withColumn("overcount", F.col("stored_sum") - F.col("true_sum"))
    )


def reconcile_counts(
    counts: DataFrame, events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Reconcile stored window counts with counts recomputed from the archive, per day and action."""
    archive_counts = (
        filter_not_null(events, "event_time", "action")
        .groupBy(
            floor_time("event_time", window_seconds).alias("window_start"), "action"
        )
        .agg(F.count("*").alias("archived"))
    )
    stored = F.col("count")
    archived = F.col("archived")
    return (
        get_final_live_counts(counts, window_seconds)
        .join(archive_counts, ["window_start", "action"], "full")
        .groupBy(utc_day("window_start").alias("day"), "action")
        .agg(
            F.count_if(stored == archived).alias("windows_equal"),
            F.count_if(stored != archived).alias("windows_different"),
            F.count_if(archived.isNull()).alias("only_stored"),
            F.count_if(stored.isNull()).alias("only_archived"),
            F.zeroifnull(F.sum(stored)).alias("stored_total"),
            F.zeroifnull(F.sum(archived)).alias("archived_total"),
        )
    )


def find_outages(
    counts: DataFrame, events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find gaps between stored windows and count the archived events in each gap."""
    # Windows that start in the same time bucket overlap, so they merge into one contiguous interval.
    covered_intervals = (
        filter_live_windows(counts, window_seconds)
        .groupBy(time_bucket("window_start", window_seconds))
        .agg(
            F.min(F.unix_micros("window_start")).alias("start"),
            F.max(F.unix_micros("window_end")).alias("end"),
        )
    )
    gaps = (
        with_previous(
            covered_intervals, [], ["start", "end"], chunk_width=DAY * MICROS_PER_SECOND
        )
        .filter(F.col("start") > F.col("previous.end"))
        .select(
            F.timestamp_micros("previous.end").alias("outage_start"),
            F.timestamp_micros("start").alias("outage_end"),
        )
    )
    period = Period(F.col("outage_start"), F.col("outage_end"))
    return count_in_periods(
        pin(gaps),
        filter_not_null(events, "event_time"),
        [],
        {"archived_events": period},
    )
