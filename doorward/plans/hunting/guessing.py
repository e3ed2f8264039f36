"""Detect brute-force login patterns that evade the fixed-window threshold rule."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import subnet_of
from doorward.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    floor_time,
    time_bucket,
    utc_day,
)
from doorward.operators.events import (
    filter_action,
    filter_has_ip_and_time,
    filter_not_null,
    is_action,
)
from doorward.operators.lookup import filter_groups
from doorward.operators.ordered import (
    assign_overlapping_chunks,
    with_preceding_aggregates,
)
from doorward.operators.rules import BURST_THRESHOLD, WINDOW_SECONDS, burst_severity
from doorward.schemas import LOGIN_FAIL, LOGIN_OK

# Width of a time chunk, as a multiple of its lookback (the overlap with the previous chunk).
_LOOKBACKS_PER_CHUNK = 6


def _filter_failed_logins(events: DataFrame) -> DataFrame:
    return filter_action(filter_has_ip_and_time(events), LOGIN_FAIL)


def detect_rolling_bursts(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Detect failed-login bursts in a sliding window, reported by the fixed window they peak in.

    The rolling count is the cumulative count at a failure minus that at the start of its sliding window.
    A count prefilter finds the few time chunks that can exceed the threshold, so only those are sorted.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    chunk_width = window_us * _LOOKBACKS_PER_CHUNK
    event_us = F.col("at")
    rolling_count = F.col("rolling")
    failures = _filter_failed_logins(events).select(
        "ip", F.unix_micros("event_time").alias("at")
    )
    chunked = assign_overlapping_chunks(failures, "at", window_us, chunk_width)
    counts = (
        filter_groups(chunked, ["chunk", "ip"], F.count("*") > threshold)
        .groupBy("chunk", "ip", event_us)
        .count()
    )
    boundaries = counts.withColumn(
        "position", F.explode(F.array(event_us, event_us - window_us + 1))
    )
    is_failure = F.col("position") == event_us
    boundaries = boundaries.withColumn("count", F.when(is_failure, F.col("count")))
    signed_total = F.when(is_failure, F.col("before") + F.col("count")).otherwise(
        -F.col("before")
    )
    return (
        with_preceding_aggregates(
            boundaries, ["chunk", "ip"], "position", sums={"before": "count"}
        )
        .filter(F.col("chunk") == floor_div(event_us, chunk_width))
        .groupBy("chunk", "ip", event_us)
        .agg(F.sum(signed_total).alias("rolling"), F.sum("count").alias("count"))
        .groupBy(
            "chunk",
            "ip",
            F.timestamp_micros(floor_div(event_us, window_us) * window_us).alias(
                "window_start"
            ),
        )
        .agg(
            F.timestamp_micros(
                F.min(F.when(rolling_count > threshold, event_us))
            ).alias("first_over"),
            F.max(rolling_count).alias("peak_count"),
            burst_severity(F.max(rolling_count)).alias("severity"),
            F.sum("count").alias("window_count"),
        )
        .filter(F.col("peak_count") > threshold)
        .drop("chunk")
    )


def detect_successes_after_failures(
    events: DataFrame,
    lookback_seconds: int = 5 * MINUTE,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Detect successful logins that follow more than ``threshold`` recent consecutive failures.

    Each failure is attributed to the IP's next success, within the time chunk containing that success.
    A count prefilter finds the few chunks that can match, so only their events are sorted.
    """
    lookback_us = lookback_seconds * MICROS_PER_SECOND
    chunk_width = lookback_us * _LOOKBACKS_PER_CHUNK
    event_us = F.col("at")
    success_us = F.col("next_success")
    failure_count = F.count_if(is_action(LOGIN_FAIL))
    has_success = F.bool_or(is_action(LOGIN_OK))
    logins = filter_action(filter_has_ip_and_time(events), LOGIN_FAIL, LOGIN_OK)
    attempts = logins.select("ip", "action", F.unix_micros("event_time").alias("at"))
    chunked = assign_overlapping_chunks(attempts, "at", lookback_us, chunk_width)
    counts = (
        filter_groups(
            chunked, ["chunk", "ip"], (failure_count > threshold) & has_success
        )
        .groupBy("chunk", "ip", "at")
        .agg(failure_count.alias("failures"), has_success.alias("got_in"))
    )
    # Negate the timestamps so that a running maximum finds the next success.
    time_reversed = counts.withColumns(
        {"position": -event_us, "success": F.when(F.col("got_in"), -event_us)}
    )
    return (
        with_preceding_aggregates(
            time_reversed,
            ["chunk", "ip"],
            "position",
            maxima={"later_success": "success"},
        )
        .withColumn("next_success", -F.coalesce("success", "later_success"))
        .filter(
            (F.col("failures") > 0)
            & (success_us - event_us <= lookback_us)
            & (floor_div(success_us, chunk_width) == F.col("chunk"))
        )
        .groupBy("chunk", "ip", F.timestamp_micros(success_us).alias("success_at"))
        .agg(
            F.sum("failures").alias("failures"),
            F.timestamp_micros(F.min(event_us)).alias("first_failure_at"),
        )
        .filter(F.col("failures") > threshold)
        .drop("chunk")
    )


def slow_guessers(
    events: DataFrame, daily_threshold: int = 20, burst_threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Return each IP and day with many failed logins, no successful login and no burst alert."""
    failed_at = F.when(is_action(LOGIN_FAIL), F.col("event_time"))
    window_counts = (
        filter_action(filter_has_ip_and_time(events), LOGIN_FAIL, LOGIN_OK)
        .groupBy(
            "ip",
            utc_day("event_time").alias("day"),
            time_bucket(failed_at, WINDOW_SECONDS).alias("slot"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min(failed_at).alias("first"),
            F.max(failed_at).alias("last"),
        )
    )
    return (
        window_counts.groupBy("ip", "day")
        .agg(
            F.sum("count").alias("failures"),
            F.count("*").alias("windows"),
            F.min("first").alias("first_failure_at"),
            F.max("last").alias("last_failure_at"),
            # A day's successful logins have no failure time, so they form one group with a null slot.
            F.bool_or(
                F.col("slot").isNull() | (F.col("count") > burst_threshold)
            ).alias("is_ruled_out"),
        )
        .filter((F.col("failures") > daily_threshold) & ~F.col("is_ruled_out"))
        .drop("is_ruled_out")
    )


def detect_subnet_sprays(
    events: DataFrame,
    window_seconds: int = 5 * MINUTE,
    max_failures_per_ip: int = BURST_THRESHOLD,
    address_threshold: int = 5,
) -> DataFrame:
    """Detect windows in which many IPs in one /24 subnet each had only a few failed logins."""
    low_volume_ips = (
        _filter_failed_logins(events)
        .groupBy(floor_time("event_time", window_seconds).alias("window_start"), "ip")
        .count()
        .filter(F.col("count") <= max_failures_per_ip)
        .withColumn("subnet", subnet_of(F.col("ip")))
    )
    return (
        filter_not_null(low_volume_ips, "subnet")
        .groupBy("window_start", "subnet")
        .agg(F.count("*").alias("ips"), F.sum("count").alias("failures"))
        .filter(F.col("ips") > address_threshold)
    )


def sweep_thresholds(
    events: DataFrame,
    window_lengths: Sequence[int] = (30, 60, 300),
    thresholds: Sequence[int] = (3, 5, 10, 20),
) -> DataFrame:
    """Backtest the burst rule for each combination of window length and threshold.

    Events are pre-aggregated once, into time buckets sized to the GCD of the window lengths.
    """
    bucket_start = floor_time("event_time", math.gcd(*window_lengths)).alias(
        "slot_start"
    )
    bucket_counts = _filter_failed_logins(events).groupBy("ip", bucket_start).count()
    window_counts = (
        bucket_counts.withColumn("length", F.explode(F.lit(list(window_lengths))))
        .groupBy(
            "ip", "length", floor_div(F.unix_seconds("slot_start"), F.col("length"))
        )
        .agg(F.sum("count").alias("count"))
    )
    alerts_by_ip = (
        window_counts.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(F.col("count") > F.col("threshold"))
        .groupBy("ip", "length", "threshold")
        .agg(
            F.count("*").alias("alerts"),
            F.lit(1).alias("ips"),
            F.sum("count").alias("failures"),
        )
    )

    def build_metrics(length: int, threshold: int):
        matches_params = (F.col("length") == length) & (F.col("threshold") == threshold)
        sums = [
            F.zeroifnull(F.sum(F.when(matches_params, F.col(name)))).alias(name)
            for name in ("alerts", "ips", "failures")
        ]
        return F.struct(
            F.lit(length).alias("window_seconds"),
            F.lit(threshold).alias("threshold"),
            *sums,
        )

    metrics = [build_metrics(*params) for params in product(window_lengths, thresholds)]
    return alerts_by_ip.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
