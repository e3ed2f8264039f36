"""Completeness and latency metrics for message delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    floor_time,
    micros_between,
    plus_seconds,
    time_bucket,
)
from doorward.operators.events import (
    filter_plausible_time,
    filter_not_null,
    is_ahead_of_arrival,
)
from doorward.operators.lookup import lookup
from doorward.operators.ordered import with_preceding_aggregates, with_previous
from doorward.operators.rules import LATENESS_SECONDS, WINDOW_SECONDS
from doorward.session import pin

ALLOWED_LATENESS_SECONDS = (0, 10, 30, 60, 300, 3600)
DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def find_offset_gaps(messages: DataFrame, block_size: int = 4096) -> DataFrame:
    """Find the ranges of missing offsets between messages in each partition.

    A log has few partitions and few gaps, so sorting each partition would be both skewed and
    wasteful. Offsets are unique, so a count identifies the contiguous blocks. Each of those
    collapses to a single range, and only messages in blocks with gaps are shuffled.
    """
    offsets = messages.select(
        "msg_partition",
        floor_div(F.col("msg_offset"), block_size).alias("block"),
        "msg_offset",
        "received_at",
    )
    bounds = {
        "low": F.min("msg_offset"),
        "high": F.max("msg_offset"),
        "low_at": F.min_by("received_at", "msg_offset"),
        "high_at": F.max_by("received_at", "msg_offset"),
    }
    block_keys = ["msg_partition", "block"]
    blocks = pin(
        offsets.groupBy(*block_keys).agg(
            F.count("*").alias("messages"),
            *[expr.alias(name) for name, expr in bounds.items()],
        )
    )
    is_contiguous = F.col("messages") > F.col("high") - F.col("low")
    point_ranges = lookup(
        offsets,
        blocks.filter(~is_contiguous).select(*block_keys),
        block_keys,
        "left_semi",
    ).select("msg_partition", "msg_offset", "msg_offset", "received_at", "received_at")
    ranges = (
        blocks.filter(is_contiguous)
        .select("msg_partition", *bounds)
        .union(point_ranges)
    )

    prev_end = F.col("previous.high")
    next_start = F.col("low")
    return (
        with_previous(
            ranges, ["msg_partition"], list(bounds), chunk_width=64 * block_size
        )
        .filter(next_start - 1 > prev_end)
        .select(
            "msg_partition",
            (prev_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - prev_end - 1).alias("missing_count"),
            F.col("previous.high_at").alias("received_before"),
            F.col("low_at").alias("received_after"),
        )
    )


def sweep_allowed_lateness(
    decoded: DataFrame,
    lateness_values: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count dropped events per allowed lateness, assuming the watermark advances after every arrival.

    This is an upper bound, since a streaming job only advances its watermark between micro-batches.
    """
    window_end = (time_bucket("event_time", window_seconds) + 1) * (
        window_seconds * MICROS_PER_SECOND
    )
    arrivals = (
        filter_plausible_time(decoded)
        .groupBy(
            F.unix_micros("received_at").alias("arrival"),
            window_end.alias("window_end"),
        )
        .agg(
            F.count("*").alias("events"),
            F.max(F.unix_micros("event_time")).alias("newest"),
        )
    )
    lateness_us = F.col("clock") - F.col("window_end")
    drop_count_cols = {seconds: f"dropped_{seconds}" for seconds in lateness_values}
    window_counts = (
        with_preceding_aggregates(
            arrivals,
            [],
            "arrival",
            maxima={"clock": "newest"},
            chunk_width=10 * MICROS_PER_SECOND,
        )
        .groupBy("window_end")
        .agg(
            F.sum("events").alias("events"),
            *[
                F.sum(
                    F.when(lateness_us >= seconds * MICROS_PER_SECOND, F.col("events"))
                ).alias(name)
                for seconds, name in drop_count_cols.items()
            ],
        )
    )
    metrics = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.zeroifnull(F.sum("events")).alias("events"),
            F.zeroifnull(F.sum(name)).alias("dropped"),
            F.count(name).alias("windows_hit"),
        )
        for seconds, name in drop_count_cols.items()
    ]
    return window_counts.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def estimate_delay_quantiles(decoded: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate sender-to-broker delay quantiles, in microseconds, per partition and arrival hour.

    Each task summarizes its delays in a mergeable sketch. The relative rank error of a quantile
    is at most ``1 / accuracy``.
    """
    delay = micros_between("event_time", "received_at")
    summary = (
        filter_not_null(decoded, "event_time")
        .groupBy("msg_partition", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(delay).alias("max_us"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return summary.select(
        "msg_partition", "hour_start", "messages", *quantiles, "max_us"
    )


def find_timestamp_errors(
    decoded: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Find senders with messages that the detection rules skip because of their timestamps.

    A message is ``untimed`` (null event time), ``ahead`` (timestamped after its arrival) or
    ``expired`` (received past its window's allowed lateness, in broker time). A high ``unseen_share``
    indicates a faulty clock, or an attacker backdating events to evade detection.
    """
    expiry = plus_seconds(
        floor_time("event_time", window_seconds), window_seconds + lateness_seconds
    )
    delay = micros_between("event_time", "received_at")
    return (
        filter_not_null(decoded, "ip")
        .groupBy("ip")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("event_time").isNull()).alias("untimed"),
            F.count_if(is_ahead_of_arrival()).alias("ahead"),
            F.count_if(F.col("received_at") >= expiry).alias("expired"),
            F.min(delay).alias("min_delay_us"),
            F.max(delay).alias("max_delay_us"),
        )
        .withColumn(
            "unseen_share",
            (F.col("untimed") + F.col("ahead") + F.col("expired")) / F.col("messages"),
        )
        .filter(F.col("unseen_share") > 0)
    )
