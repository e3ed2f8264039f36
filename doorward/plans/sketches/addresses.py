"""Approximate distinct IP counts, heavy hitters and detection of unseen IPs."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import DAY, floor_datetime, utc_day
from doorward.operators.bloom import filter_definitely_absent
from doorward.operators.events import (
    filter_action,
    filter_has_ip_and_time,
    filter_not_null,
)
from doorward.plans.history.archive import read_archive
from doorward.schemas import ACTIONS, Schema
from doorward.sources.tables import ParquetTable

DAILY_SKETCH_SCHEMA: Schema = {"day": "date", "events": "bigint", "sketch": "binary"}

_MERGE_BUCKETS = 64


def build_daily_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of each day's IPs: by default at most 16 KB, with about 0.8% error.

    Spark stores one byte per bucket.
    """
    # Hash the IP because the sketch ignores empty strings, which must count as an IP here.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), lg_config_k)
    return (
        filter_has_ip_and_time(events)
        .groupBy(utc_day("event_time").alias("day"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def refresh_daily_sketches(
    table: ParquetTable, archive: str, start: datetime | None = None
) -> None:
    """Rebuild sketches from the day containing ``start`` onwards, or for all days if ``start`` is None."""
    if start is None:
        table.replace(build_daily_sketches(read_archive(table.spark, archive)))
    else:
        day = floor_datetime(start, DAY)
        table.replace_where(
            F.col("day") >= day.date(),
            build_daily_sketches(read_archive(table.spark, archive, day)),
        )


def estimate_rolling_unique_ips(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct IPs per day and over a trailing window of ``days`` days, using only the sketches."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("events"))).alias("events"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_ips"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_ips"),
        )
        .filter(F.col("events").isNotNull())
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find IPs with at least ``min_share`` of an action's events, using fixed memory per task.

    A frequent-items sketch with k counters overestimates a count by at most 3.5 / k of the total.
    k is sized for half of ``error``, so no IP below ``min_share - error`` is reported.
    """
    max_items_tracked = F.lit(math.ceil(7 / error))
    top_k = F.lit(math.ceil(1 / (min_share - error)))
    # Salt the grouping key: with only four actions, four tasks would otherwise merge all partial sketches.
    partial_sketches = (
        filter_not_null(filter_action(events, *ACTIONS), "ip")
        .select("action", "ip", (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .groupBy("action", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("ip"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("events"),
        )
    )
    return (
        partial_sketches.groupBy("action")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("events").alias("action_total"),
        )
        .withColumn(
            "top",
            F.explode(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .select(
            "action",
            F.col("top.item").alias("ip"),
            F.col("top.count").alias("estimate"),
            "action_total",
        )
        .filter(F.col("estimate") >= F.col("action_total") * (min_share - error / 2))
    )


def find_unseen_ips(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return source IPs that are definitely absent from the Bloom filter of known IPs."""
    source_ips = (
        filter_not_null(events, "ip")
        .groupBy("ip")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return filter_definitely_absent(source_ips, "ip", bloom_filter)
