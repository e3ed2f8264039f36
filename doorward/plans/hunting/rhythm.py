"""Detect temporal traffic anomalies: beaconing and volume spikes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import MINUTE, time_bucket
from doorward.operators.events import filter_action, filter_not_null
from doorward.operators.ordered import with_percentile, with_previous
from doorward.schemas import CONNECT


def detect_beaconing(
    events: DataFrame,
    min_gaps: int = 20,
    tolerance: Fraction = Fraction(1, 10),
    min_regular_share: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Detect (ip, port) pairs where most gaps between connections are close to the median gap."""
    group_keys = ["ip", "port"]
    connection_times = (
        filter_not_null(filter_action(events, CONNECT), *group_keys, "event_time")
        .select(*group_keys, F.unix_micros("event_time").alias("at"))
        .distinct()
    )
    gap_counts = (
        filter_not_null(with_previous(connection_times, group_keys, ["at"]), "previous")
        .groupBy(*group_keys, (F.col("at") - F.col("previous.at")).alias("gap"))
        .agg(F.count("*").alias("weight"))
    )
    median = F.col("percentile")
    is_regular = (
        F.abs(F.col("gap") - median) * tolerance.denominator
        <= median * tolerance.numerator
    )
    is_mostly_regular = (
        F.col("regular_gaps") * min_regular_share.denominator
        >= F.col("gaps") * min_regular_share.numerator
    )
    return (
        with_percentile(gap_counts, group_keys, "gap", 50)
        .filter((F.col("total") >= min_gaps) & is_regular)
        .groupBy(*group_keys)
        .agg(
            F.max("total").alias("gaps"),
            F.sum("weight").alias("regular_gaps"),
            F.max(median).alias("median_gap_us"),
        )
        .filter(is_mostly_regular)
    )


def score_volume_spikes(
    events: DataFrame, bucket_seconds: int = 15 * MINUTE, baseline_buckets: int = 96
) -> DataFrame:
    """Compute the z-score of each action's volume per time bucket against a trailing baseline.

    Empty buckets count as 0 in the baseline. They do not affect its sums, so no gap filling is needed.
    """
    bucket_counts = (
        filter_not_null(events, "action", "event_time")
        .groupBy("action", time_bucket("event_time", bucket_seconds).alias("slot"))
        .agg(F.count("*").alias("events"))
    )
    baseline_window = (
        Window.partitionBy("action").orderBy("slot").rangeBetween(-baseline_buckets, -1)
    )
    # Decimals keep the variance exact; doubles risk catastrophic cancellation on large, nearly equal squares.
    volume = F.col("events").cast("decimal(15, 0)")
    total = F.zeroifnull(F.sum(volume).over(baseline_window))
    sum_squares = F.zeroifnull(F.sum(volume * volume).over(baseline_window))
    bucket_stats = bucket_counts.select(
        "action",
        F.timestamp_seconds(F.col("slot") * bucket_seconds).alias("slot_start"),
        "events",
        (total.cast("double") / baseline_buckets).alias("baseline_mean"),
        (
            F.sqrt(sum_squares * baseline_buckets - total * total) / baseline_buckets
        ).alias("baseline_sd"),
    )
    deviation = F.col("events") - F.col("baseline_mean")
    return bucket_stats.withColumn(
        "score", deviation / F.greatest("baseline_sd", F.lit(1.0))
    )
