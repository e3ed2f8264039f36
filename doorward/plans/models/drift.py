"""Data drift between live traffic and the history used to fit thresholds and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.network import is_ipv4, is_valid_port
from doorward.functions.times import HOUR, time_bucket
from doorward.operators.events import filter_not_null
from doorward.schemas import ACTIONS


def compute_traffic_drift(live: DataFrame, history: DataFrame) -> DataFrame:
    """Compute drift of timestamped events per arrival hour and feature, against that hour of day in history.

    ``drift`` is the total variation distance: the fraction of events whose value would have to change
    to match the baseline distribution. ``risen`` is the value whose share increased the most.
    """
    current = _compute_hourly_distributions(
        live, time_bucket("received_at", HOUR)
    ).withColumn("hour_of_day", F.pmod("hour", F.lit(24)))
    baseline = _compute_hourly_distributions(
        history, F.pmod(time_bucket("event_time", HOUR), F.lit(24))
    ).select(
        F.col("hour").alias("hour_of_day"),
        "feature",
        "value",
        F.col("share").alias("usual_share"),
    )
    share_delta = F.col("share") - F.col("usual_share")
    largest_increase = F.max(F.struct(share_delta, "value", "share", "usual_share"))
    return (
        current.join(baseline, ["hour_of_day", "feature", "value"], "left")
        .fillna({"usual_share": 0.0})
        .groupBy(
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "feature"
        )
        .agg(
            F.sum("count").alias("events"),
            F.sum(F.greatest(share_delta, F.lit(0.0))).alias("drift"),
            largest_increase["value"].alias("risen"),
            largest_increase["share"].alias("risen_share"),
            largest_increase["usual_share"].alias("usual_share"),
        )
    )


def _compute_hourly_distributions(events: DataFrame, hour: Column) -> DataFrame:
    """Compute each feature value's hourly ``share``. Cardinality is bounded by the number of ports."""
    features = {
        "action": F.when(F.col("action").isin(*ACTIONS), F.col("action")),
        "port": F.when(is_valid_port(), F.col("port").cast("string")),
        "first_octet": F.when(is_ipv4(F.col("ip")), F.substring_index("ip", ".", 1)),
    }
    return (
        filter_not_null(events, "event_time")
        .select(
            hour.alias("hour"),
            *[
                F.ifnull(value, F.lit("other")).alias(name)
                for name, value in features.items()
            ],
        )
        .unpivot("hour", list(features), "feature", "value")
        .groupBy("hour", "feature", "value")
        .count()
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(Window.partitionBy("hour", "feature")),
        )
    )
