"""Traffic summaries by source IP and destination port."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.network import is_valid_port
from doorward.functions.times import time_bucket, utc_day
from doorward.operators.events import filter_action, filter_not_null, is_action
from doorward.operators.rules import WINDOW_SECONDS
from doorward.schemas import ACTIONS, LOGIN_FAIL, LOGIN_OK, PORT_SCAN


def build_activity_profiles(events: DataFrame) -> DataFrame:
    """Build one profile row per IP. Aggregating ports and times separately yields far fewer intermediate rows."""
    events = filter_not_null(events, "ip")
    return _summarize_port_usage(events).join(_summarize_timing(events), "ip")


def _summarize_port_usage(events: DataFrame) -> DataFrame:
    count_exprs = {
        "events": F.count("*"),
        "logins": F.count_if(is_action(LOGIN_OK)),
        "failures": F.count_if(is_action(LOGIN_FAIL)),
        "scans": F.count_if(is_action(PORT_SCAN)),
    }
    port_sort_key = F.when(
        F.col("port").isNotNull(), F.struct(-F.col("events"), "port")
    )
    return (
        events.groupBy("ip", "port")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("ip")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.count("port").alias("ports"),
            F.min_by("port", port_sort_key).alias("top_port"),
        )
    )


def _summarize_timing(events: DataFrame) -> DataFrame:
    failure_bucket = F.when(
        is_action(LOGIN_FAIL), time_bucket("event_time", WINDOW_SECONDS)
    )
    return (
        events.groupBy("ip", utc_day("event_time").alias("day"), failure_bucket)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(failure_bucket).alias("failures"),
        )
        .groupBy("ip")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count_distinct("day").alias("active_days"),
            F.max("failures").alias("peak_failures"),
        )
    )


def top_ports(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ports by event count per day and known action, with their traffic share."""
    port_counts = (
        filter_not_null(filter_action(events, *ACTIONS), "event_time")
        .filter(is_valid_port())
        .groupBy(utc_day("event_time").alias("day"), "action", "port")
        .agg(F.count("*").alias("events"), F.count_distinct("ip").alias("ips"))
    )
    # Each window partition has at most 65,535 ports to rank.
    day_action_window = Window.partitionBy("day", "action")
    return port_counts.select(
        "day",
        "action",
        F.row_number()
        .over(day_action_window.orderBy(F.desc("events"), "port"))
        .alias("position"),
        "port",
        "events",
        "ips",
        (F.col("events") / F.sum("events").over(day_action_window)).alias("share"),
    ).filter(F.col("position") <= k)
