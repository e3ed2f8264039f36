"""Traffic from blocked networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.lookup import lookup
from doorward.operators.networks import NETWORK_KEYS, parse_ranges, with_prefixes


def summarize_range_hits(events: DataFrame, blocked_ranges: DataFrame) -> DataFrame:
    """Summarize the activity of each IP in a blocked range, using the longest prefix match.

    Events are aggregated to one row per IP before the join.
    """
    activity = events.groupBy("ip").agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return (
        lookup(with_prefixes(activity), parse_ranges(blocked_ranges), NETWORK_KEYS)
        .groupBy(*activity.columns)
        .agg(F.max_by("cidr", "length").alias("cidr"))
        .select("ip", "cidr", "events", "first_seen", "last_seen")
    )
