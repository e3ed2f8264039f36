"""Coverage and quality metrics for blacklist feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.events import filter_blacklisted
from doorward.operators.verdicts import get_latest_verdicts


def evaluate_feeds(
    blacklist: DataFrame, events: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Summarize each feed's IPs, their traffic and their analyst verdicts.

    The ``exclusive`` metrics cover IPs that no other feed lists, showing what would be lost by
    dropping the feed. Entries with a null feed are grouped as a separate feed.
    """
    listings = blacklist.select("feed", "ip").distinct()
    traffic = (
        filter_blacklisted(events, blacklist)
        .groupBy("ip")
        .agg(F.count("*").alias("events"))
    )
    ip_stats = (
        listings.groupBy("ip")
        .agg((F.count("*") == 1).alias("is_exclusive"))
        .join(traffic, "ip", "left")
        .join(get_latest_verdicts(verdicts), "ip", "left")
    )
    return (
        listings.join(ip_stats, "ip")
        .groupBy("feed")
        .agg(
            F.count("*").alias("listed_ips"),
            F.count_if("is_exclusive").alias("exclusive_ips"),
            F.count("events").alias("active_ips"),
            F.zeroifnull(F.sum("events")).alias("events"),
            F.zeroifnull(F.sum(F.when(F.col("is_exclusive"), F.col("events")))).alias(
                "exclusive_events"
            ),
            F.count_if("hostile").alias("hostile_ips"),
            F.count_if(~F.col("hostile")).alias("harmless_ips"),
        )
    )
