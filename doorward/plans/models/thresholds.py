"""Per-IP burst thresholds, learned from history to reduce false positives from busy gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.events import filter_has_ip_and_time
from doorward.operators.ordered import with_percentile
from doorward.operators.rules import BURST_THRESHOLD, count_login_failures
from doorward.schemas import Schema

THRESHOLD_SCHEMA: Schema = {"ip": "string", "threshold": "bigint"}


def learn_thresholds(
    events: DataFrame,
    percent: int = 99,
    min_windows: int = 20,
    default: int = BURST_THRESHOLD,
) -> DataFrame:
    """Return the given percentile of each IP's failed logins per window, where it exceeds ``default``.

    IPs with too little history or a percentile at or below the default are omitted and use the default.
    """
    histogram = (
        count_login_failures(filter_has_ip_and_time(events))
        .groupBy("ip", "count")
        .agg(F.count("*").alias("weight"))
    )
    return (
        with_percentile(histogram, ["ip"], "count", percent)
        .filter(F.col("count") == F.col("percentile"))
        .filter((F.col("total") >= min_windows) & (F.col("count") > default))
        .select("ip", F.col("count").alias("threshold"))
    )
