"""Precision and recall of each rule against analyst verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.verdicts import get_latest_verdicts
from doorward.schemas import WINDOW_SCHEMA

MIN_ALERT_THRESHOLDS = (1, 2, 5, 10, 20)


def precision_by_rule(
    alerts: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[int] = MIN_ALERT_THRESHOLDS,
) -> DataFrame:
    """Evaluate the effect of blocking an IP once a rule has raised ``min_alerts`` alerts for it.

    ``precision`` is the fraction of blocked, reviewed IPs that are hostile, and ``recall`` is the
    fraction of all hostile IPs that are blocked. Each is null if its denominator is zero.
    """
    latest_verdicts = get_latest_verdicts(verdicts)
    total_hostile = latest_verdicts.agg(F.count_if("hostile")).scalar()
    return (
        alerts.groupBy("ip", "rule")
        .agg(F.count_distinct(*WINDOW_SCHEMA).alias("alerts"))
        .join(latest_verdicts, "ip", "left")
        .withColumn("min_alerts", F.explode(F.lit(list(thresholds))))
        .filter(F.col("alerts") >= F.col("min_alerts"))
        .groupBy("rule", "min_alerts")
        .agg(
            F.count("*").alias("ips"),
            F.count("hostile").alias("reviewed_ips"),
            F.count_if("hostile").alias("hostile_ips"),
        )
        .withColumn("precision", F.try_divide("hostile_ips", "reviewed_ips"))
        .withColumn("recall", F.try_divide("hostile_ips", total_hostile))
    )
