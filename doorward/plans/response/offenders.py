"""Review prioritization for alerted IPs and survival analysis of repeat alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.severity import severity_name, severity_rank
from doorward.functions.times import DAY, MICROS_PER_SECOND, micros_between, time_bucket
from doorward.operators.lookup import lookup
from doorward.operators.verdicts import get_latest_verdicts
from doorward.schemas import ALERTS


def build_review_queue(
    alerts: DataFrame,
    blacklist: DataFrame,
    verdicts: DataFrame,
    now: datetime,
    half_life_seconds: int = 3 * DAY,
) -> DataFrame:
    """Return alerted IPs that are neither blacklisted nor reviewed, each with an ``urgency`` score.

    A low-severity or unranked alert has weight 1, and the weight doubles with each severity level.
    Weights decay exponentially with alert age, halving every ``half_life_seconds``.
    """
    half_lives = micros_between("window_start", F.lit(now)) / (
        half_life_seconds * MICROS_PER_SECOND
    )
    offenders = (
        alerts.filter(F.col("window_start") < now)
        .groupBy(*ALERTS.key)
        .agg(F.max(severity_rank()).alias("rank"))
        .groupBy("ip")
        .agg(
            F.count("*").alias("alerts"),
            F.max("window_start").alias("last_alert_at"),
            severity_name(F.max("rank")).alias("top_severity"),
            F.sum(F.pow(2.0, F.coalesce("rank", F.lit(1)) - 1 - half_lives)).alias(
                "urgency"
            ),
        )
    )
    unreviewed = offenders.join(get_latest_verdicts(verdicts), "ip", "left_anti")
    return lookup(unreviewed, blacklist.select("ip"), ["ip"], "left_anti")


def compute_survival_curve(alerts: DataFrame, now: datetime) -> DataFrame:
    """Estimate ``still_quiet`` per rule: the probability of no repeat alert within ``days`` of an alerted day.

    Only complete UTC days are used. The Kaplan-Meier estimator treats open intervals as right-censored,
    so recently alerted IPs are not mistaken for ones that never alert again.
    """
    day = F.col("day")
    today = time_bucket(F.lit(now), DAY)
    alerted_days = (
        alerts.select("rule", "ip", time_bucket("window_start", DAY).alias("day"))
        .filter(day < today)
        .distinct()
    )
    durations = (
        alerted_days.withColumn(
            "next_day", F.lead(day).over(Window.partitionBy("rule", "ip").orderBy(day))
        )
        .groupBy("rule", (F.coalesce("next_day", today - 1) - day).alias("days"))
        .agg(F.count("*").alias("pauses"), F.count("next_day").alias("returned"))
        .filter(F.col("days") > 0)
    )
    rule_window = Window.partitionBy("rule")
    survival_probability = F.product(1 - F.col("returned") / F.col("watched")).over(
        rule_window.orderBy("days")
    )
    return durations.withColumn(
        "watched", F.sum("pauses").over(rule_window.orderBy(F.desc("days")))
    ).select(
        "rule", "days", "watched", "returned", survival_probability.alias("still_quiet")
    )
