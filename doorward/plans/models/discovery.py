"""Unsupervised detection of anomalous episodes that neither alert rule reports.

Legitimate traffic results in successful logins, and a busy gateway just has higher counts overall.
Hourly metrics for each IP are therefore normalized by successful logins, and baseline thresholds
are learned from hours with at least one login. Activity that is not anomalous at the IP level is
then aggregated by /24 subnet and scored again to detect distributed, low-rate attacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import subnet_of
from doorward.functions.times import HOUR, floor_time, plus_seconds
from doorward.operators.events import filter_has_ip_and_time, filter_not_null, is_action
from doorward.operators.lookup import lookup
from doorward.operators.ordered import with_run_start
from doorward.operators.rules import detect_failed_login_bursts
from doorward.schemas import ACTIONS, CONNECT, LOGIN_FAIL, LOGIN_OK, PORT_SCAN
from doorward.session import pin

# Maps each signal column to the label used in explanations.
SIGNALS = {
    "failures": "failed logins",
    "connections": "connections",
    "scans": "port scans",
    "ports": "ports touched",
    "oddities": "unknown actions",
}


def detect_anomalous_episodes(
    events: DataFrame,
    blacklist: DataFrame,
    quantile: float = 0.995,
    margin: float = 2.0,
) -> DataFrame:
    """Find runs of hours in which an IP or subnet exceeded ``margin`` times a baseline threshold.

    Each threshold is the ``quantile`` of a signal over hours with a login. ``score`` is the episode's
    highest signal-to-threshold ratio, and ``signal`` names the signal that reached it.
    """
    ip_scores = _with_anomaly_score(
        pin(_get_unalerted_hours(events, blacklist)), quantile
    )
    is_anomalous = F.col("score") > margin
    normal_hours = ip_scores.filter(~is_anomalous).withColumn(
        "subject", subnet_of(F.col("subject"))
    )
    by_subnet = filter_not_null(normal_hours, "subject").groupBy("subject", "hour")
    # Distinct port counts are not additive, since IPs can share a port, so take the maximum.
    aggs = [
        (F.max if name == "ports" else F.sum)(name).alias(name)
        for name in ("events", "logins", *SIGNALS)
    ]
    scopes = {
        "address": ip_scores,
        "network": _with_anomaly_score(pin(by_subnet.agg(*aggs)), quantile),
    }
    anomalies = [
        hours.filter(is_anomalous).withColumn("scope", F.lit(name))
        for name, hours in scopes.items()
    ]
    return _group_into_episodes(DataFrame.unionByName(*anomalies))


def _get_unalerted_hours(events: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Aggregate activity by IP and hour, excluding groups that trigger an alert rule."""
    events = filter_has_ip_and_time(events)
    hourly_counts = events.groupBy(
        "ip", floor_time("event_time", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_action(LOGIN_OK)).alias("logins"),
        F.count_if(is_action(LOGIN_FAIL)).alias("failures"),
        F.count_if(is_action(CONNECT)).alias("connections"),
        F.count_if(is_action(PORT_SCAN)).alias("scans"),
        F.count_distinct("port").alias("ports"),
        F.count_if(~F.col("action").isin(*ACTIONS)).alias("oddities"),
    )
    bursts = detect_failed_login_bursts(events).select(
        "ip", floor_time("window_start", HOUR).alias("hour")
    )
    non_burst_hours = hourly_counts.join(bursts, ["ip", "hour"], "left_anti")
    return lookup(
        non_burst_hours, blacklist.select("ip"), ["ip"], "left_anti"
    ).withColumnRenamed("ip", "subject")


def _normalize_by_logins(signal: str) -> Column:
    return F.col(signal) / (F.col("logins") + 1)


def _with_anomaly_score(hours: DataFrame, quantile: float) -> DataFrame:
    """Add ``score``, the highest signal-to-threshold ratio, and ``worst``, a struct describing that signal."""
    aggs = [
        F.greatest(
            F.percentile_approx(_normalize_by_logins(name), quantile), F.lit(1.0)
        )
        for name in SIGNALS
    ]
    thresholds = hours.filter(F.col("logins") > 0).agg(*aggs).first()
    scores = {
        name: _normalize_by_logins(name) / threshold
        for name, threshold in zip(SIGNALS, thresholds)
    }
    signal_structs = [
        F.struct(
            scores[name].alias("score"),
            F.lit(name).alias("signal"),
            F.lit(label).alias("wording"),
            F.col(name).alias("observed"),
            "logins",
            F.lit(threshold).alias("limit"),
        )
        for (name, label), threshold in zip(SIGNALS.items(), thresholds)
    ]
    return hours.withColumns(
        {"score": F.greatest(*scores.values()), "worst": F.greatest(*signal_structs)}
    )


def _group_into_episodes(hours: DataFrame) -> DataFrame:
    intervals = hours.withColumn("end", plus_seconds("hour", HOUR))
    explanation = F.format_string(
        "%d %s against %d successful logins in one hour; up to %.1f per login is normal",
        *[
            F.col("worst")[field]
            for field in ("observed", "wording", "logins", "limit")
        ],
    )
    return (
        with_run_start(intervals, ["scope", "subject"], "hour", "end", gap_seconds=HOUR)
        .groupBy("scope", "subject", F.col("run_start").alias("episode_start"))
        .agg(
            F.max("end").alias("episode_end"),
            F.sum("events").alias("events"),
            F.max("worst").alias("worst"),
        )
        .select("*", "worst.signal", "worst.score", explanation.alias("explanation"))
        .drop("worst")
    )
