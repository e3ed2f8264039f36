"""Password spraying detection: attacks with few guesses per account, so no single IP-account pair stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import HOUR, floor_time
from doorward.operators.events import filter_action, filter_not_null, is_action
from doorward.operators.lookup import lookup
from doorward.operators.rules import (
    BURST_THRESHOLD,
    HIGH_SEVERITY_THRESHOLD,
    burst_severity,
)
from doorward.schemas import LOGIN_FAIL, LOGIN_OK

_ALERT_KEY = ["window_start", "kind", "subject"]


def detect_password_spraying(
    events: DataFrame,
    window_seconds: int = HOUR,
    threshold: int = BURST_THRESHOLD,
    high_threshold: int = HIGH_SEVERITY_THRESHOLD,
) -> DataFrame:
    """Find, per window, IPs with failed logins to many accounts and accounts with failed logins from many IPs.

    An attempt is an IP-account pair with a failure. It ``succeeded`` if a successful login follows its first failure.
    """
    logins = filter_not_null(
        filter_action(events, LOGIN_FAIL, LOGIN_OK), "ip", "account", "event_time"
    )
    logins = logins.withColumn("window_start", floor_time("event_time", window_seconds))
    failed_at, succeeded_at = (
        F.when(is_action(action), F.col("event_time"))
        for action in (LOGIN_FAIL, LOGIN_OK)
    )
    attempts = (
        logins.groupBy("window_start", "ip", "account")
        .agg(
            F.count(failed_at).alias("failures"),
            (F.max(succeeded_at) > F.min(failed_at)).alias("succeeded"),
        )
        .filter(F.col("failures") > 0)
    )
    alerts = (
        _explode_alert_kinds(attempts)
        .groupBy(*_ALERT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            burst_severity(F.count("*"), high_threshold).alias("severity"),
            F.sum("failures").alias("failures"),
            F.count_if("succeeded").alias("succeeded"),
        )
        .filter(F.col("attempts") > threshold)
    )
    return (
        lookup(
            _explode_alert_kinds(filter_action(logins, LOGIN_FAIL)), alerts, _ALERT_KEY
        )
        .groupBy(*alerts.columns)
        .agg(F.count_distinct("host").alias("hosts"))
        .select(*_ALERT_KEY, "attempts", "severity", "failures", "hosts", "succeeded")
    )


def _explode_alert_kinds(df: DataFrame) -> DataFrame:
    subjects = F.create_map(
        F.lit("many_accounts"), "ip", F.lit("many_addresses"), "account"
    )
    return df.select("*", F.explode(subjects).alias("kind", "subject"))
