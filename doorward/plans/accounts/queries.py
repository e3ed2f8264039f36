"""Threat hunting queries over the host login logs in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.plans.accounts import habits, reach, spraying
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table

LAST_WEEK_START = datetime(2025, 3, 24, tzinfo=UTC)


def account_spray_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with failed logins from one IP to over five accounts, or from over five IPs to one account."""
    return spraying.detect_password_spraying(
        read_table(spark, data_dir, "account_events")
    )


def compromise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and hosts reachable from a blacklisted IP, with their earliest exposure times."""
    events = read_table(spark, data_dir, "account_events")
    return reach.compromise_reach(events, read_table(spark, data_dir, "blacklist"))


def unusual_host_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Fit the host access model on logins before ``start`` and score new accesses to detect lateral movement."""
    logins = reach.filter_successful_logins(
        read_table(spark, data_dir, "account_events")
    )
    model = habits.HostAccessModel(
        spark, f"{out_dir or new_run_dir(spark, 'habits')}/host_model"
    )
    model.fit(logins.filter(F.col("event_time") < start))
    return model.score(
        habits.get_first_accesses(
            logins, read_table(spark, data_dir, "ip_verdicts"), start
        )
    )
