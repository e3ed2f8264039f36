"""Queries that recommend blocks and reviews from the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.dashboard.queries import AS_OF
from doorward.plans.response import bans, blocking, offenders
from doorward.sources.catalog import read_table


def temporary_ban_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, alerts and logins that a ten-minute ban after each burst would have prevented."""
    return bans.simulate_temporary_bans(read_table(spark, data_dir, "event_archive"))


def block_range_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend CIDR ranges to block, each the smallest that covers its hostile IPs."""
    return blocking.recommend_block_ranges(
        blocking.find_hostile_networks(read_table(spark, data_dir, "ip_verdicts")),
        read_table(spark, data_dir, "blocked_ranges"),
        read_table(spark, data_dir, "event_archive"),
    )


def analyst_review_queue(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return alerted IPs awaiting a verdict, scored by alert severity and recency."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("alerts", "blacklist", "ip_verdicts")
    ]
    return offenders.build_review_queue(*tables, now)


def offender_return_curve(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate how soon alerted IPs alert again, to help decide when blacklist entries can expire."""
    return offenders.compute_survival_curve(read_table(spark, data_dir, "alerts"), now)
