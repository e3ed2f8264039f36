"""Queries that maintain and analyze the blacklists in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.blacklists import feeds, lookback, ranges, updates
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table


def apply_blacklist_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply updates to a stored blacklist and return the currently listed IPs."""
    stored_blacklist = updates.StoredBlacklist(
        spark, out_dir or new_run_dir(spark, "blacklist")
    )
    stored_blacklist.initialize(read_table(spark, data_dir, "blacklist"))
    stored_blacklist.apply(read_table(spark, data_dir, "blacklist_updates"))
    return stored_blacklist.read()


def blacklist_as_of_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blacklist alerts for archived events, applying each update from its effective time."""
    return updates.alerts_as_of(
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "blacklist"),
        read_table(spark, data_dir, "blacklist_updates"),
    )


def new_listing_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each newly blacklisted IP's activity while unlisted, particularly its successful logins."""
    return lookback.summarize_pre_listing_traffic(
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "blacklist"),
        read_table(spark, data_dir, "blacklist_updates"),
    )


def blocked_range_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs in the event archive that fall within a blocked CIDR range."""
    return ranges.summarize_range_hits(
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "blocked_ranges"),
    )


def blacklist_feed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's exclusive traffic coverage and false positives."""
    return feeds.evaluate_feeds(
        read_table(spark, data_dir, "blacklist"),
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "ip_verdicts"),
    )
