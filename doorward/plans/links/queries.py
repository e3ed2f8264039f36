"""Link analysis queries over the event archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.links import kinship, risk
from doorward.sources.catalog import read_table


def similar_scanner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs that scan nearly the same ports and so probably run the same tool."""
    return kinship.find_similar_scanners(read_table(spark, data_dir, "event_archive"))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns of IPs linked, directly or transitively, by concurrent failed-login bursts."""
    return kinship.find_campaigns(read_table(spark, data_dir, "event_archive"))


def blacklist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scanner by graph proximity to blacklisted scanners, to suggest blacklist candidates."""
    return risk.propagate_risk(
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "blacklist"),
    )
