"""Threat-hunting queries over the event archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorward.operators.events import with_blacklisted
from doorward.plans.hunting import guessing, profiles, rhythm, scanning
from doorward.sources.catalog import read_table


def rolling_failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed-login bursts in a 30-second sliding window, including across fixed-window boundaries."""
    return guessing.detect_rolling_bursts(read_table(spark, data_dir, "event_archive"))


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely compromises: successful logins right after more than five failures."""
    return guessing.detect_successes_after_failures(
        read_table(spark, data_dir, "event_archive")
    )


def slow_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that brute-force logins over a day at a rate too low to trigger a burst alert."""
    return guessing.slow_guessers(read_table(spark, data_dir, "event_archive"))


def subnet_spray_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute-force attempts distributed across a subnet, with few failures per IP."""
    return guessing.detect_subnet_sprays(read_table(spark, data_dir, "event_archive"))


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the burst rule with twelve combinations of window length and threshold."""
    return guessing.sweep_thresholds(read_table(spark, data_dir, "event_archive"))


def port_sweep_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that target more than ten distinct ports in a 30-second window."""
    return scanning.port_sweeps(read_table(spark, data_dir, "event_archive"))


def intrusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's scanners progressed to a failed login and then a successful one."""
    return scanning.build_attack_funnel(read_table(spark, data_dir, "event_archive"))


def frequent_port_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ports that are frequently scanned together, as candidates for new detection rules."""
    return scanning.frequent_port_sets(read_table(spark, data_dir, "event_archive"))


def beaconing_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that connect to a port at regular intervals."""
    return rhythm.detect_beaconing(read_table(spark, data_dir, "event_archive"))


def action_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each action's 15-minute event volume against the preceding 24 hours."""
    return rhythm.score_volume_spikes(read_table(spark, data_dir, "event_archive"))


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per IP with its volume, ports, active period, peak burst and blacklist status."""
    return with_blacklisted(
        profiles.build_activity_profiles(read_table(spark, data_dir, "event_archive")),
        read_table(spark, data_dir, "blacklist"),
    )


def top_ports_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most targeted ports per day and action."""
    return profiles.top_ports(read_table(spark, data_dir, "event_archive"))
