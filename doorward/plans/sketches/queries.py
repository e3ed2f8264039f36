"""Sketch-based queries over the IPs in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.operators.bloom import FILTER_BLOCK_SCHEMA, build_filter
from doorward.operators.events import decode_events
from doorward.plans.sketches import addresses
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table, table_path
from doorward.sources.tables import ParquetTable


def approx_unique_ips_rolling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Save daily sketches and use them to estimate distinct IPs per day and trailing week."""
    run_dir = out_dir or new_run_dir(spark, "sketches")
    sketch_table = ParquetTable(
        spark, f"{run_dir}/daily_ip_sketches", addresses.DAILY_SKETCH_SCHEMA
    )
    addresses.refresh_daily_sketches(
        sketch_table, table_path(data_dir, "event_archive"), start
    )
    return addresses.estimate_rolling_unique_ips(sketch_table.read())


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that account for at least 0.5% of an action's events."""
    return addresses.find_heavy_hitters(read_table(spark, data_dir, "event_archive"))


def approx_unseen_ips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all archived IPs, and return the topic's source IPs that are absent from it."""
    run_dir = out_dir or new_run_dir(spark, "sketches")
    filter_table = ParquetTable(
        spark, f"{run_dir}/known_ip_filter", FILTER_BLOCK_SCHEMA
    )
    filter_table.replace(
        build_filter(read_table(spark, data_dir, "event_archive"), "ip")
    )
    return addresses.find_unseen_ips(
        decode_events(read_table(spark, data_dir, "topic_messages")),
        filter_table.read(),
    )
