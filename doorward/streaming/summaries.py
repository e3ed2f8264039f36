"""Incrementally maintained summary tables over all events, including late arrivals.

Each event is mapped to a partial aggregate, and these can be merged in any order. There is therefore no
watermark to drop late events and no growing state store: each micro-batch is aggregated and upserted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import (
    MINUTE,
    epoch_day,
    floor_time,
    plus_seconds,
    time_bucket,
)
from doorward.operators.constraints import filter_valid
from doorward.operators.events import filter_has_ip_and_time, is_action
from doorward.operators.ordered import with_run_start
from doorward.operators.rules import WINDOW_SECONDS
from doorward.schemas import EVENT_COUNTS, LOGIN_FAIL, LOGIN_OK, WINDOW_SCHEMA, Schema
from doorward.sources.partitioned import KeyedTable

SESSION_GAP_SECONDS = 5 * MINUTE

# Tables keyed by IP are rewritten one bucket at a time. A table's bucket count cannot change after creation.
IP_BUCKETS = 16

RULE_COUNTS_SCHEMA: Schema = {
    **WINDOW_SCHEMA,
    "ip": "string",
    "failures": "bigint",
    "hits": "bigint",
}
REGISTRY_ENTRY_SCHEMA: Schema = {
    "ip": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "events": "bigint",
    "failures": "bigint",
    "last_action": "string",
    "is_new": "boolean",
}
SESSION_SCHEMA: Schema = {
    "ip": "string",
    "session_start": "timestamp",
    "last_event_at": "timestamp",
    "events": "bigint",
    "failures": "bigint",
    "logins": "bigint",
}


def window_day_partitioning() -> dict[str, Column]:
    return {"window_start_day": epoch_day("window_start")}


def _ip_bucket_partitioning(num_buckets: int) -> dict[str, Column]:
    return {"bucket": F.pmod(F.xxhash64("ip"), F.lit(num_buckets))}


def open_rule_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of cumulative ``count_failures_and_hits`` results, used to derive both rules' alerts."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*WINDOW_SCHEMA, "ip").agg(
            F.sum("failures").alias("failures"), F.sum("hits").alias("hits")
        )

    return KeyedTable(
        spark, path, RULE_COUNTS_SCHEMA, sum_counts, window_day_partitioning()
    )


def open_counter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the counter table, which has one row per window and action so that sums do not double-count."""
    return KeyedTable(
        spark, path, EVENT_COUNTS.columns, _sum_counters, window_day_partitioning()
    )


def as_counters(events: DataFrame) -> DataFrame:
    window_start = floor_time("event_time", WINDOW_SECONDS)
    increments = events.select(
        window_start.alias("window_start"),
        plus_seconds(window_start, WINDOW_SECONDS).alias("window_end"),
        "action",
        F.lit(1).alias("count"),
    )
    return filter_valid(increments, EVENT_COUNTS)


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*EVENT_COUNTS.key).agg(F.sum("count").alias("count"))


def open_registry_table(
    spark: SparkSession, path: str, num_buckets: int = IP_BUCKETS
) -> KeyedTable:
    """Open the registry table, which has one row for every IP ever seen."""
    return KeyedTable(
        spark,
        path,
        REGISTRY_ENTRY_SCHEMA,
        _merge_registry_entries,
        _ip_bucket_partitioning(num_buckets),
    )


def to_registry_entries(events: DataFrame, is_new: bool) -> DataFrame:
    return filter_has_ip_and_time(events).select(
        "ip",
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
        F.lit(1).alias("events"),
        F.when(is_action(LOGIN_FAIL), 1).otherwise(0).alias("failures"),
        F.col("action").alias("last_action"),
        F.lit(is_new).alias("is_new"),
    )


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    agg_exprs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
        F.bool_and("is_new").alias("is_new"),
    ]
    last_action = F.max(F.struct("last_seen", "last_action"))["last_action"].alias(
        "last_action"
    )
    # A max over strings forces a sort-based aggregation, so pre-aggregate to reduce the rows to sort.
    by_action = entries.groupBy("ip", "last_action").agg(*agg_exprs)
    return (
        by_action.groupBy("ip")
        .agg(*agg_exprs, last_action)
        .select(*REGISTRY_ENTRY_SCHEMA)
    )


def open_session_table(
    spark: SparkSession,
    path: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    num_buckets: int = IP_BUCKETS,
) -> KeyedTable:
    """Open the session table, which has one row per session. A late event may extend a session or merge two."""
    return KeyedTable(
        spark,
        path,
        SESSION_SCHEMA,
        partial(merge_sessions, gap_seconds=gap_seconds),
        _ip_bucket_partitioning(num_buckets),
    )


def as_sessions(events: DataFrame) -> DataFrame:
    return filter_has_ip_and_time(events).select(
        "ip",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("last_event_at"),
        F.lit(1).alias("events"),
        F.when(is_action(LOGIN_FAIL), 1).otherwise(0).alias("failures"),
        F.when(is_action(LOGIN_OK), 1).otherwise(0).alias("logins"),
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge sessions from the same IP that are at most ``gap_seconds`` apart."""
    agg_exprs = [
        F.max("last_event_at").alias("last_event_at"),
        *[F.sum(name).alias(name) for name in ("events", "failures", "logins")],
    ]
    partial_sessions = sessions.groupBy(
        "ip", time_bucket("session_start", gap_seconds)
    ).agg(F.min("session_start").alias("start"), *agg_exprs)
    return (
        with_run_start(partial_sessions, ["ip"], "start", "last_event_at", gap_seconds)
        .groupBy("ip", F.col("run_start").alias("session_start"))
        .agg(*agg_exprs)
    )
