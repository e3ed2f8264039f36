"""Blacklist additions and removals, which may arrive out of order and more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.events import (
    filter_has_ip_and_time,
    filter_blacklisted,
    with_blacklisted,
)
from doorward.operators.ordered import with_preceding_aggregates
from doorward.operators.periods import count_between_boundaries
from doorward.operators.rules import (
    WINDOW_SECONDS,
    Windowing,
    to_blacklist_alerts,
    windowed_count,
)
from doorward.schemas import ALERTS, BLACKLIST_UPDATE_SCHEMA, Schema
from doorward.sources.partitioned import KeyedTable

ADD, REMOVE = "add", "remove"

LISTING_SCHEMA: Schema = {
    "ip": "string",
    "update_id": "bigint",
    "effective_at": "timestamp",
    "was_listed": "boolean",
    "listed": "boolean",
}


def with_update_rejection_reason(updates: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid updates."""
    reason = (
        F.when(F.col("ip").isNull(), "no_ip")
        .when(F.col("effective_at").isNull(), "no_time")
        .when(F.col("op").isNull() | ~F.col("op").isin(ADD, REMOVE), "unknown_op")
    )
    return updates.withColumn("reason", reason)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates, with ``listed`` set to the IP's state after each update."""
    valid_updates = with_update_rejection_reason(updates).filter(
        F.col("reason").isNull()
    )
    return valid_updates.select(
        "ip", "update_id", "effective_at", (F.col("op") == ADD).alias("listed")
    )


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    # An initial entry has no effective_at, and nulls sort first, so any update overrides it.
    latest = F.max(F.struct("effective_at", "update_id", "listed"))
    return (
        listings.groupBy("ip")
        .agg(latest.alias("latest"), F.bool_or("was_listed").alias("was_listed"))
        .select("ip", "was_listed", "latest.*")
        .select(*LISTING_SCHEMA)
    )


class StoredBlacklist:
    """Persisted blacklist maintained by upserts, with a quarantine table for invalid updates.

    A removed IP is kept as a tombstone, so that an older, late-arriving addition cannot restore
    it. The full history of valid updates is also retained for point-in-time lookups.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.listings = KeyedTable(
            spark, f"{base_dir}/blacklist", LISTING_SCHEMA, _get_latest_listings
        )
        self.updates = KeyedTable(
            spark,
            f"{base_dir}/blacklist_updates",
            BLACKLIST_UPDATE_SCHEMA,
            DataFrame.distinct,
        )
        quarantine_schema = {**BLACKLIST_UPDATE_SCHEMA, "reason": "string"}
        self.quarantine = KeyedTable(
            spark,
            f"{base_dir}/blacklist_quarantine",
            quarantine_schema,
            DataFrame.distinct,
        )

    def initialize(self, blacklist: DataFrame) -> None:
        initial_values = {
            "update_id": None,
            "effective_at": None,
            "was_listed": True,
            "listed": True,
        }
        columns = [
            F.lit(value).cast(LISTING_SCHEMA[name]).alias(name)
            for name, value in initial_values.items()
        ]
        self.listings.initialize(blacklist.select("ip", *columns))

    def apply(self, updates: DataFrame) -> None:
        checked_updates = with_update_rejection_reason(updates)
        self.quarantine.upsert(checked_updates.filter(F.col("reason").isNotNull()))
        self.updates.upsert(
            checked_updates.filter(F.col("reason").isNull()).drop("reason")
        )
        self.listings.upsert(
            filter_valid_updates(updates).withColumn("was_listed", F.lit(False))
        )

    def read(self) -> DataFrame:
        """Return the currently listed IPs, each with its latest update, if any."""
        return self.listings.read().filter("listed").drop("listed")

    def alerts(
        self, events: DataFrame, window_seconds: int = WINDOW_SECONDS
    ) -> DataFrame:
        """Evaluate the blacklist rule as of each event's time, using the updates stored so far."""
        return alerts_as_of(
            events,
            self.listings.read().filter("was_listed"),
            self.updates.read(),
            window_seconds,
        )


def alerts_as_of(
    events: DataFrame,
    blacklist: DataFrame,
    updates: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Evaluate the blacklist rule against the state of the blacklist as of each event's time."""
    changes = filter_valid_updates(updates).withColumn(
        "at", F.unix_micros("effective_at")
    )
    ever_listed = (
        blacklist.select("ip").union(changes.filter("listed").select("ip")).distinct()
    )
    candidates = filter_blacklisted(filter_has_ip_and_time(events), ever_listed)
    traffic = count_between_boundaries(
        candidates, changes, ["ip"], {"events": F.lit(True)}, window_seconds
    )
    # Shift each change back one microsecond so that it sorts before events with the same timestamp.
    shifted_changes = changes.groupBy("ip", (F.col("at") - 1).alias("at")).agg(
        F.max(F.struct("effective_at", "update_id", "listed")).alias("change")
    )
    timeline = traffic.unionByName(shifted_changes, allowMissingColumns=True)
    hits = (
        with_blacklisted(
            with_preceding_aggregates(
                timeline, ["ip"], "at", maxima={"last_change": "change"}
            ),
            blacklist,
        )
        .filter(
            F.col("events").isNotNull()
            & F.coalesce("last_change.listed", "blacklisted")
        )
        .withColumn("event_time", F.timestamp_micros("at"))
    )
    counts = windowed_count(
        hits, ["ip"], Windowing(window_seconds), count=F.sum("events")
    )
    return to_blacklist_alerts(counts).select(*ALERTS.columns)
