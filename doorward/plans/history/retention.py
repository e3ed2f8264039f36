"""Archive retention: limit storage by rolling up old events into one summary per day, IP and action."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    NULL_DAY,
    epoch_day,
    epoch_micros,
    utc_day,
)
from doorward.schemas import EVENT_SCHEMA, Schema
from doorward.sources.files import Folder
from doorward.sources.partitioned import KeyedTable, PartitionedTable

DAILY_SUMMARY_SCHEMA: Schema = {
    "day": "date",
    "ip": "string",
    "action": "string",
    "events": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}


class TieredArchive:
    """Archive with recent events in ``raw`` and older ones aggregated in ``summaries``, both partitioned by day.

    An expiry reads only the partitions up to its cutoff and rewrites only the one containing the cutoff. It is
    recorded in a write-ahead journal, and both of its steps are idempotent. An interrupted expiry is therefore
    completed by the next one, regardless of its cutoff, and no event is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = PartitionedTable(
            spark,
            f"{base_dir}/raw",
            EVENT_SCHEMA,
            {"event_day": epoch_day("event_time")},
        )
        partition_exprs = {"event_day": F.unix_date("day")}
        self.summaries = KeyedTable(
            spark,
            f"{base_dir}/summaries",
            DAILY_SUMMARY_SCHEMA,
            _merge_summaries,
            partition_exprs,
        )
        self._journal = Folder(spark, f"{base_dir}/expiries")

    def initialize(self, events: DataFrame) -> None:
        """Seed the raw tier with ``events``, unless already initialized."""
        if self.raw.is_new():
            self.raw.replace(events)

    def expire(self, cutoff: datetime) -> None:
        """Move events before the cutoff into the summary tier. Events with a null event_time stay in ``raw``."""
        self._finish_last_expiry()
        entry = self._journal.scratch()
        (entry / f"cutoff={epoch_micros(cutoff)}").make()
        entry.move_to(self._journal.next("expiry"))
        self._finish_last_expiry()

    def describe(self) -> DataFrame:
        """Return daily summaries of both tiers, with a ``tier`` column."""
        tiers = {
            "summary": self.summaries.read(),
            "raw": _merge_summaries(_to_summaries(self.raw.read())),
        }
        summary, raw = (
            df.select(F.lit(tier).alias("tier"), *DAILY_SUMMARY_SCHEMA)
            for tier, df in tiers.items()
        )
        return summary.union(raw)

    def _finish_last_expiry(self) -> None:
        expiry_id = self._journal.last("expiry")
        entry = self._journal / f"expiry={expiry_id}"
        if not expiry_id or (entry / "finished").exists():
            return
        (cutoff,) = entry.numbers("cutoff")
        partitions = {
            part
            for part in self.raw.folders()
            if NULL_DAY < part[0] <= cutoff // (DAY * MICROS_PER_SECOND)
        }
        is_expired = F.col("event_time") < F.timestamp_micros(F.lit(cutoff))
        self.summaries.upsert(
            _to_summaries(self.raw.read(partitions.__contains__).filter(is_expired)),
            f"expiry-{expiry_id}",
        )
        self.raw.overwrite(partitions, lambda events: events.filter(~is_expired))
        (entry / "finished").make()


def _to_summaries(events: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    return events.select(
        utc_day(event_time), "ip", "action", F.lit(1), event_time, event_time
    ).toDF(*DAILY_SUMMARY_SCHEMA)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day", "ip", "action").agg(
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
