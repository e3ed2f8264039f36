"""Table-backed event history, for jobs that must look up past events when late data arrives.

Spark's state store would have to retain every event indefinitely; a time-ordered table is much cheaper.
Each batch reads only the days and time buckets it touches, and shuffles only the rows it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import MINUTE, epoch_day, time_bucket
from doorward.operators.lookup import lookup
from doorward.schemas import Schema
from doorward.session import pin
from doorward.sources.partitioned import PartitionedTable

# A longer IN list would skip too little data to justify the larger query plan.
_MAX_LISTED_SLOTS = 4096


class EventStateStore:
    """Stores rows partitioned by ``event_time`` day and sorted by ``slot``, a time bucket of ``slot_seconds``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, slot_seconds: int = MINUTE
    ):
        self.columns = list(schema)
        self.slot_seconds = slot_seconds
        day_partitioning = {
            "event_day": epoch_day(F.timestamp_seconds(F.col("slot") * slot_seconds))
        }
        self.table = PartitionedTable(
            spark,
            path,
            {**schema, "slot": "bigint"},
            day_partitioning,
            sort_by=["slot"],
        )

    @property
    def slot(self) -> Column:
        return time_bucket("event_time", self.slot_seconds)

    def has_write(self, write_id: str) -> bool:
        return self.table.has_write(write_id)

    def append(self, events: DataFrame, write_id: str) -> None:
        self.table.append(events.withColumn("slot", self.slot), write_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def recall(self, keys_df: DataFrame, **derived_columns: Column) -> DataFrame:
        """Return the events matching ``keys_df`` on ``slot`` and on any other stored or derived columns it contains.

        Partition pruning skips other days, file statistics skip other slots, and the rest is filtered before any shuffle.
        """
        keys_df = pin(keys_df.distinct())
        events = self.table.read(self.table.parts_of(keys_df).__contains__)
        slots = [
            slot
            for (slot,) in keys_df.select("slot").distinct().take(_MAX_LISTED_SLOTS + 1)
        ]
        if 0 < len(slots) <= _MAX_LISTED_SLOTS:
            events = events.filter(
                f"slot IN ({', '.join(f'{slot}L' for slot in sorted(slots))})"
            )
        return lookup(
            events.withColumns(derived_columns), keys_df, keys_df.columns, "left_semi"
        ).select(*self.columns)
