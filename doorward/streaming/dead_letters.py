"""Dead-letter storage for the raw bytes of invalid messages. The archive holds only what could be decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.times import HOUR, floor_time
from doorward.operators.events import decode_events, filter_not_null
from doorward.plans.messages.triage import (
    QUARANTINED_MESSAGE_SCHEMA,
    with_rejection_reason,
)
from doorward.sources.tables import ParquetTable
from doorward.streaming import sinks
from doorward.streaming.runtime import Launcher

_QUERY_NAME = "dead_letters"


class DeadLetterTable:
    """A table of messages the streaming job cannot process, each with its rejection reason."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = ParquetTable(
            spark, f"{output_dir}/{_QUERY_NAME}", QUARANTINED_MESSAGE_SCHEMA
        )

    def start(self, messages: DataFrame, launcher: Launcher) -> StreamingQuery:
        rejected_df = filter_not_null(
            with_rejection_reason(decode_events(messages)), "reason"
        ).select(*QUARANTINED_MESSAGE_SCHEMA)
        return sinks.emit_changelog(rejected_df, self.table, launcher, _QUERY_NAME)

    def by_hour(self) -> DataFrame:
        """Count rejected messages and bytes by hour and reason, with the first message's partition and offset."""
        first_message = F.min(F.struct("received_at", "msg_partition", "msg_offset"))
        return (
            self.table.read()
            .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "reason")
            .agg(
                F.count("*").alias("messages"),
                F.zeroifnull(F.sum(F.octet_length("value"))).alias("value_bytes"),
                first_message["msg_partition"].alias("first_partition"),
                first_message["msg_offset"].alias("first_offset"),
            )
        )
