"""Quarantine messages that would be silently dropped or disrupt the streaming job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.events import decode_events, is_ahead_of_arrival
from doorward.schemas import (
    ALERTS,
    ENVELOPE_SCHEMA,
    EVENT_SCHEMA,
    EVENT_COUNTS,
    MESSAGE_SCHEMA,
    Schema,
    TableSpec,
)
from doorward.sources.files import Folder
from doorward.sources.tables import ParquetTable

QUARANTINED_MESSAGE_SCHEMA: Schema = {**MESSAGE_SCHEMA, "reason": "string"}


def _is_null_or_too_long(col_name: str, spec: TableSpec) -> Column:
    return F.col(col_name).isNull() | (F.length(col_name) > spec.max_lengths[col_name])


def with_rejection_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a decoded message fails, or null if it is valid."""
    reason = (
        F.when(F.zeroifnull(F.octet_length("value")) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("event_time").isNull(), "no_time")
        .when(is_ahead_of_arrival(), "future_time")
        .when(_is_null_or_too_long("ip", ALERTS), "bad_ip")
        .when(_is_null_or_too_long("action", EVENT_COUNTS), "bad_action")
    )
    return decoded.withColumn("reason", reason)


class MessageRouter:
    """Route each message to exactly one of two tables: ``accepted`` or ``quarantined``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = Folder(spark, base_dir)
        self.accepted = ParquetTable(
            spark, f"{base_dir}/accepted", {**ENVELOPE_SCHEMA, **EVENT_SCHEMA}
        )
        self.quarantined = ParquetTable(
            spark, f"{base_dir}/quarantined", QUARANTINED_MESSAGE_SCHEMA
        )

    def load(self, messages: DataFrame) -> None:
        """Overwrite both tables in a single pass. Only quarantined messages keep their raw payload."""
        is_invalid = F.col("reason").isNotNull()
        routed = with_rejection_reason(decode_events(messages)).select(
            *ENVELOPE_SCHEMA,
            *EVENT_SCHEMA,
            F.when(is_invalid, F.col("value")).alias("value"),
            "reason",
            F.when(is_invalid, "quarantined").otherwise("accepted").alias("verdict"),
        )
        staging_dir = self.folder.stage(routed, ["verdict"])
        for verdict, table in {
            "accepted": self.accepted,
            "quarantined": self.quarantined,
        }.items():
            partition_dir = staging_dir / f"verdict={verdict}"
            partition_dir.make()
            table.replace_with_staged(partition_dir)
