"""Data quality queries over the recorded message log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.events import decode_events
from doorward.plans.messages import delivery
from doorward.plans.messages.triage import MessageRouter
from doorward.schemas import EVENT_SCHEMA
from doorward.session import new_run_dir
from doorward.sources.catalog import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, with nulls for fields that cannot be parsed."""
    decoded = decode_events(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("msg_partition", "msg_offset", *EVENT_SCHEMA)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the log into accepted and quarantined tables, and return the latter with rejection reasons."""
    router = MessageRouter(spark, out_dir or new_run_dir(spark, "message-triage"))
    router.load(read_table(spark, data_dir, "topic_messages"))
    payload_size = F.zeroifnull(F.octet_length("value")).cast("bigint")
    return router.quarantined.read().select(
        "msg_partition", "msg_offset", "reason", payload_size.alias("value_bytes")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost messages as ranges of missing offsets."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the worst-case number of dropped events for several allowed lateness values."""
    return delivery.sweep_allowed_lateness(
        decode_events(read_table(spark, data_dir, "topic_messages"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sender-to-broker delay quantiles per partition and hour."""
    return delivery.estimate_delay_quantiles(
        decode_events(read_table(spark, data_dir, "topic_messages"))
    )


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose events bypass the rules due to missing or future timestamps, or late arrival."""
    return delivery.find_timestamp_errors(
        decode_events(read_table(spark, data_dir, "topic_messages"))
    )
