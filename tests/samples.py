"""Helpers for building small test inputs. All IP addresses and events in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from doorward.schemas import ALERTS, EVENT_SCHEMA, EVENT_COUNTS, MESSAGE_SCHEMA
from doorward.sources.catalog import TABLE_SCHEMAS, create_literal_dataframe, table_path

BASE_TIME = datetime(2025, 3, 31)
TODAY = BASE_TIME.date()
YESTERDAY = BASE_TIME.date() - timedelta(days=1)

# Durations in seconds.
TICK, HOUR, DAY = 1e-6, 3600, 86_400

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "binary": pyarrow.binary(),
    "boolean": pyarrow.bool_(),
    "double": pyarrow.float64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}
_id_sequence = count(1)


def at(seconds: float | None) -> datetime | None:
    """Return ``BASE_TIME`` plus ``seconds`` as a naive UTC datetime, matching query results."""
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def aware_timestamp(seconds: float) -> datetime:
    """Return ``at(seconds)`` as a timezone-aware UTC datetime, as required for timestamp arguments."""
    return at(seconds).replace(tzinfo=UTC)


def event(
    seconds: float | None,
    ip: str | None = "a",
    action: str | None = "login_fail",
    port: int | None = 22,
):
    return (
        ip,
        action,
        port,
        None if seconds is None else aware_timestamp(seconds).timestamp(),
        at(seconds),
    )


def login_row(
    seconds: float | None,
    account: str | None,
    host: str | None,
    ip: str | None = "a",
    action="login_ok",
):
    return ip, account, host, action, at(seconds)


def raw_message(
    value: bytes | None,
    received: float = 0,
    partition: int = 0,
    offset: int | None = None,
):
    return (
        partition,
        next(_id_sequence) if offset is None else offset,
        at(received),
        value,
    )


def message_row(
    seconds: float, ip="a", action="login_fail", port=22, received: float | None = None
):
    payload = {
        "ip": ip,
        "action": action,
        "port": port,
        "ts": aware_timestamp(seconds).timestamp(),
    }
    return raw_message(
        json.dumps(payload).encode(), seconds if received is None else received
    )


def alert_row(
    start: float,
    ip="a",
    rule="failed_login_burst",
    count=6,
    severity="medium",
    created=0.0,
    length=30.0,
):
    """Build a stored alert row; ``created`` is the offset in seconds from the window start."""
    created_at = None if created is None else at(start + created)
    return (
        next(_id_sequence),
        at(start),
        at(start + length),
        ip,
        rule,
        count,
        severity,
        created_at,
    )


def counter_row(start: float, action="connect", count=1, length=30.0):
    return (
        next(_id_sequence),
        at(start),
        at(start + length),
        action,
        count,
        at(start + length),
    )


def make_events_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_dataframe(spark, rows, EVENT_SCHEMA)


def make_messages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_dataframe(spark, rows, MESSAGE_SCHEMA)


def make_alerts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_dataframe(spark, rows, ALERTS.stored)


def make_counters_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_dataframe(spark, rows, EVENT_COUNTS.stored)


def make_blacklist_df(spark: SparkSession, *ips: str) -> DataFrame:
    return create_literal_dataframe(spark, [(ip,) for ip in ips], {"ip": "string"})


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = pyarrow.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in schema.items()]
        )
        records = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(records, arrow_schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
