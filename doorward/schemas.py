"""Schemas and shared constants for messages, events and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

# Known actions reported by producers. Other values also occur and are counted under their raw value.
LOGIN_OK = "login_ok"
LOGIN_FAIL = "login_fail"
CONNECT = "connect"
PORT_SCAN = "port_scan"
ACTIONS = (LOGIN_OK, LOGIN_FAIL, CONNECT, PORT_SCAN)

# The rule names stored with each alert.
BURST_RULE = "failed_login_burst"
BLACKLIST_RULE = "blacklisted_ip"
# Label for action counts in outputs that also contain alerts.
ACTION_COUNT = "action_count"

ENVELOPE_SCHEMA: Schema = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "received_at": "timestamp",
}
MESSAGE_SCHEMA: Schema = {**ENVELOPE_SCHEMA, "value": "binary"}
PAYLOAD_SCHEMA: Schema = {
    "ip": "string",
    "action": "string",
    "port": "int",
    "ts": "double",
}
EVENT_SCHEMA: Schema = {**PAYLOAD_SCHEMA, "event_time": "timestamp"}
ACCOUNT_EVENT_SCHEMA: Schema = {
    "ip": "string",
    "account": "string",
    "host": "string",
    "action": "string",
    "event_time": "timestamp",
}
WINDOW_SCHEMA: Schema = {"window_start": "timestamp", "window_end": "timestamp"}

BLACKLIST_SCHEMA: Schema = {"ip": "string", "feed": "string"}
BLACKLIST_UPDATE_SCHEMA: Schema = {
    "update_id": "bigint",
    "ip": "string",
    "op": "string",
    "effective_at": "timestamp",
}
BLOCKED_RANGE_SCHEMA: Schema = {"cidr": "string", "feed": "string"}
VERDICT_SCHEMA: Schema = {
    "ip": "string",
    "hostile": "boolean",
    "reviewed_at": "timestamp",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True)
class TableSpec:
    """Specification of a serving table read by the dashboard.

    ``columns`` are non-nullable and supplied by the writer; the table adds ``id`` and
    ``created_at``. ``key`` identifies one alert or counter, which may have several stored rows
    because each new running total is appended. Most panels filter on ``ranged_on``.
    """

    name: str
    columns: Schema
    key: tuple[str, ...]
    max_lengths: Mapping[str, int]
    ranged_on: str
    takes_zero_characters: bool = True

    @property
    def clocks(self) -> tuple[str, ...]:
        """The timestamp columns that panels and replays use in time range filters."""
        return tuple(dict.fromkeys(["window_start", self.ranged_on]))

    @property
    def stored(self) -> Schema:
        return {"id": "bigint", **self.columns, "created_at": "timestamp"}


ALERTS = TableSpec(
    name="alerts",
    columns={
        **WINDOW_SCHEMA,
        "ip": "string",
        "rule": "string",
        "count": "bigint",
        "severity": "string",
    },
    key=(*WINDOW_SCHEMA, "ip", "rule"),
    max_lengths={"ip": 64, "rule": 64, "severity": 16},
    ranged_on="created_at",
)
EVENT_COUNTS = TableSpec(
    name="event_counts",
    columns={**WINDOW_SCHEMA, "action": "string", "count": "bigint"},
    key=(*WINDOW_SCHEMA, "action"),
    max_lengths={"action": 32},
    ranged_on="window_start",
)
