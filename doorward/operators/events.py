"""Decode and filter events. All functions support both batch and streaming input."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions import payload
from doorward.functions.times import plus_seconds
from doorward.operators.lookup import lookup
from doorward.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA

# Clock skew tolerance: how far a sender's clock may run ahead of the broker's.
MAX_SECONDS_AHEAD = 30

Blacklist = DataFrame | Collection[str]


def decode_events(messages: DataFrame, column: str = "value") -> DataFrame:
    """Add ip, action, port, ts, event_time and ``is_object`` to each message.

    Malformed messages never raise or get dropped: a field of the wrong type is null, and all
    fields are null if the value is not a JSON object.
    """
    text = F.col(column).cast("string")
    is_canonical = F.col("_is_usual")
    parsed = F.col("_parsed")
    # Spark's JSON parser allocates an 8 KB buffer per string, so use it only for non-canonical payloads.
    classified_df = (
        messages.withColumn(
            "_is_usual", text.isNotNull() & payload.has_canonical_layout(text)
        )
        .withColumn("_parsed", F.when(~is_canonical, payload.parse_payload(text)))
        .withColumn("is_object", is_canonical | payload.is_json_object(text, parsed))
    )

    def extract_field(name: str) -> Column:
        fast_path = F.when(is_canonical, payload.extract_canonical_field(text, name))
        return fast_path.when(
            F.col("is_object"), payload.payload_field(text, parsed, name)
        )

    decoded_df = with_event_time(
        classified_df.withColumns(
            {name: extract_field(name) for name in PAYLOAD_SCHEMA}
        )
    )
    # The generator blocks predicate pushdown. Without it, Spark would inline the parse into every
    # downstream filter on a decoded field and parse each message several times.
    return decoded_df.select(
        *messages.columns, F.inline(F.array(F.struct(*EVENT_SCHEMA, "is_object")))
    )


def decode_action(messages: DataFrame, action: str, column: str = "value") -> DataFrame:
    """Decode the events with the given action, without parsing messages that cannot match.

    A JSON string is either literal or escaped, so a match must contain the action or a backslash.
    """
    text = F.col(column).cast("string")
    candidates = messages.filter(text.contains(action) | text.contains("\\"))
    return filter_action(decode_events(candidates, column), action)


def with_event_time(events: DataFrame, column: str = "ts") -> DataFrame:
    return events.withColumn("event_time", payload.event_time(F.col(column)))


def is_action(action: str) -> Column:
    return F.col("action") == action


def is_ahead_of_arrival(tolerance_seconds: int = MAX_SECONDS_AHEAD) -> Column:
    return F.col("event_time") > plus_seconds("received_at", tolerance_seconds)


def filter_plausible_time(
    events: DataFrame, tolerance_seconds: int = MAX_SECONDS_AHEAD
) -> DataFrame:
    """Drop events with a null or future event time; one future-dated event would expire every open window."""
    return events.filter(~is_ahead_of_arrival(tolerance_seconds))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of these columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_has_ip_and_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ip and event_time."""
    return filter_not_null(events, "ip", "event_time")


def filter_action(events: DataFrame, *actions: str) -> DataFrame:
    """Keep events with one of the given actions. Matching is case- and whitespace-sensitive."""
    return events.filter(F.col("action").isin(*actions))


def filter_blacklisted(events: DataFrame, blacklist: Blacklist) -> DataFrame:
    """Keep events whose ip exactly matches the blacklist: a DataFrame with an ``ip`` column, or a collection."""
    if isinstance(blacklist, DataFrame):
        return lookup(events, blacklist.select("ip"), ["ip"], "left_semi")
    return events.filter(F.col("ip").isin(*blacklist))


def with_blacklisted(df: DataFrame, blacklist: Blacklist) -> DataFrame:
    """Add a ``blacklisted`` flag for the row's ip. Duplicate blacklist entries do not duplicate rows."""
    if isinstance(blacklist, DataFrame):
        flagged_df = lookup(
            df,
            blacklist.select("ip", F.lit(True).alias("blacklisted")).distinct(),
            ["ip"],
            "left",
        )
    else:
        flagged_df = df.withColumn("blacklisted", F.col("ip").isin(*blacklist))
    return flagged_df.fillna({"blacklisted": False})


def is_in_range(
    column: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Test whether the column is between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    meets_lower_bound = F.lit(True) if start is None else F.col(column) >= F.lit(start)
    return meets_lower_bound & (
        F.lit(True) if end is None else F.col(column) <= F.lit(end)
    )


def filter_time_range(
    df: DataFrame,
    column: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    return df.filter(is_in_range(column, start, end))
