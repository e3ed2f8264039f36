"""Encode and parse the event wire format: one UTF-8 JSON object with the keys ip, action, port and ts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorward.functions.times import MICROS_PER_SECOND
from doorward.schemas import PAYLOAD_SCHEMA, to_ddl

# 2100-01-01 in Unix seconds. Greater values are usually milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 4_102_444_800

CORRUPT_RECORD_FIELD = "_unparsed"

# Spark's JSON reader also parses these strings as infinity, but the wire format does not allow them.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

# Matches nearly all messages: the four keys in order, strings without escapes, positive numbers.
_CANONICAL_LAYOUT = (
    r'\A\{"ip": ?+"[.-:a-f]*+", ?+"action": ?+"[_-z]*+", ?+"port": ?+[1-9][0-9]{0,8}+,'
    r' ?+"ts": ?+[1-9][0-9]{0,19}+\.[0-9]{1,20}+(?:E9)?+\}\z'
)


def has_canonical_layout(text: Column) -> Column:
    return text.rlike(_CANONICAL_LAYOUT)


def extract_canonical_field(text: Column, name: str) -> Column:
    """Extract a field by position from a payload in the canonical layout."""

    def string_before_quote(occurrence: int) -> Column:
        return F.substring_index(F.substring_index(text, '"', occurrence), '"', -1)

    def value_after_colon(occurrence: int, terminator: str) -> Column:
        return F.substring_index(
            F.substring_index(text, ":", occurrence), terminator, 1
        )

    raw_values = [
        string_before_quote(4),
        string_before_quote(8),
        value_after_colon(-2, ","),
        value_after_colon(-1, "}"),
    ]
    return dict(zip(PAYLOAD_SCHEMA, raw_values))[name].try_cast(PAYLOAD_SCHEMA[name])


def parse_payload(text: Column) -> Column:
    """Parse a payload into a struct, storing the raw text in ``CORRUPT_RECORD_FIELD`` on any parse error."""
    schema = to_ddl({**PAYLOAD_SCHEMA, CORRUPT_RECORD_FIELD: "string"})
    return F.from_json(
        text, schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    )


def is_json_object(text: Column, parsed: Column) -> Column:
    """Check for a well-formed JSON object, allowing field type mismatches. Only corrupt records are reparsed."""
    is_clean = parsed.isNotNull() & parsed[CORRUPT_RECORD_FIELD].isNull()
    return F.when(is_clean, True).otherwise(F.json_object_keys(text).isNotNull())


def payload_field(text: Column, parsed: Column, name: str) -> Column:
    """Return a field of a parsed payload, or null if it has the wrong type."""
    if name != "ts":
        return parsed[name]
    is_nonstandard_infinity = F.get_json_object(text, "$.ts").isin(
        *_NONSTANDARD_INFINITIES
    )
    return F.when(
        (F.abs(parsed[name]) == math.inf) & is_nonstandard_infinity, None
    ).otherwise(parsed[name])


def encode_payload() -> Column:
    """Serialize the event columns to JSON. Nulls and non-finite ts values are written as JSON null."""
    finite_ts = F.when(F.abs("ts") < math.inf, F.col("ts"))
    event = F.struct("ip", "action", "port", finite_ts.alias("ts"))
    return F.to_json(event, {"ignoreNullFields": "false"})


def event_time(ts: Column) -> Column:
    """Convert Unix seconds to a timestamp truncated to microseconds; null if NaN or outside [0, MAX_EPOCH_SECONDS)."""
    is_valid = (ts >= 0) & (ts < MAX_EPOCH_SECONDS)
    return F.timestamp_micros((F.when(is_valid, ts) * MICROS_PER_SECOND).cast("bigint"))
