import math
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from doorward.functions.network import ipv4_to_long, parse_cidr, subnet_of
from doorward.functions.payload import has_canonical_layout
from doorward.operators.events import decode_events
from doorward.plans.messages.triage import MessageRouter
from doorward.sources.catalog import create_literal_dataframe, read_table
from tests.compare import rows
from tests.samples import message_row, make_messages_df, raw_message

NULL_FIELDS = (None, None, None, None)

# Synthetic payloads, most of them intentionally malformed.
DECODING_CASES = {
    b'{"ip":"a","action":"x","port":22,"ts":10.5,"z":1}': ("a", "x", 22, 10.5),
    b'{"ts":10,\n"action":"\\u00e9","ip":"a"}': ("a", "é", None, 10.0),
    b'{"ip":7,"action":true,"port":"22","ts":"10"}': ("7", "true", None, None),
    b'{"IP":"a","via":{"ip":"b"},"port":2147483648}': NULL_FIELDS,
    b'{"port":22.0,"ts":"-Infinity"}': (None, None, None, -math.inf),
    b'{"port":-1,"ts":"+INF"}': (None, None, -1, None),
    b'{"ip":"a","port":22,"ts":1': NULL_FIELDS,
    b'{"ip":"a\\q, "port":1}': NULL_FIELDS,
    b'[{"ip":"a"}]': NULL_FIELDS,
    b"\xff\xfe": NULL_FIELDS,
    b"": NULL_FIELDS,
    None: NULL_FIELDS,
}


def test_decoding_nulls_only_invalid_fields_unless_json_is_malformed(spark):
    decoded = decode_events(make_messages_df(spark, map(raw_message, DECODING_CASES)))
    assert {
        row[0]: row[1:] for row in rows(decoded, "value", "ip", "action", "port", "ts")
    } == DECODING_CASES


def test_canonical_layout_fast_path_matches_json_parser(spark):
    # Synthetic payloads covering canonical and non-canonical edge cases.
    cases = product(
        [
            '{"ip": "%s", "action": "%s", "port": %s, "ts": %s}',
            '{"ip":"%s","action":"%s","port":%s,"ts":%s}',
        ],
        ["10.0.0.1", "2001:db8::f", "", 'a\\"', 'a"', "1,2", "é"],
        ["login_ok", "", "a:b", "a\tb"],
        ["1", "999999999", "2147483648", "0", "022", "-1", "2.0"],
        [
            "1743379200.070719",
            "1.7433792000707190E9",
            "9007199254740993.0",
            "1.0E10",
            "01.5",
            "1.",
            "1.5d",
            "7",
        ],
    )
    payloads = create_literal_dataframe(
        spark,
        [(layout % tuple(fields),) for layout, *fields in cases],
        {"text": "string"},
    )
    payloads = payloads.withColumn("indented", F.concat(F.lit(" "), "text"))
    assert [
        payloads.filter(has_canonical_layout(F.col(column))).count()
        for column in payloads.columns
    ] == [72, 0]
    assert rows(decode_events(payloads, "text")) == rows(
        decode_events(payloads, "indented")
    )


def test_event_time_is_truncated_to_microseconds_and_null_when_invalid(spark):
    expected_times = {
        b"0": datetime(1970, 1, 1),
        b"1.9999999": datetime(1970, 1, 1, 0, 0, 1, 999_999),
        b"4102444799": datetime(2099, 12, 31, 23, 59, 59),
        **dict.fromkeys([b"4102444800", b"-0.5", b"1e300", b'"NaN"', b'"Infinity"']),
    }
    decoded = decode_events(
        make_messages_df(
            spark, [raw_message(b'{"ts":%s}' % ts) for ts in expected_times]
        )
    )
    assert [time for _, time in rows(decoded, "msg_offset", "event_time")] == list(
        expected_times.values()
    )


def test_ip_parsing_accepts_only_strict_ipv4(spark):
    invalid_ips = [
        "1.2.3",
        "1.2.3.256",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "١.2.3.4",
        "::1",
        "",
        None,
    ]
    input_df = create_literal_dataframe(
        spark, [(text,) for text in ["255.0.1.2", *invalid_ips]], {"text": "string"}
    )
    parsed = input_df.select(ipv4_to_long(F.col("text")), subnet_of(F.col("text")))
    assert rows(parsed) == [(None, None)] * len(invalid_ips) + [
        (0xFF000102, "255.0.1.0/24")
    ]


def test_parse_cidr_ignores_host_bits(spark):
    expected = {
        "1.2.3.4/0": (0, 0),
        "1.2.3.4/16": (16, 0x0102),
        "1.2.3.4/32": (32, 0x01020304),
    }
    expected |= dict.fromkeys(
        ["1.2.3.4/33", "1.2.3.4/08", "1.2.3.4", "1.2.3.4/8/8"], (None, None)
    )
    input_df = create_literal_dataframe(
        spark, [(text,) for text in expected], {"text": "string"}
    )
    parsed = input_df.withColumn("range", parse_cidr(F.col("text")))
    assert {row[0]: row[1:] for row in rows(parsed, "text", "range.*")} == expected


def test_router_writes_each_message_to_one_table_and_preserves_invalid_payloads(
    spark, awkward_dir, folder
):
    messages = read_table(spark, awkward_dir, "topic_messages")
    router = MessageRouter(spark, folder)
    for _ in range(2):
        router.load(messages)
    key_columns = ("msg_partition", "msg_offset")
    accepted = router.accepted.read()
    quarantined = router.quarantined.read()
    assert sorted(
        rows(accepted, *key_columns) + rows(quarantined, *key_columns)
    ) == rows(messages, *key_columns)
    assert set(rows(quarantined, *key_columns, "value")) <= set(
        rows(messages, *key_columns, "value")
    )
    assert None not in {
        value for row in rows(accepted, "ip", "action", "event_time") for value in row
    }


def test_router_leaves_quarantine_empty_for_valid_messages(spark, folder):
    router = MessageRouter(spark, folder)
    router.load(make_messages_df(spark, [message_row(30, received=0)]))
    assert (router.accepted.read().count(), router.quarantined.read().count()) == (1, 0)
