import json
import math
from collections import Counter
from unittest.mock import Mock

from pyspark.sql import DataFrameWriter

from doorward.schemas import MESSAGE_SCHEMA, PAYLOAD_SCHEMA
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.tables import ParquetTable
from doorward.sources.topic import KafkaTopic, MessageFolder
from doorward.streaming.queries import publish_events, tail_live_topic
from doorward.streaming.runtime import Launcher, await_all
from doorward.streaming.sinks import append_batches
from tests.compare import records, rows, get_reference_rows
from tests.samples import at, event, make_events_df, make_messages_df, raw_message

# Placeholder address; these tests never connect to a broker.
BROKER = "broker.invalid:9092"


def test_published_events_round_trip_through_json(spark, data_dir):
    expected = [
        (
            row["ip"],
            row["action"],
            row["port"],
            row["ts"] if math.isfinite(row["ts"] or 0) else None,
        )
        for row in get_reference_rows("archived_events", data_dir)
    ]
    published = rows(publish_events(spark, data_dir))
    assert Counter(row[1:] for row in published) == Counter(expected)
    for payload, *fields in published:
        assert "\n" not in payload
        assert list(json.loads(payload).items()) == list(zip(PAYLOAD_SCHEMA, fields))


def test_republishing_does_not_reuse_offsets(spark, folder):
    topic = MessageFolder(spark, folder)
    for _ in range(2):
        topic.publish(make_events_df(spark, [event(0)] * 20))
    assert len(set(rows(topic.read(), "msg_partition", "msg_offset"))) == 40


def test_subscriber_starts_from_latest_offset_and_resumes_without_data_loss(
    spark, folder
):
    topic = MessageFolder(spark, f"{folder}/topic")
    sink = ParquetTable(spark, f"{folder}/seen", MESSAGE_SCHEMA)
    for offset in (1, 2, 900):
        topic.deliver(make_messages_df(spark, [raw_message(b"{}", offset=offset)]))
        stream_df = topic.stream_from_latest(f"{folder}/position")
        await_all(
            append_batches(
                stream_df, sink, Launcher.for_backlog(spark, f"{folder}/state"), "tail"
            )
        )
    assert rows(sink.read(), "msg_offset") == [(2,), (900,)]


def test_tail_report_accounts_for_every_offset_after_log_midpoint(spark, data_dir):
    tail_messages = [
        row
        for row in get_reference_rows("decoded_log", data_dir)
        if row["received_at"] >= at(3 * 3600)
    ]
    report = records(tail_live_topic(spark, data_dir))
    assert sum(stats["messages"] for stats in report) == len(tail_messages)
    for stats in report:
        offsets = sorted(
            row["msg_offset"]
            for row in tail_messages
            if row["msg_partition"] == stats["msg_partition"]
        )
        missing_count = sum(high - low - 1 for low, high in zip(offsets, offsets[1:]))
        assert (stats["first_offset"], stats["last_offset"]) == (
            offsets[0],
            offsets[-1],
        )
        assert stats["missing_offsets"] == missing_count


def test_kafka_stream_starts_from_latest_offsets_and_tolerates_data_loss(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = create_literal_dataframe(
        spark, [(None, b"{}", 3, 7, at(0))], schema
    )
    messages_df = KafkaTopic(
        mock_spark, BROKER, options={"maxOffsetsPerTrigger": "9"}
    ).stream()
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": BROKER,
        "subscribe": "security-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "9",
    }
    assert (messages_df.dtypes, rows(messages_df)) == (
        list(MESSAGE_SCHEMA.items()),
        [(3, 7, at(0), b"{}")],
    )


def test_events_are_published_to_kafka_without_a_key(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((rows(writer._df), options)),
    )
    KafkaTopic(spark, BROKER, "replays").publish(
        make_events_df(spark, [event(None, "a", "connect", None)])
    )
    assert writes == [
        (
            [(b'{"ip":"a","action":"connect","port":null,"ts":null}',)],
            {
                "format": "kafka",
                "mode": "append",
                "kafka.bootstrap.servers": BROKER,
                "topic": "replays",
            },
        )
    ]
