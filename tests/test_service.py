"""Tests for the streaming service: restarts, crash recovery and late events."""

import logging
import re
from collections import Counter
from pathlib import Path

import pytest

from doorward.operators.rules import Windowing
from doorward.plans.history.archive import read_archive
from doorward.schemas import BURST_RULE
from doorward.sources.database import get_configured_database
from doorward.sources.serving import ServingStore
from doorward.sources.topic import MessageFolder
from doorward.streaming import queries
from doorward.streaming.health import HealthLog, get_offset_lag
from doorward.streaming.policy import Policy
from doorward.streaming.reprocess import ReprocessingState
from doorward.streaming.runtime import Launcher, MissingCheckpointError, await_all
from doorward.streaming.service import ACTION_COUNT, OUTPUTS, DetectionService
from tests.compare import (
    assert_results_equal,
    get_query_plan,
    records,
    rows,
    run_reference_query,
)
from tests.samples import (
    DAY,
    alert_row,
    at,
    event,
    message_row,
    make_messages_df,
    aware_timestamp,
    write_data_dir,
)


class ServiceHarness:
    """Start a new service instance on the same directories for each batch of messages."""

    def __init__(self, spark, folder, **settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.inbox = MessageFolder(spark, f"{folder}/inbox")

    def run(self, messages, state="state", **options) -> DetectionService:
        self.inbox.deliver(make_messages_df(self.spark, messages).coalesce(1))
        service = DetectionService(self.spark, self.folder, **self.settings)
        launcher = Launcher.for_backlog(self.spark, f"{self.folder}/{state}")
        await_all(
            *service.start(self.inbox.stream(), ["bad"], launcher, **options).values()
        )
        return service


@pytest.mark.parametrize("in_database", [False, True])
def test_alert_fires_before_window_closes_and_escalates_after_restart(
    spark, folder, in_database
):
    harness = ServiceHarness(
        spark,
        folder,
        database=get_configured_database(spark, folder) if in_database else None,
    )
    harness.run([message_row(1, "bad")] * 6)
    service = harness.run([message_row(2, "bad")] * 5)
    assert rows(service.store.alerts.read(), "rule", "count", "severity") == [
        ("blacklisted_ip", 6, "high"),
        ("blacklisted_ip", 11, "high"),
        ("failed_login_burst", 6, "medium"),
        ("failed_login_burst", 11, "high"),
    ]
    assert (
        len(
            set(
                rows(service.store.alerts.read().filter("created_at IS NOT NULL"), "id")
            )
        )
        == 4
    )
    assert rows(service.totals(), "count") == [(11,)] * 3


@pytest.mark.parametrize("via_archive", [False, True])
def test_outputs_have_independent_watermarks_and_archive_has_none(
    spark, folder, via_archive
):
    harness = ServiceHarness(spark, folder, via_archive=via_archive)
    harness.run(
        [message_row(1)] * 6
        + [message_row(60, action="connect"), message_row(9e6, received=0)]
    )
    service = harness.run([message_row(2), message_row(30)])
    assert rows(service.totals(), "kind", "window_start", "subject", "count") == [
        ("action_count", at(0), "login_fail", 6),
        ("action_count", at(30), "login_fail", 1),
        ("action_count", at(60), "connect", 1),
        ("failed_login_burst", at(0), "a", 7),
    ]
    assert read_archive(spark, service.archive.path).count() == 10


def test_archive_is_partitioned_by_day_and_range_reads_include_late_and_future_events(
    spark, folder
):
    on_time = [message_row(-10), message_row(10)]
    late_or_future = [
        message_row(-20, received=5),
        message_row(-9e5, received=5),
        message_row(9e6, received=5),
    ]
    archive = (
        ServiceHarness(spark, folder)
        .run(on_time + late_or_future, outputs=["archive"])
        .archive
    )
    assert (
        archive.count("event_date=*")
        == archive.count("event_date={2025-03-{30,31},other-2025-{03,07}}")
        == 4
    )

    in_range_df = read_archive(
        spark, archive.path, aware_timestamp(-3600), aware_timestamp(-1)
    )
    assert rows(in_range_df, "event_time") == [(at(-20),), (at(-10),)]
    assert re.search(
        r"PartitionFilters: .*event_date.*<= 2025-03-30", get_query_plan(in_range_df)
    )
    assert rows(
        read_archive(spark, archive.path, aware_timestamp(9e6), aware_timestamp(9e6)),
        "event_time",
    ) == [(at(9e6),)]


def test_invalid_rows_are_quarantined_and_writes_are_logged(spark, folder, caplog):
    harness = ServiceHarness(spark, folder)
    with caplog.at_level(logging.INFO, "doorward"):
        harness.run(
            [message_row(1), message_row(1, None), message_row(1, "x" * 65)] * 6,
            outputs=[BURST_RULE],
        )
        service = harness.run([message_row(2, "quiet")], outputs=[BURST_RULE])
    assert rows(service.store.alerts.quarantine.read(), "violations") == [
        ("ip:null",),
        ("ip:too_long",),
    ]
    assert caplog.messages == ["failed_login_burst, batch 0: wrote 1 rows, set aside 2"]


def test_crash_after_write_stops_all_queries_and_retry_is_idempotent(spark, folder):
    def fail_after_write(name, batch, report):
        if name == ACTION_COUNT:
            raise OSError("the plug was pulled")

    harness = ServiceHarness(spark, folder)
    harness.inbox.deliver(make_messages_df(spark, [message_row(1)] * 6))
    streaming_queries = DetectionService(spark, folder).start(
        harness.inbox.stream(),
        ["bad"],
        Launcher(spark, f"{folder}/state"),
        on_write=fail_after_write,
    )
    with pytest.raises(Exception, match="the plug was pulled"):
        await_all(*streaming_queries.values())
    assert not spark.streams.active

    service = harness.run([])
    assert (
        rows(service.store.event_counts.read(), "count")
        == rows(service.store.alerts.read(), "count")
        == [(6,)]
    )
    assert read_archive(spark, service.archive.path).count() == 6


def test_existing_output_without_checkpoint_is_rejected(spark, folder):
    harness = ServiceHarness(spark, folder)
    harness.run([message_row(1, "bad")] * 6)
    for output in OUTPUTS:
        with pytest.raises(MissingCheckpointError, match=output):
            harness.run([], state="other-state", outputs=[output])
    assert not spark.streams.active


def test_rerun_without_new_messages_changes_nothing(spark, awkward_dir, folder):
    queries.detection_service_restart(spark, awkward_dir, folder)
    service = DetectionService(spark, folder)
    rows_before = rows(service.store.alerts.read()), rows(
        service.store.event_counts.read()
    )
    queries.detection_service_restart(spark, awkward_dir, folder)
    assert (
        rows(service.store.alerts.read()),
        rows(service.store.event_counts.read()),
    ) == rows_before
    assert_results_equal(
        read_archive(spark, service.archive.path),
        run_reference_query("archive_event_stream", awkward_dir),
    )


def test_health_report_records_metrics_per_output_and_batch(spark, tmp_path):
    first_hour = [message_row(1) for _ in range(6)] + [message_row(3000, action=None)]
    second_hour = [message_row(2, received=3600) for _ in range(100)] + [
        message_row(3700, "bad", "connect")
    ]
    data_dir = write_data_dir(
        tmp_path, topic_messages=first_hour + second_hour, blacklist=[("bad", None)]
    )
    report = records(
        queries.stream_health_report(spark, data_dir)
        .filter("rows_read > 0")
        .orderBy("batch_id")
    )
    assert Counter(row["output"] for row in report) == dict.fromkeys(OUTPUTS, 2)

    def get_batch_metrics(output, *metrics):
        return [
            tuple(row[metric] for metric in metrics)
            for row in report
            if row["output"] == output
        ]

    assert get_batch_metrics(
        "archive", "rows_read", "rows_written", "backlog", "state_rows"
    ) == [(7, 7, 0, 0), (101, 101, 0, 0)]
    assert get_batch_metrics(
        "action_count", "rows_written", "rows_quarantined", "late_drops"
    ) == [(1, 1, 0), (1, 0, 100)]
    assert get_batch_metrics("blacklisted_ip", "rows_written", "state_rows") == [
        (0, 0),
        (1, 1),
    ]
    assert all(row["duration_ms"] > 0 for row in report)


def test_backlog_counts_uncommitted_messages_across_restarts(spark, folder):
    inbox = MessageFolder(spark, f"{folder}/inbox")
    inbox.deliver(make_messages_df(spark, [message_row(120)] * 5))
    for new_messages in (
        [message_row(89.9, received=121)] * 2 + [message_row(90, received=121)],
        None,
    ):
        service = DetectionService(
            spark, folder, Policy(Windowing(reports_arrivals=True))
        )
        streaming_queries = service.start(
            inbox.stream(),
            [],
            Launcher.for_backlog(spark, f"{folder}/state"),
            [ACTION_COUNT],
        )
        await_all(*streaming_queries.values())
        if new_messages:
            inbox.deliver(make_messages_df(spark, new_messages))
        health_log = HealthLog(spark, f"{folder}/health", inbox)
        health_log.record(streaming_queries)
    assert rows(
        health_log.read(), "batch_id", "rows_read", "backlog", "late_drops"
    ) == [(0, 5, 3, 0), (1, 3, 0, 2)]


@pytest.mark.parametrize(
    "name",
    [
        "detection_service",
        "stream_failed_login_bursts",
        "stream_blacklist_alerts",
        "stream_action_counts",
        "stream_sliding_bursts",
        "stream_learned_thresholds",
        "stream_port_sweeps",
    ],
)
def test_future_dated_event_is_counted_without_skewing_watermark_after_restart(
    spark, tables, folder, name
):
    def make_burst(seconds, received):
        return [
            message_row(seconds, "bad", port=port, received=received)
            for port in range(1, 13)
        ]

    data_dir = tables(blacklist=[("bad", None)])
    messages_path = Path(data_dir, "topic_messages.parquet")
    messages_path.unlink()
    for batch in (
        make_burst(300, 300) + make_burst(365 * DAY, 300),
        make_burst(600, 600) + make_burst(0, 600),
    ):
        make_messages_df(spark, batch).coalesce(1).write.mode("append").parquet(
            str(messages_path)
        )
        result = getattr(queries, name)(spark, data_dir, folder)
    alerted_windows = {
        start for start, count in rows(result, "window_start", "count") if count == 12
    }
    assert (
        alerted_windows >= {at(300), at(365 * DAY), at(600)}
        and at(0) not in alerted_windows
    )


def test_three_outputs_append_each_running_total_to_database_exactly_once(
    spark, data_dir
):
    stored_df = queries.stream_to_database(
        spark, data_dir, table_names=("raised", "counted")
    )
    assert_results_equal(
        stored_df.drop("id", "created_at"),
        run_reference_query("delivered_totals", data_dir).drop("delivery"),
    )
    ids = rows(
        stored_df.filter("created_at IS NOT NULL"), stored_df.kind == ACTION_COUNT, "id"
    )
    assert len(set(ids)) == stored_df.count()


def test_dashboard_runs_missed_refresh_once_after_restart(
    spark, tables, folder, monkeypatch
):
    data_dir = tables(
        topic_messages=[message_row(seconds) for seconds in (1, 3601) for _ in range(6)]
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(queries.RefreshLog, "refresh", lambda *_: 1 / 0)
        queries.live_dashboard(spark, data_dir, folder)
    for _ in range(2):
        assert_results_equal(
            queries.live_dashboard(spark, data_dir, folder),
            run_reference_query("live_dashboard", data_dir),
        )


def test_reprocessing_combines_archive_and_topic_and_serves_old_rows_until_cutover(
    spark, tables, folder, monkeypatch
):
    old_alert = alert_row(-DAY)
    data_dir = tables(
        alerts=[old_alert],
        event_archive=[event(1)] * 2,
        topic_messages=[message_row(59), message_row(59)],
    )
    rule_overrides = {"window_seconds": 60, "threshold": 3, "high_above": 3}
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(ReprocessingState, "switch", lambda *_: 1 / 0)
        queries.reprocess_and_switch(spark, data_dir, folder, **rule_overrides)
    assert rows(ServingStore(spark, folder).alerts.read()) == [old_alert]
    assert rows(
        queries.reprocess_and_switch(spark, data_dir, folder, **rule_overrides)
    ) == [
        ("action_count", at(0), at(60), "login_fail", 4, None),
        ("failed_login_burst", at(0), at(60), "a", 4, "high"),
    ]


def test_topic_backlog_is_computed_from_kafka_offsets():
    offsets = {
        "endOffset": {"events": {"0": 5, "1": 7}},
        "latestOffset": {"events": {"0": 9, "1": 7, "2": 1}},
    }
    assert get_offset_lag({"description": "KafkaV2[Subscribe[events]]", **offsets}) == 5
    assert (
        get_offset_lag({"description": "FileStreamSource[inbox]", "latestOffset": None})
        is None
    )
