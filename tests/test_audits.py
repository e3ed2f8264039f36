"""Tests for counter, message and archive audits, with hand-computed results for boundary cases."""

from tests.compare import rows
from tests.samples import (
    TICK,
    TODAY,
    YESTERDAY,
    at,
    counter_row,
    event,
    message_row,
    raw_message,
)


def test_overcount_sums_all_rows_except_max_per_counter(job):
    counters = [counter_row(0, count=count) for count in (6, 11, 11)] + [
        counter_row(0, length=3600),
        counter_row(-TICK, count=4),
    ]
    assert rows(job("counter_overcount_audit", event_counts=counters)) == [
        (YESTERDAY, "connect", 1, 1, 4, 4, 0),
        (TODAY, "connect", 4, 2, 29, 12, 17),
    ]


def test_counters_are_reconciled_per_window(job):
    counters = [
        counter_row(0),
        counter_row(0, count=2),
        counter_row(30, count=5),
        counter_row(60),
        counter_row(90, length=31),
    ]
    archive = [event(time, action="connect") for time in (0, 30 - TICK, 30, 90, None)]
    result = job(
        "reconcile_counts_with_archive", event_counts=counters, event_archive=archive
    )
    assert rows(result) == [(TODAY, "connect", 1, 1, 1, 1, 8, 4)]


def test_any_gap_between_thirty_second_windows_is_an_outage(job):
    counters = [
        counter_row(0),
        counter_row(30),
        counter_row(45),
        counter_row(75 + TICK),
        counter_row(100, length=3600),
        counter_row(200),
    ]
    archive = [
        event(time) for time in (75, 75, 75 + TICK, 105, 105 + TICK, 200 - TICK, 200)
    ]
    result = job("counter_outages", event_counts=counters, event_archive=archive)
    assert rows(result) == [(at(75), at(75 + TICK), 2), (at(105 + TICK), at(200), 2)]


def test_late_event_is_dropped_once_watermark_reaches_window_end(job):
    watermark_messages = [message_row(90, received=60), message_row(4000, received=60)]
    messages = [
        *watermark_messages,
        message_row(1, received=60),
        message_row(1, received=61),
        message_row(30, received=61),
        message_row(90, received=61),
    ]
    assert rows(job("lateness_allowance_sweep", topic_messages=messages)) == [
        (0, 5, 2, 2),
        (10, 5, 2, 2),
        (30, 5, 2, 2),
        (60, 5, 1, 1),
        (300, 5, 0, 0),
        (3600, 5, 0, 0),
    ]


def test_flags_clock_fault_when_over_thirty_seconds_ahead_or_behind_by_allowed_lateness(
    job,
):
    valid_messages = [
        message_row(30, "sound", received=0),
        message_row(0, "sound", received=59.999),
    ]
    invalid_messages = [
        message_row(30.5, received=0),
        message_row(29, received=60),
        message_row(5),
        raw_message(b'{"ip": "a"}'),
    ]
    result = job(
        "sender_clock_faults", topic_messages=valid_messages + invalid_messages
    )
    assert rows(result) == [("a", 4, 1, 1, 1, -30_500_000, 31_000_000, 0.75)]


def test_quality_report_flags_incomplete_invalid_and_duplicate_rows(job):
    valid_events = [event(0, "10.0.0.1", port=port) for port in (1, 65_535, 65_535)]
    invalid_events = [event(0, "10.0.0.1", port=port) for port in (0, 65_536)] + [
        event(0, None, None, None)
    ]
    archive = [
        *valid_events,
        *invalid_events,
        event(0, "x"),
        event(0, "10.0.0.1", "LOGIN_OK"),
        event(None, "10.0.0.1"),
    ]
    assert rows(job("archive_quality_report", event_archive=archive)) == [
        (None, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (TODAY, 8, 1, 1, 1, 1, 1, 1, 2, 0.25),
    ]
