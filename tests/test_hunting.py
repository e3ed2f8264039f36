"""Test threat-hunting queries against hand-computed results on both sides of each threshold, tie and window boundary."""

import math

import pytest

from tests.compare import rows
from tests.samples import DAY, TICK, TODAY, YESTERDAY, at, event


def test_rolling_burst_spans_less_than_thirty_seconds(job):
    archive = [
        *[event(-15, "inside")] * 5,
        event(15 - TICK, "inside"),
        *[event(-15, "outside")] * 5,
        event(15, "outside"),
        *[event(1, "ten")] * 10,
        *[event(1, "eleven")] * 5,
        *[event(seconds, "eleven") for seconds in (2, 3)] * 3,
    ]
    assert rows(job("rolling_failed_login_bursts", event_archive=archive)) == [
        ("eleven", at(0), at(2), 11, "high", 11),
        ("inside", at(0), at(15 - TICK), 6, "medium", 1),
        ("ten", at(0), at(1), 10, "medium", 10),
    ]


def test_login_counts_failures_within_five_minutes_and_after_previous_login(job):
    def make_login_events(ip, failure_times, success_times):
        return [event(time, ip) for time in failure_times] + [
            event(time, ip, "login_ok") for time in success_times
        ]

    archive = [
        *make_login_events("both ends", [-300] * 3 + [0] * 3, [0, 0]),
        *make_login_events("one too old", [-300 - TICK] + [-1] * 5, [0]),
        *make_login_events("used up", [10] + [11] * 5, [10, 20]),
        *make_login_events("too late", [1] * 6, [1 - TICK]),
    ]
    assert rows(job("login_success_after_failures", event_archive=archive)) == [
        ("both ends", at(0), 6, at(-300))
    ]


def test_slow_brute_force_requires_over_twenty_daily_failures_without_burst_or_success(
    job,
):
    def make_failures(ip, num_windows, failures_per_window, start=0):
        return [
            event(start + 30 * window, ip) for window in range(num_windows)
        ] * failures_per_window

    archive = [
        *make_failures("twenty", 21, 1, start=-30),
        *make_failures("twenty-one", 21, 1),
        event(DAY, "twenty-one", "login_ok"),
        *make_failures("five each", 5, 5),
        *make_failures("six each", 5, 6),
        *make_failures("got in", 21, 1),
        event(DAY - TICK, "got in", "login_ok"),
    ]
    assert rows(job("slow_brute_force", event_archive=archive)) == [
        ("five each", TODAY, 25, 5, at(0), at(120)),
        ("twenty-one", TODAY, 21, 21, at(0), at(600)),
    ]


def test_subnet_spray_requires_six_low_volume_ips(job):
    base_events = [
        event(0, f"10.0.{network}.{host}") for network in (1, 2) for host in range(5)
    ]
    qualifying_events = [event(300 - TICK, "10.0.1.255")] * 5
    excluded_events = [
        *[event(0, "10.0.2.9"), event(0, "10.0.1.9")] * 6,
        event(300, "10.0.2.8"),
        event(0, "10.0.2.07"),
    ]
    result = job(
        "subnet_spray_alerts",
        event_archive=base_events + qualifying_events + excluded_events,
    )
    assert rows(result) == [(at(0), "10.0.1.0/24", 6, 10)]


def test_threshold_sweep_counts_only_windows_above_each_threshold(job):
    archive = (
        [event(0)] * 5 + [event(30)] * 5 + [event(300 - TICK)] + [event(300, "b")] * 3
    )
    result = rows(job("burst_threshold_sweep", event_archive=archive))
    assert len(result) == 12
    assert [row for row in result if row[2:] != (0, 0, 0)] == [
        (30, 3, 2, 1, 10),
        (60, 3, 1, 1, 10),
        (60, 5, 1, 1, 10),
        (300, 3, 1, 1, 11),
        (300, 5, 1, 1, 11),
        (300, 10, 1, 1, 11),
    ]


def test_port_sweep_requires_eleven_valid_ports_in_one_window(job):
    base_events = [
        event(0, ip, "port_scan", port)
        for ip in ("ten", "eleven")
        for port in range(1, 11)
    ]
    boundary_events = [
        event(0, "ten", port=0),
        event(0, "ten", port=65_536),
        event(30, "ten"),
    ]
    boundary_events += [event(30 - TICK, "eleven", None, 65_535)] * 2
    assert rows(
        job("port_sweep_alerts", event_archive=base_events + boundary_events)
    ) == [(at(0), "eleven", 11, 1, 65_535, 12, 10)]


def test_funnel_stages_must_be_strictly_ordered_within_one_day(job):
    stage_times = {
        "at once": (5, 5, 6),
        "tried": (5, 6, 6),
        "entered": (5, 5 + TICK, 6),
        "overnight": (-1, 0, 1),
    }
    actions = "port_scan", "login_fail", "login_ok"
    archive = [
        event(time, ip, action)
        for ip, times in stage_times.items()
        for time, action in zip(times, actions)
    ]
    assert rows(job("intrusion_funnel", event_archive=archive)) == [
        ("at once", TODAY, at(5), None, None, "scanned"),
        ("entered", TODAY, at(5), at(5 + TICK), at(6), "entered"),
        ("overnight", YESTERDAY, at(-1), None, None, "scanned"),
        ("tried", TODAY, at(5), at(6), None, "tried"),
    ]


@pytest.mark.parametrize(
    ("probes", "expected"), [(40, [("9,10", 2, 2, 0.05)]), (41, [])]
)
def test_frequent_port_sets_require_five_percent_support(job, probes, expected):
    port_sets = [[10, 9, 9], [9, 10, 11], *[[22]] * (probes - 2)]
    archive = [
        event(day * DAY, "a", "port_scan", port)
        for day, ports in enumerate(port_sets)
        for port in ports
    ]
    assert rows(job("frequent_port_sets", event_archive=archive)) == expected


def test_beaconing_requires_20_intervals_with_80_percent_within_10_percent_of_median(
    job,
):
    intervals_by_ip = {
        "just regular": [100] * 14 + [90, 110] + [500] * 4,
        "one too wide": [100] * 14 + [90, 110 + TICK] + [500] * 4,
        "too few": [100] * 19,
        "lower middle": [100] * 10 + [101] * 10,
    }
    archive = [
        event(sum(intervals[:i]), ip, "connect")
        for ip, intervals in intervals_by_ip.items()
        for i in range(len(intervals) + 1)
    ]
    assert rows(job("beaconing_ips", event_archive=archive * 2)) == [
        ("just regular", 22, 20, 16, 100_000_000),
        ("lower middle", 22, 20, 20, 100_000_000),
    ]


def test_spike_baseline_uses_exactly_96_preceding_slots(job):
    archive = [event(900 - TICK)] * 96 + [event(DAY)] * 3 + [event(DAY + 900)]
    first, at_lookback_limit, past_lookback_limit = rows(
        job("action_volume_spikes", event_archive=archive)
    )
    assert first[1:] == (at(0), 96, 0, 0, 96)
    assert at_lookback_limit[2:] == pytest.approx(
        (3, 1, math.sqrt(95), 2 / math.sqrt(95))
    )
    assert past_lookback_limit[2:] == pytest.approx(
        (1, 3 / 96, 3 * math.sqrt(95) / 96, 1 - 3 / 96)
    )


def test_activity_profile_counts_null_timestamps_and_breaks_ties_by_lowest_port(job):
    archive = [
        *(event(time, port=80) for time in (0, 30 - TICK)),
        *(event(time, port=22) for time in (30, None)),
        event(-TICK, action="login_ok", port=None),
        event(None, "b", "port_scan", None),
    ]
    assert rows(
        job(
            "ip_activity_profile",
            event_archive=archive,
            blacklist=[("b", "x"), ("b", "y")],
        )
    ) == [
        ("a", 5, 1, 4, 0, 2, 22, at(-TICK), at(30), 2, 2, False),
        ("b", 1, 0, 0, 1, 0, None, None, None, 0, 0, True),
    ]


def test_top_ports_breaks_ties_by_port_and_computes_share_over_all_valid_ports(job):
    archive = [event(0, port=port) for port in range(13)] + [
        event(0, ip, port=12) for ip in (None, "b", "b", "a")
    ]
    top_ports = rows(
        job("top_ports_by_action", event_archive=archive),
        "position",
        "port",
        "events",
        "ips",
        "share",
    )
    assert top_ports == [
        (1, 12, 5, 2, 5 / 16),
        *((port + 1, port, 1, 1, 1 / 16) for port in range(1, 10)),
    ]


def test_sequence_surprise_breaks_timestamp_ties_by_action_and_counts_duplicates(job):
    archive = [
        event(0, action="login_ok"),
        event(0),
        event(0),
        event(DAY, action="connect"),
        event(0, "alone"),
    ]
    # There are two transitions from login_fail and one from login_ok; each distinct transition occurs once.
    expected_surprise = -(2 * math.log(2 / 6) + math.log(2 / 5)) / 3
    assert rows(job("action_sequence_surprise", event_archive=archive)) == [
        ("a", 3, pytest.approx(expected_surprise))
    ]
