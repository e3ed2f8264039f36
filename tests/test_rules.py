import pytest

from doorward.operators import rules
from doorward.operators.rules import Windowing
from tests.compare import rows
from tests.samples import at, make_blacklist_df, event, make_events_df


def test_burst_requires_six_failures_and_is_high_severity_from_eleven(spark):
    events = make_events_df(
        spark,
        [event(1, f"{count:02}") for count in (5, 6, 10, 11) for _ in range(count)],
    )
    assert rows(
        rules.detect_failed_login_bursts(events),
        "ip",
        "window_start",
        "window_end",
        "count",
        "severity",
    ) == [
        ("06", at(0), at(30), 6, "medium"),
        ("10", at(0), at(30), 10, "medium"),
        ("11", at(0), at(30), 11, "high"),
    ]


@pytest.mark.parametrize(
    "quiet",
    [
        pytest.param([event(29.999999), event(30)] * 5, id="split by a window edge"),
        pytest.param([event(1, action="LOGIN_FAIL")] * 6, id="another spelling"),
        pytest.param([event(None)] * 6, id="untimed"),
    ],
)
def test_non_qualifying_failures_do_not_trigger_alerts(spark, quiet):
    assert rows(rules.detect_failed_login_bursts(make_events_df(spark, quiet))) == []


def test_sliding_windows_detect_burst_across_window_boundary(spark):
    events = make_events_df(spark, [event(29), event(30)] * 5)
    bursts = rules.detect_failed_login_bursts(events, Windowing(length=60, slide=30))
    assert rows(bursts, "window_start", "window_end", "count") == [(at(0), at(60), 10)]


@pytest.mark.parametrize("as_table", [True, False])
def test_blacklisted_ip_alerts_on_any_action_and_can_also_trigger_burst(
    spark, as_table
):
    blacklist = make_blacklist_df(spark, "bad", "bad") if as_table else ["bad", "bad"]
    events = make_events_df(
        spark,
        [event(1, "bad")] * 6
        + [event(2, "bad", None), event(2, "bad "), event(2, None)],
    )
    alerts = rules.union_alerts(
        rules.detect_failed_login_bursts(events),
        rules.detect_blacklist_hits(events, blacklist),
    )
    assert rows(alerts, "ip", "rule", "count", "severity") == [
        ("bad", "blacklisted_ip", 7, "high"),
        ("bad", "failed_login_burst", 6, "medium"),
    ]
    assert rows(
        rules.detect_burst_and_blacklist_alerts(events, blacklist), *alerts.columns
    ) == rows(alerts)


def test_count_actions_groups_all_timestamped_events_by_exact_action(spark):
    events = make_events_df(
        spark,
        [event(1, None, "x"), event(2, action="x"), event(3, action=None), event(None)],
    )
    assert rows(rules.count_actions(events), "action", "count") == [(None, 1), ("x", 2)]
