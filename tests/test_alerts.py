"""Tests for reports on stored alerts, with hand-computed results for ties and boundary cases."""

from tests.compare import rows
from tests.samples import TICK, TODAY, YESTERDAY, alert_row, at, event


def test_compaction_keeps_highest_count_and_breaks_ties_by_highest_id(job):
    alerts = [
        alert_row(0, count=9, created=5),
        alert_row(0, count=9, severity="low", created=None),
        alert_row(0, created=2),
    ]
    result = job("compact_alert_changelog", alerts=alerts)
    assert [row[4:] for row in rows(result)] == [
        (9, "low", alerts[1][0], None, 3, at(2))
    ]


def test_escalation_requires_higher_severity_than_first_row(job):
    alerts = [
        alert_row(0, "rose", count=11, severity="high", created=1),
        alert_row(0, "rose", count=6, created=1),
        alert_row(0, "rose", count=12, severity="high", created=2),
        alert_row(0, "rose", count=99, severity="critical", created=None),
        *(alert_row(0, "level", created=created) for created in (1, 2)),
        alert_row(0, "level", severity="HIGH", created=3),
        alert_row(0, "fell", severity="high"),
        alert_row(0, "fell"),
    ]
    (escalation,) = rows(job("alert_escalations", alerts=alerts))
    assert escalation[2:] == (
        "rose",
        "failed_login_burst",
        "medium",
        at(1),
        "high",
        at(1),
        12,
    )


def test_latency_percentiles_use_nearest_rank(job):
    today_alerts = [alert_row(0, str(i), created=i) for i in range(1, 21)]
    yesterday_alerts = [
        alert_row(-30, str(i), created=created)
        for i, created in enumerate([-1, TICK, 40, None])
    ]
    result = job(
        "alert_latency",
        alerts=[*today_alerts, *yesterday_alerts, alert_row(0, "1", created=999)],
    )
    assert rows(result.drop("rule")) == [
        (YESTERDAY, 3, TICK, 40, 40),
        (TODAY, 20, 10, 19, 20),
    ]


def test_incident_ends_when_gap_exceeds_five_minutes(job):
    alerts = [
        alert_row(0, length=1000, severity="high"),
        alert_row(30, count=50),
        *[alert_row(1300, rule="other") for _ in range(2)],
        alert_row(1500, length=0, severity="critical"),
        alert_row(1630 + TICK, severity="odd"),
    ]
    assert rows(job("alert_incidents", alerts=alerts)) == [
        ("a", at(0), at(1330), 3, 2, 50, "high"),
        ("a", at(1630 + TICK), at(1660 + TICK), 1, 1, 6, None),
    ]


def test_top_twenty_offenders_deduplicates_alerts_and_breaks_ties_by_ip(job):
    alerts = [alert_row(0, f"{i:02}") for i in range(21) for _ in range(3)]
    alerts += [
        alert_row(0, "z"),
        alert_row(0, "z", "other", severity="high"),
        alert_row(-TICK, "z", severity="critical"),
    ]
    assert rows(job("daily_top_offenders", alerts=alerts)) == [
        (YESTERDAY, 1, "z", 1, 1, "critical"),
        (TODAY, 1, "z", 2, 2, "high"),
        *((TODAY, i + 2, f"{i:02}", 1, 1, "medium") for i in range(19)),
    ]


def test_evidence_intervals_include_start_and_exclude_end(job):
    boundary_times = -300 - TICK, -300, -TICK, 30 - TICK, 30, 330 - TICK, 330
    logins = [event(time, action="login_ok", port=1) for time in boundary_times]
    archive = [*logins, event(0), event(0), event(1, port=None), event(30, port=2)]
    result = job(
        "alert_evidence",
        alerts=[alert_row(0), alert_row(0, count=7), alert_row(0, "quiet")],
        event_archive=archive,
    )
    assert [row[4:] for row in rows(result)] == [(2, 4, 3, 2, 2), (0, 0, 0, 0, 0)]


def test_rule_precision_alert_count_threshold_is_inclusive(job):
    alerts = [
        alert_row(0, "twice"),
        alert_row(30, "twice"),
        alert_row(0, "once"),
        alert_row(0, "once"),
        alert_row(0, "unjudged"),
    ]
    verdicts = [
        ("twice", False, at(0)),
        ("twice", True, at(0)),
        ("once", True, at(0)),
        ("once", False, at(1)),
    ]
    result = job(
        "rule_precision",
        alerts=alerts,
        ip_verdicts=[*verdicts, ("missed", True, at(0))],
    )
    assert rows(result.drop("rule")) == [(1, 3, 2, 1, 0.5, 0.5), (2, 1, 1, 1, 1, 0.5)]
