"""Tests for bans, block ranges and observation periods, using cases small enough to verify by hand."""

import pytest

from doorward.plans.response import bans, blocking, offenders
from doorward.schemas import BLOCKED_RANGE_SCHEMA, VERDICT_SCHEMA
from doorward.sources.catalog import create_literal_dataframe
from tests.compare import rows
from tests.samples import (
    alert_row,
    make_alerts_df,
    at,
    make_blacklist_df,
    event,
    make_events_df,
    aware_timestamp,
)

SECONDS_PER_DAY = 86_400


def test_burst_during_ban_does_not_extend_it(spark):
    bursts = [event(start) for start in (0, 600, 630) for _ in range(6)]
    logins = [event(time, action="login_ok") for time in (29, 30, 630)]
    assert rows(
        bans.simulate_temporary_bans(make_events_df(spark, bursts + logins))
    ) == [
        ("a", at(30), at(630), 1, 7, 6, 1),
        ("a", at(660), at(1260), 0, 0, 0, 0),
    ]


def test_recommends_smallest_cidr_range_covering_hostile_ips(spark):
    hostile_ips = [
        f"10.0.{network}.{host}" for network in (0, 9) for host in range(16, 21)
    ]
    benign_ips = [f"10.0.0.{host}" for host in (21, 200, 201)]
    verdicts = create_literal_dataframe(
        spark,
        [(ip, ip in hostile_ips, at(0)) for ip in hostile_ips + benign_ips],
        VERDICT_SCHEMA,
    )
    blocked_ranges = create_literal_dataframe(
        spark, [("10.0.9.0/24", None), ("10.0.0.16/30", None)], BLOCKED_RANGE_SCHEMA
    )
    events = make_events_df(
        spark,
        [
            event(0, "10.0.0.16"),
            event(0, "10.0.0.23", "login_ok"),
            event(0, "10.0.0.24"),
        ],
    )
    assert rows(
        blocking.recommend_block_ranges(
            blocking.find_hostile_networks(verdicts), blocked_ranges, events
        )
    ) == [
        ("10.0.0.16/29", False, 5, 1, 2, 2, 1),
        ("10.0.9.16/29", True, 5, 0, 0, 0, 0),
    ]


def test_urgency_deduplicates_alerts_and_decays_with_age(spark):
    pending_alerts = [
        alert_row(-3 * SECONDS_PER_DAY, severity="medium"),
        alert_row(-3 * SECONDS_PER_DAY, severity="critical"),
        alert_row(-6 * SECONDS_PER_DAY),
        alert_row(0),
    ]
    resolved_alerts = [
        alert_row(-SECONDS_PER_DAY, "listed"),
        alert_row(-SECONDS_PER_DAY, "judged"),
    ]
    verdicts = create_literal_dataframe(
        spark, [("judged", False, at(0)), ("a", None, at(0))], VERDICT_SCHEMA
    )
    alerts = make_alerts_df(spark, pending_alerts + resolved_alerts)
    queue = offenders.build_review_queue(
        alerts, make_blacklist_df(spark, "listed"), verdicts, aware_timestamp(0)
    )
    assert rows(queue) == [
        ("a", 2, at(-3 * SECONDS_PER_DAY), "critical", 8 / 2 + 2 / 4)
    ]


def test_survival_curve_right_censors_open_intervals(spark):
    alert_days_by_ip = {
        "soon": (-10, -9),
        "later": (-10, -7),
        "recent": (-3,),
        "too recent": (-1, 0),
    }
    alerts = make_alerts_df(
        spark,
        [
            alert_row(day * SECONDS_PER_DAY, ip)
            for ip in alert_days_by_ip
            for day in alert_days_by_ip[ip]
        ],
    )
    assert rows(
        offenders.compute_survival_curve(alerts, aware_timestamp(60)),
        "days",
        "watched",
        "returned",
        "still_quiet",
    ) == [
        (1, 5, 1, pytest.approx(4 / 5)),
        (2, 4, 0, pytest.approx(4 / 5)),
        (3, 3, 1, pytest.approx(4 / 5 * 2 / 3)),
        (6, 2, 0, pytest.approx(4 / 5 * 2 / 3)),
        (8, 1, 0, pytest.approx(4 / 5 * 2 / 3)),
    ]
