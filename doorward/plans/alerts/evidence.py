"""Enrichment of alerts with the IP's activity around the alert window.

A range join on IP and time would pair every alert of a high-volume IP with every nearby event.
To avoid that, events far from any alert, which are the majority, are filtered out first. Event
counts and distinct port counts for the rest are then derived from running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import MINUTE, plus_seconds
from doorward.operators.distinct import distinct_in_windows
from doorward.operators.events import filter_has_ip_and_time, is_action
from doorward.operators.periods import Period, count_in_periods, prefilter_by_period
from doorward.schemas import ALERTS, LOGIN_FAIL, LOGIN_OK, WINDOW_SCHEMA
from doorward.session import pin

CONTEXT_SECONDS = 5 * MINUTE


def attach_evidence(
    alerts: DataFrame, events: DataFrame, context_seconds: int = CONTEXT_SECONDS
) -> DataFrame:
    """Return each alert with counts of its IP's activity before and during the window, and logins after it."""
    alerts = pin(alerts.select(*ALERTS.key).distinct())
    start = F.col("window_start")
    end = F.col("window_end")
    context_period = Period(
        plus_seconds(F.least(start, end), -context_seconds),
        plus_seconds(F.greatest(start, end), context_seconds),
    )
    events = pin(
        prefilter_by_period(
            filter_has_ip_and_time(events).drop("ts"), alerts, ["ip"], context_period
        )
    )
    periods = {
        "events_before": Period(plus_seconds(start, -context_seconds), start),
        "events_during": Period(start, end),
        "failures_during": Period(start, end, is_action(LOGIN_FAIL)),
        "logins_after": Period(
            end, plus_seconds(end, context_seconds), is_action(LOGIN_OK)
        ),
    }
    return (
        count_in_periods(alerts, events, ["ip"], periods)
        .join(
            distinct_in_windows(alerts, events, ["ip"], "port", "ports_during"),
            [*WINDOW_SCHEMA, "ip"],
            "left",
        )
        .fillna({"ports_during": 0})
        .select(
            *ALERTS.key,
            "events_before",
            "events_during",
            "failures_during",
            "ports_during",
            "logins_after",
        )
    )
