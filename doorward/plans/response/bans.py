"""Backtest of a policy that temporarily bans an IP after each failed-login burst."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import time_bucket
from doorward.operators.events import filter_has_ip_and_time, is_action
from doorward.operators.periods import Period, count_in_periods, prefilter_by_period
from doorward.operators.rules import WINDOW_SECONDS, detect_failed_login_bursts
from doorward.operators.throttle import throttle
from doorward.schemas import LOGIN_FAIL, LOGIN_OK
from doorward.session import pin


def simulate_temporary_bans(events: DataFrame, ban_windows: int = 20) -> DataFrame:
    """Return each ban with the traffic it would have blocked. A ban starts when its burst window ends.

    A burst during a ban would have been blocked, so it counts towards ``alerts_avoided`` and does not
    extend the ban. ``logins_blocked`` may be prevented intrusions or locked-out legitimate users.
    """
    events = filter_has_ip_and_time(events)
    bursts = pin(
        detect_failed_login_bursts(events).select(
            "ip", time_bucket("window_end", WINDOW_SECONDS).alias("slot")
        )
    )
    bans = pin(
        throttle(bursts, ["ip"], "slot", wait=ban_windows + 1).select(
            "ip",
            F.timestamp_seconds(F.col("slot") * WINDOW_SECONDS).alias("ban_start"),
            F.timestamp_seconds((F.col("slot") + ban_windows) * WINDOW_SECONDS).alias(
                "ban_end"
            ),
            F.col("suppressed").alias("alerts_avoided"),
        )
    )
    start, end = F.col("ban_start"), F.col("ban_end")
    periods = {
        "events_blocked": Period(start, end),
        "failures_blocked": Period(start, end, is_action(LOGIN_FAIL)),
        "logins_blocked": Period(start, end, is_action(LOGIN_OK)),
    }
    return count_in_periods(
        bans,
        prefilter_by_period(events, bans, ["ip"], Period(start, end)),
        ["ip"],
        periods,
    )
