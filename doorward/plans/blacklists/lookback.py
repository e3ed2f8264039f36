"""Lookback over an IP's activity between its last removal from the blacklist and its next listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.events import (
    filter_has_ip_and_time,
    filter_blacklisted,
    is_action,
    with_blacklisted,
)
from doorward.operators.ordered import with_preceding_aggregates, with_previous
from doorward.plans.blacklists.updates import filter_valid_updates
from doorward.schemas import LOGIN_OK
from doorward.session import pin


def get_listing_transitions(blacklist: DataFrame, updates: DataFrame) -> DataFrame:
    """Return changes to each IP's ``listed`` state, ignoring no-op updates. ``at`` is in epoch microseconds."""
    effective_at = F.unix_micros("effective_at").alias("at")
    states = (
        filter_valid_updates(updates)
        .groupBy("ip", effective_at)
        .agg(F.max_by("listed", "update_id").alias("listed"))
    )
    ordered = with_blacklisted(
        with_previous(states, ["ip"], ["at", "listed"]), blacklist
    )
    return ordered.filter(
        F.col("listed") != F.coalesce("previous.listed", "blacklisted")
    ).select("ip", "at", "listed")


def summarize_pre_listing_traffic(
    events: DataFrame, blacklist: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row per new listing, with the IP's traffic during the preceding unlisted period.

    Each event is assigned to its IP's next transition, avoiding a range join between events and periods.
    """
    transitions = pin(get_listing_transitions(blacklist, updates))
    at = F.col("at")
    listings = with_previous(transitions, ["ip"], ["at"]).filter("listed")
    event_counts = (
        filter_blacklisted(
            filter_has_ip_and_time(events),
            transitions.filter("listed").select("ip").distinct(),
        )
        .groupBy("ip", "event_time", F.unix_micros("event_time").alias("at"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_action(LOGIN_OK)).alias("logins"),
        )
    )
    # Negate the timestamps so that a running maximum yields the next transition.
    timeline = event_counts.unionByName(
        transitions.select("ip", at, (-at).alias("turn")), allowMissingColumns=True
    )
    traffic = (
        with_preceding_aggregates(
            timeline.withColumn("position", -at),
            ["ip"],
            "position",
            maxima={"next_turn": "turn"},
        )
        .groupBy("ip", (-F.col("next_turn")).alias("at"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
            F.min("event_time").alias("first_seen"),
            F.max(F.when(F.col("logins") > 0, F.col("event_time"))).alias(
                "last_login_at"
            ),
        )
    )
    return listings.join(traffic, ["ip", "at"], "left").select(
        "ip",
        F.timestamp_micros(at).alias("listed_at"),
        F.timestamp_micros("previous.at").alias("unlisted_since"),
        *[F.zeroifnull(name).alias(name) for name in ("events", "logins")],
        "first_seen",
        "last_login_at",
    )
