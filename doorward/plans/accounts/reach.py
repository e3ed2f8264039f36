"""Potential lateral movement, computed as time-ordered reachability in the account-host graph.

A login is tainted if it comes from a blacklisted IP or occurs after its account or host was exposed, so only the
earliest exposure of each node is needed. This is an earliest-arrival search in the style of Bellman-Ford:
each iteration expands only the nodes whose exposure time has just improved.
The iteration count depends on the number of account-host hops in the longest path, not on the number of logins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.operators.events import (
    Blacklist,
    filter_action,
    filter_not_null,
    with_blacklisted,
)
from doorward.operators.lookup import lookup
from doorward.schemas import LOGIN_OK
from doorward.session import pin

_NODE_KEY = ["kind", "name"]
_NEIGHBOUR_KEY = ["far_kind", "far_name"]


def filter_successful_logins(events: DataFrame) -> DataFrame:
    return filter_not_null(
        filter_action(events, LOGIN_OK), "account", "host", "event_time"
    )


def compromise_reach(events: DataFrame, blacklist: Blacklist) -> DataFrame:
    """Return each exposed account and host with ``exposed_at``, its tainted login count and a ``direct`` flag."""
    logins = pin(
        with_blacklisted(filter_successful_logins(events), blacklist).drop(
            "ip", "action"
        )
    )
    edge_pair = F.array(_move("account", "host"), _move("host", "account"))
    edges = logins.select(F.inline(edge_pair), "event_time", "blacklisted")
    exposures = _compute_earliest_exposures(edges)

    event_time = F.col("event_time")
    neighbour_exposures = exposures.toDF(*_NEIGHBOUR_KEY, "far_exposed_at")
    return (
        lookup(lookup(edges, exposures, _NODE_KEY), neighbour_exposures, _NEIGHBOUR_KEY)
        .filter(
            F.col("blacklisted")
            | (event_time > F.col("exposed_at"))
            | (event_time > F.col("far_exposed_at"))
        )
        .groupBy(*_NODE_KEY, "exposed_at")
        .agg(
            F.count("*").alias("tainted_logins"),
            F.bool_or("blacklisted").alias("direct"),
        )
    )


def _move(src_col: str, dst_col: str) -> Column:
    fields = F.lit(src_col), F.col(src_col), F.lit(dst_col), F.col(dst_col)
    return F.struct(
        *[value.alias(name) for value, name in zip(fields, _NODE_KEY + _NEIGHBOUR_KEY)]
    )


def _compute_earliest_exposures(edges: DataFrame) -> DataFrame:
    def get_arrivals(tainted_edges: DataFrame) -> DataFrame:
        return tainted_edges.select(*_NEIGHBOUR_KEY, "event_time").toDF(
            *_NODE_KEY, "reached_at"
        )

    exposures = (
        get_arrivals(edges.filter("blacklisted"))
        .groupBy(*_NODE_KEY)
        .agg(F.min("reached_at").alias("exposed_at"))
    )
    exposures = frontier = pin(exposures)
    while not frontier.isEmpty():
        arrivals = get_arrivals(
            lookup(edges, frontier, _NODE_KEY).filter(
                F.col("event_time") > F.col("exposed_at")
            )
        )
        old_time = F.min("exposed_at")
        new_time = F.least(F.min("exposed_at"), F.min("reached_at"))
        merged = pin(
            exposures.unionByName(arrivals, allowMissingColumns=True)
            .groupBy(*_NODE_KEY)
            .agg(
                new_time.alias("exposed_at"),
                new_time.eqNullSafe(old_time).alias("is_settled"),
            )
        )
        exposures = merged.drop("is_settled")
        frontier = pin(merged.filter(~F.col("is_settled")).drop("is_settled"))
    return exposures
