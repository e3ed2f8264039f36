"""Port scan analysis: sweep detection, attack funnels and frequent port sets."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import is_valid_port
from doorward.functions.times import floor_time, utc_day
from doorward.operators.events import filter_action, filter_has_ip_and_time, is_action
from doorward.operators.lookup import lookup
from doorward.operators.rules import SWEEP_THRESHOLD, WINDOW_SECONDS
from doorward.schemas import LOGIN_FAIL, LOGIN_OK, PORT_SCAN
from doorward.session import pin

_IP_DAY_KEY = ["ip", "day"]


def port_sweeps(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    threshold: int = SWEEP_THRESHOLD,
) -> DataFrame:
    """Detect windows in which an IP targeted more than ``threshold`` distinct ports, across all actions."""
    return (
        filter_has_ip_and_time(events)
        .filter(is_valid_port())
        .groupBy(floor_time("event_time", window_seconds).alias("window_start"), "ip")
        .agg(
            F.count_distinct("port").alias("ports"),
            F.min("port").alias("min_port"),
            F.max("port").alias("max_port"),
            F.count("*").alias("events"),
            F.count_if(is_action(PORT_SCAN)).alias("scan_events"),
        )
        .filter(F.col("ports") > threshold)
    )


def build_attack_funnel(events: DataFrame) -> DataFrame:
    """Return the first scan, next failed login and next successful login per scanning IP and day."""
    dated_events = filter_has_ip_and_time(events).withColumn(
        "day", utc_day("event_time")
    )

    def find_next_stage(
        prev_stage: DataFrame, prev_time_col: str, action: str, output_col: str
    ) -> DataFrame:
        attempts = filter_action(dated_events, action).select(
            *_IP_DAY_KEY, "event_time"
        )
        later_attempts = lookup(attempts, prev_stage, _IP_DAY_KEY).filter(
            F.col("event_time") > F.col(prev_time_col)
        )
        return later_attempts.groupBy(*_IP_DAY_KEY).agg(
            F.min("event_time").alias(output_col)
        )

    scans = pin(
        filter_action(dated_events, PORT_SCAN)
        .groupBy(*_IP_DAY_KEY)
        .agg(F.min("event_time").alias("scan_at"))
    )
    failures = pin(find_next_stage(scans, "scan_at", LOGIN_FAIL, "fail_at"))
    successes = find_next_stage(failures, "fail_at", LOGIN_OK, "success_at")
    stage = (
        F.when(F.col("success_at").isNotNull(), "entered")
        .when(F.col("fail_at").isNotNull(), "tried")
        .otherwise("scanned")
    )
    return (
        scans.join(failures, _IP_DAY_KEY, "left")
        .join(successes, _IP_DAY_KEY, "left")
        .withColumn("stage", stage)
    )


def frequent_port_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 20), max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of 2 to ``max_size`` ports; a basket (probe) is one IP's scans in a day.

    Uses Apriori (Agrawal and Srikant): only frequent itemsets are extended, one port at a time.
    MLlib's FP-growth cannot limit the itemset size, so one widely used 40-port scanner would
    produce 2^40 itemsets.
    """
    scans = filter_action(filter_has_ip_and_time(events), PORT_SCAN).filter(
        is_valid_port()
    )
    # Deduplicate identical baskets and keep their count as a weight.
    baskets = pin(
        scans.groupBy("ip", utc_day("event_time"))
        .agg(F.sort_array(F.collect_set("port")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("probes"))
    )
    total_probes = baskets.agg(F.sum("probes")).first()[0] or 1
    min_count = ceil(total_probes * min_support)

    def find_frequent_itemsets(
        candidates: DataFrame, port_cols: list[str]
    ) -> DataFrame:
        support_counts = candidates.groupBy(*port_cols).agg(
            F.sum("probes").alias("probes")
        )
        return pin(support_counts.filter(F.col("probes") >= min_count))

    basket_items = baskets.select(
        F.monotonically_increasing_id().alias("basket"), "*"
    ).select("basket", "probes", F.explode("rest").alias("port"))
    candidates = pin(
        lookup(
            basket_items,
            find_frequent_itemsets(basket_items, ["port"]),
            ["port"],
            "left_semi",
        )
        .groupBy("basket", "probes")
        .agg(F.sort_array(F.collect_set("port")).alias("rest"))
        .groupBy("rest")
        .agg(F.sum("probes").alias("probes"))
    )

    port_cols = ["port_1"]
    candidates = _extend_port_sets(candidates, port_cols[0])
    levels = []
    for size in range(2, max_size + 1):
        port_cols.append(f"port_{size}")
        candidates = _extend_port_sets(candidates, port_cols[-1])
        itemsets = find_frequent_itemsets(candidates, port_cols)
        levels.append(
            itemsets.select(
                F.concat_ws(",", *port_cols).alias("ports"),
                F.lit(size).alias("size"),
                "probes",
            )
        )
        if size < max_size:
            candidates = lookup(candidates, itemsets, port_cols, "left_semi")
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.col("probes") / total_probes
    )


def _extend_port_sets(candidates: DataFrame, port_col: str) -> DataFrame:
    """Extend each itemset by each port in ``rest``, leaving only the higher ports in ``rest``."""
    extended = candidates.select("*", F.posexplode("rest").alias("place", port_col))
    return extended.withColumn(
        "rest", F.slice("rest", F.col("place") + 2, F.size("rest"))
    ).drop("place")
