"""Find scanners that share a tool and coordinated brute-force campaigns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import is_valid_port
from doorward.functions.times import time_bucket
from doorward.operators.components import component_roots
from doorward.operators.events import (
    filter_action,
    filter_has_ip_and_time,
    filter_not_null,
)
from doorward.operators.lookup import lookup
from doorward.operators.overlap import OverlapThreshold, match_sets, owner_pairs
from doorward.operators.rules import WINDOW_SECONDS, detect_failed_login_bursts
from doorward.schemas import PORT_SCAN
from doorward.session import pin

MIN_BURST_OVERLAP = OverlapThreshold(at_least=3, share=Fraction(1, 5))


def get_scanned_ports(events: DataFrame) -> DataFrame:
    """Return the distinct (ip, port) pairs from port scan events."""
    scans = filter_not_null(filter_action(events, PORT_SCAN), "ip").filter(
        is_valid_port()
    )
    return scans.select("ip", "port").distinct()


def find_similar_scanners(
    events: DataFrame, min_similarity: Fraction = Fraction(7, 10), min_ports: int = 10
) -> DataFrame:
    """Find all IP pairs whose scanned port sets have a Jaccard similarity of at least ``min_similarity``."""
    items = get_scanned_ports(events).toDF("owner", "token")
    matches = match_sets(
        items, OverlapThreshold(at_least=2, share=min_similarity), min_ports
    )
    overlap = F.col("shared").cast("bigint")
    union_size = F.col("a.size") + F.col("b.size") - overlap
    similar_pairs = matches.pairs.filter(
        overlap * min_similarity.denominator >= union_size * min_similarity.numerator
    )
    return owner_pairs(matches.members, similar_pairs).select(
        F.col("owner_a").alias("ip_a"),
        F.col("owner_b").alias("ip_b"),
        overlap.alias("shared_ports"),
        union_size.alias("all_ports"),
        (overlap / union_size).alias("similarity"),
    )


def find_campaigns(
    events: DataFrame, min_overlap: OverlapThreshold = MIN_BURST_OVERLAP
) -> DataFrame:
    """Group IPs into campaigns: connected components of IPs with overlapping burst windows.

    A campaign is identified by its smallest IP. Edges are traversed and counted between groups of
    equivalent IPs, so a synchronized botnet is a single node and is never expanded into pairs.
    """
    bursts = detect_failed_login_bursts(filter_has_ip_and_time(events))
    items = bursts.select(
        F.col("ip").alias("owner"),
        time_bucket("window_start", WINDOW_SECONDS).alias("token"),
    )
    matches = match_sets(items, min_overlap)
    pairs = matches.pairs

    is_same_group = F.col("a.group") == F.col("b.group")
    link_counts = (
        pairs.select(
            "a.*", (F.col("b.owners") - is_same_group.cast("int")).alias("links")
        )
        .union(pairs.filter(~is_same_group).select("b.*", "a.owners"))
        .groupBy("group", "owners", F.col("first_owner").alias("node"))
        .agg(F.sum("links").alias("links"))
    )
    roots = component_roots(pairs, "a.first_owner", "b.first_owner")
    groups = pin(
        link_counts.join(roots, "node", "left").withColumn(
            "campaign", F.coalesce("root", "node")
        )
    )
    campaign_sizes = groups.groupBy("campaign").agg(
        F.sum("owners").alias("campaign_size")
    )
    return lookup(
        matches.members, lookup(groups, campaign_sizes, ["campaign"]), ["group"]
    ).select(F.col("owner").alias("ip"), "campaign", "campaign_size", "links")
