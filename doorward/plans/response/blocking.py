"""Block recommendations for CIDR ranges with a high concentration of hostile IPs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import first_address, format_cidr, network_bits
from doorward.operators.events import is_action
from doorward.operators.lookup import lookup
from doorward.operators.networks import NETWORK_KEYS, parse_ranges, with_prefixes
from doorward.operators.verdicts import get_latest_verdicts
from doorward.schemas import LOGIN_OK
from doorward.session import pin


def find_hostile_networks(
    verdicts: DataFrame,
    min_hostile: int = 5,
    min_share: Fraction = Fraction(4, 5),
    min_prefix_length: int = 16,
) -> DataFrame:
    """Find networks whose reviewed IPs meet both the minimum hostile count and the minimum hostile share.

    Both halves of a network must contain hostile IPs, so that no longer prefix covers them all.
    """
    child_prefix = F.when(
        F.col("hostile"), network_bits(F.col("address"), F.col("length") + 1)
    )
    hostile = F.col("hostile_ips")
    harmless = F.col("harmless_ips")
    return (
        with_prefixes(get_latest_verdicts(verdicts), range(min_prefix_length, 32))
        .groupBy(*NETWORK_KEYS)
        .agg(
            F.count_if("hostile").alias("hostile_ips"),
            F.count_if(~F.col("hostile")).alias("harmless_ips"),
            (F.min(child_prefix) < F.max(child_prefix)).alias("is_tight"),
        )
        .filter(F.col("is_tight") & (hostile >= min_hostile))
        .filter(
            hostile * min_share.denominator
            >= (hostile + harmless) * min_share.numerator
        )
        .drop("is_tight")
    )


def recommend_block_ranges(
    networks: DataFrame, blocked_ranges: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the outermost ranges from ``find_hostile_networks``, with the traffic each would have blocked."""
    candidates = pin(
        _filter_outermost_networks(pin(networks), parse_ranges(blocked_ranges))
    )
    activity = events.groupBy("ip").agg(
        F.count("*").alias("events"), F.count_if(is_action(LOGIN_OK)).alias("logins")
    )
    traffic = (
        lookup(with_prefixes(activity), candidates, NETWORK_KEYS, "left_semi")
        .groupBy(*NETWORK_KEYS)
        .agg(
            F.count("*").alias("active_ips"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
        )
    )
    return candidates.join(traffic, NETWORK_KEYS, "left").select(
        format_cidr(F.col("network"), F.col("length")).alias("cidr"),
        "is_blocked",
        "hostile_ips",
        "harmless_ips",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("active_ips", "events", "logins")
        ],
    )


def _filter_outermost_networks(networks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Drop nested networks, and set ``is_blocked`` on those already covered by a blocked range."""
    ranges = networks.select(*NETWORK_KEYS, F.lit(False).alias("is_block")).union(
        blocked.select(*NETWORK_KEYS, F.lit(True))
    )
    supernets = networks.select(
        F.struct("*").alias("own"),
        F.explode(F.sequence(F.lit(0), "length")).alias("length"),
    ).withColumn(
        "network",
        network_bits(
            first_address(F.col("own.network"), F.col("own.length")), F.col("length")
        ),
    )
    return (
        lookup(supernets, ranges, NETWORK_KEYS)
        .groupBy("own")
        .agg(
            F.bool_or("is_block").alias("is_blocked"),
            F.count_if(~F.col("is_block")).alias("depth"),
        )
        .filter(F.col("depth") == 1)
        .select("own.*", "is_blocked")
    )
