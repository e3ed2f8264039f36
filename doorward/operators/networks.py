"""Match addresses to IPv4 ranges with an equi-join.

An address belongs to exactly one network per prefix length, so it is exploded into its prefixes,
which are joined on ``NETWORK_KEYS``. This avoids comparing each address with every range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import ipv4_to_long, network_bits, parse_cidr
from doorward.operators.events import filter_not_null

NETWORK_KEYS = ["length", "network"]


def parse_ranges(ranges: DataFrame) -> DataFrame:
    """Parse valid ``cidr`` strings and deduplicate by network, keeping the lexicographically smallest string."""
    return (
        filter_not_null(
            ranges.withColumn("parsed", parse_cidr(F.col("cidr"))), "parsed"
        )
        .groupBy("parsed.length", "parsed.network")
        .agg(F.min("cidr").alias("cidr"))
    )


def with_prefixes(
    addresses: DataFrame, prefix_lengths: Iterable[int] = range(33)
) -> DataFrame:
    """Explode each IPv4 ``ip`` into one row per prefix length, with its numeric ``address`` and ``network``."""
    # The explode drops non-IPv4 values. A filter would be pushed below the caller's aggregation and parse every event.
    return (
        addresses.withColumn("address", ipv4_to_long(F.col("ip")))
        .withColumn(
            "length",
            F.explode(
                F.when(F.col("address").isNotNull(), F.lit(list(prefix_lengths)))
            ),
        )
        .withColumn("network", network_bits(F.col("address"), F.col("length")))
    )
