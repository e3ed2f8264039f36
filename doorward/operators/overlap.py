"""Exact set similarity join: find all heavily overlapping sets without an all-pairs comparison.

Four optimizations keep the cost close to the output size.

* Tokens with a single owner cannot be shared and are pruned.
* Owners with identical pruned sets and the same original size are deduplicated into one group.
* With tokens ordered by ascending frequency, two overlapping sets share tokens in a short prefix
  (the prefix filter of Chaudhuri, Ganti and Kaushik). The most frequent tokens, which would make
  every pair a candidate, fall outside the prefix.
* Candidates must share two prefix tokens, not one. Tokens are hashed into m buckets; two of the
  first m + 1 shared tokens must fall in the same bucket, and such a pair is a signature. Larger
  sets use more buckets, so a set has only a few signatures per token.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import ceil_div, floor_div
from doorward.operators.lookup import lookup
from doorward.session import pin, get_shuffle_partitions

TILE_ROWS = 256
SEGMENT_WIDTH = 4096

_GROUP_COLUMNS = ["group", "size", "owners", "first_owner"]


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum intersection for two sets to match: ``at_least`` tokens and a fraction ``share`` of each set."""

    at_least: int
    share: Fraction

    def __post_init__(self):
        if self.at_least < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "Sets must share at least two tokens, and a share above 0 and up to 1."
            )

    def needed(self, size: Column) -> Column:
        proportional_min = ceil_div(size * self.share.numerator, self.share.denominator)
        return F.greatest(proportional_min, F.lit(self.at_least))

    def largest_partner(self, size: Column) -> Column:
        return floor_div(size * self.share.denominator, self.share.numerator)

    def level(self, size: Column) -> Column:
        """Return the level for a set size. Its 2^level hash buckets are always fewer than the required overlap."""
        buckets_per_token = float(min(self.share / 2, Fraction(1, 8)))
        return F.greatest(F.floor(F.log2(size * buckets_per_token)), F.lit(0))


@dataclass(frozen=True)
class SetMatches:
    """``members`` maps each ``owner`` to its ``group``; ``pairs`` lists the overlapping groups.

    A pair has the number of ``shared`` tokens, and structs ``a`` and ``b`` with each side's
    ``group``, set ``size``, number of ``owners`` and ``first_owner``. A group is paired with itself
    if its owners overlap each other.
    """

    members: DataFrame
    pairs: DataFrame


def match_sets(
    owner_tokens: DataFrame,
    threshold: OverlapThreshold,
    min_size: int = 1,
    tile_rows: int = TILE_ROWS,
    segment_width: int = SEGMENT_WIDTH,
) -> SetMatches:
    """Find overlapping sets, given as distinct rows of ``owner`` and integer ``token``.

    Sets can be any size: they are stored and intersected in segments, each spanning ``segment_width`` token values.
    """
    owner_tokens = pin(owner_tokens)
    set_sizes = owner_tokens.groupBy("owner").agg(F.count("*").alias("size"))
    eligible_df = lookup(
        owner_tokens,
        set_sizes.filter(F.col("size") >= max(min_size, threshold.at_least)),
        ["owner"],
    )
    token_counts = (
        eligible_df.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared_tokens = lookup(eligible_df, token_counts, ["token"])
    # Summing hashes gives an order-independent fingerprint of the set, avoiding a sort.
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "token").cast("decimal(28, 0)"))
        for seed in range(3)
    ]
    owner_sets = pin(
        shared_tokens.groupBy("owner", "size")
        .agg(
            F.count("*").alias("shareable"),
            F.unhex(F.md5(F.concat_ws(",", "size", *hash_sums))).alias("group"),
        )
        .filter(F.col("shareable") >= threshold.needed(F.col("size")))
    )
    groups = pin(
        owner_sets.groupBy("group", "size", "shareable").agg(
            F.count("*").alias("owners"), F.min("owner").alias("first_owner")
        )
    )
    tokens = lookup(
        shared_tokens.drop("size").withColumnRenamed("owner", "first_owner"),
        groups,
        ["first_owner"],
    )
    group_info = F.struct(*_GROUP_COLUMNS)
    segment = floor_div(F.col("token"), segment_width).alias("segment")
    segments = pin(
        tokens.groupBy(*_GROUP_COLUMNS, segment).agg(
            F.collect_list("token").alias("tokens")
        )
    )

    def join_segments(pairs: DataFrame, side: str, *extra_keys: str) -> DataFrame:
        joined_df = lookup(
            pairs.withColumnRenamed(f"group_{side}", "group"),
            segments,
            ["group", *extra_keys],
        )
        return (
            joined_df.withColumn(side, group_info)
            .withColumnRenamed("tokens", f"tokens_{side}")
            .drop(*_GROUP_COLUMNS)
        )

    candidates = _candidate_pairs(_signatures(tokens, threshold), threshold, tile_rows)
    cross_group_pairs = (
        join_segments(join_segments(candidates, "b"), "a", "segment")
        .groupBy("a", "b")
        .agg(F.sum(F.size(F.array_intersect("tokens_a", "tokens_b"))).alias("shared"))
        .filter(F.col("shared") >= threshold.needed(F.col("a.size")))
    )
    self_pairs = groups.filter(F.col("owners") > 1).select(
        group_info, group_info, "shareable"
    )
    return SetMatches(
        owner_sets.select("owner", "group"), pin(cross_group_pairs.union(self_pairs))
    )


def owner_pairs(
    members: DataFrame, pairs: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Expand group pairs into owner pairs, with ``owner_a`` < ``owner_b``.

    Large groups are split into tiles to spread their output rows across many tasks.
    """
    tiled_df = _with_tiles(members, "group", "owner", tile_rows)
    expanded_df = pairs
    for side in "ab":
        tile_ids = F.sequence(
            F.lit(0), ceil_div(F.col(f"{side}.owners"), tile_rows) - 1
        )
        expanded_df = expanded_df.withColumn(f"group_{side}", F.col(f"{side}.group"))
        expanded_df = expanded_df.withColumn(f"tile_{side}", F.explode(tile_ids))
    tile_keys = ["group_a", "tile_a", "group_b", "tile_b"]
    expanded_df = _repartition_fixed(expanded_df, tile_keys)
    for side in "ab":
        owners = tiled_df.select(
            *[
                F.col(column).alias(f"{column}_{side}")
                for column in ("group", "tile", "owner")
            ]
        )
        expanded_df = expanded_df.join(owners, [f"group_{side}", f"tile_{side}"])
    return (
        expanded_df.filter(
            (F.col("group_a") != F.col("group_b"))
            | (F.col("owner_a") < F.col("owner_b"))
        )
        .withColumns(
            {
                "owner_a": F.least("owner_a", "owner_b"),
                "owner_b": F.greatest("owner_a", "owner_b"),
            }
        )
        .drop(*tile_keys)
    )


def _signatures(tokens: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Generate signatures at each set's level and the next few, since pairs match at the larger set's level."""
    size = F.col("size")
    num_buckets = F.pow(F.lit(2), "level").cast("int")
    prefix_length = F.col("shareable") - threshold.needed(size) + num_buckets + 1
    levels = F.sequence(
        threshold.level(size), threshold.level(threshold.largest_partner(size))
    )
    return (
        tokens.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("group").orderBy("holders", "token")
            ),
        )
        .withColumn("level", F.explode(levels))
        .filter(F.col("rank") <= prefix_length)
        .groupBy("group", "size", "level", F.pmod(F.xxhash64("token"), num_buckets))
        .agg(F.sort_array(F.collect_list("token")).alias("alike"))
        .select(
            "group",
            "size",
            "level",
            "alike",
            F.posexplode("alike").alias("place", "high"),
        )
        .withColumn("low", F.explode(F.slice("alike", 1, F.col("place"))))
        .select(
            "group",
            "size",
            F.xxhash64("level", "low", "high").alias("signature"),
            (F.col("level") == threshold.level(size)).alias("is_own_level"),
        )
    )


def _candidate_pairs(
    signatures: DataFrame, threshold: OverlapThreshold, tile_rows: int
) -> DataFrame:
    """Return the group pairs that share a signature and pass the size filter; ``a`` is the larger set."""
    tiled_df = _with_tiles(pin(signatures), "signature", "group", tile_rows)
    join_keys = ["signature", "tile_a", "tile_b"]

    def build_join_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            "signature",
            F.struct("size", "group").alias(side),
            F.col("tile").alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
                f"tile_{other_side}"
            ),
        )

    return (
        _repartition_fixed(
            build_join_side(tiled_df.filter("is_own_level"), "a", "b"), join_keys
        )
        .join(build_join_side(tiled_df, "b", "a").hint("merge"), join_keys)
        .filter(
            (F.col("b") < F.col("a"))
            & (F.col("b.size") >= threshold.needed(F.col("a.size")))
        )
        .select(F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b"))
        .distinct()
    )


def _with_tiles(
    rows: DataFrame, key: str, member_col: str, tile_rows: int
) -> DataFrame:
    """Hash each key's members into ``tiles`` of about ``tile_rows`` rows, and add their ``tile`` index."""
    hot_keys = (
        rows.groupBy(key)
        .agg(ceil_div(F.count("*"), tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    joined_df = lookup(rows, hot_keys, [key], "left").fillna({"tiles": 1})
    return joined_df.withColumn("tile", F.pmod(F.xxhash64(member_col), F.col("tiles")))


def _repartition_fixed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with an explicit count, so AQE does not coalesce partitions based on their small input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
