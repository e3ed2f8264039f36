"""Join a large, skewed table to a smaller lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
)

from doorward.session import pin, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.doorward.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Hot keys cannot be detected in advance for a stream, so every key gets this many salt buckets.
STREAM_SALTS = 16

_ROW_OVERHEAD_BYTES = 48
_SAMPLE_FRACTION = 0.01
_SPLITS_PER_TASK = 4


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size as a hash table, based on its actual values.

    Only atomic columns and integer arrays are supported.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, IntegralType
        ):
            row_bytes += 8 * F.coalesce(F.array_size(field.name) + 2, F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}.")
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming ``fact_df`` to ``lookup_df``, avoiding partition skew from hot keys.

    The lookup table is pinned and its size estimated. If it fits within ``spark.doorward.broadcastBytes``,
    it is broadcast and ``fact_df`` is not shuffled; otherwise both sides are shuffled, with hot keys salted.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    lookup_df = pin(lookup_df)
    broadcast_limit = fact_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if estimate_table_bytes(lookup_df) <= int(broadcast_limit):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(fact_df, lookup_df, on, how)


def filter_groups(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Return the rows whose group satisfies the aggregate condition ``having``.

    Reads the input twice to avoid a window function, which would shuffle and sort every row
    and process each group in a single task.
    """
    matching_groups_df = (
        df.groupBy(*keys).agg(having.alias("_is_wanted")).filter("_is_wanted")
    )
    return lookup(df, matching_groups_df.select(*keys), keys, "left_semi")


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by splitting each hot key's fact rows into salt buckets and replicating its lookup rows per bucket."""
    if fact_df.isStreaming:
        fact_df, lookup_df = (
            df.withColumn("_salts", F.lit(STREAM_SALTS)) for df in (fact_df, lookup_df)
        )
    else:
        key_hash = F.xxhash64(*[F.col(name).cast("string") for name in on])
        hot_keys_df = F.broadcast(_hot_keys(fact_df, key_hash))
        fact_df, lookup_df = (
            df.withColumn("_digest", key_hash)
            .join(hot_keys_df, "_digest", "left")
            .drop("_digest")
            for df in (fact_df, lookup_df)
        )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, the partition ID gives each row the same salt when a task is retried.
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_salts).drop(
        "_salts"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _hot_keys(fact_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each hot key, estimated from a sample.

    A key is hot if it accounts for more than ``1 / num_splits`` of the sampled rows,
    so there are always fewer than ``num_splits`` hot keys.
    """
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession)
    key_counts_df = pin(
        fact_df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_digest"))
        .count()
    )
    sample_size = key_counts_df.agg(F.sum("count")).first()[0] or 1
    num_salts = F.ceil(F.col("count") / sample_size * num_splits).cast("int")
    return key_counts_df.select("_digest", num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
