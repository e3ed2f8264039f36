"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.llm.documents import unique_column_name
from doorward.operators.constraints import row_in_partition
from doorward.operators.lookup import lookup
from doorward.session import pin

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1

# A key needs about ln(num_shards) jumps. The probability of reaching this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def _next_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2 ** 64 in 32-bit halves, because overflow raises in ANSI mode."""
    multiplier_high = (_MULTIPLIER + 2**31) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    state_high = F.shiftrightunsigned(state, 32)
    state_low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = state_low * multiplier_low + 1
    result_high = (
        state_high * multiplier_low
        + state_low * multiplier_high
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id of a 64-bit key, matching the reference algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _next_state(acc["state"])
        target = F.floor(
            (acc["target"] + 1) * (float(2**31) / (F.shiftrightunsigned(state, 33) + 1))
        )
        return F.when(
            acc["target"] < num_shards, make_accumulator(state, acc["target"], target)
        ).otherwise(acc)

    steps = F.array_repeat(F.lit(0), min(num_shards, _MAX_JUMPS))
    return F.aggregate(
        steps, make_accumulator(key.cast("long"), F.lit(0), F.lit(0)), jump
    )["shard"].cast("int")


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key of any type. Keys are hashed as strings, so equal ints and longs share a shard."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard, ordered by key.

    The shard depends only on the key and the shard count. Rows with equal keys, including duplicate rows,
    share a shard and get consecutive slots in arbitrary order. The same applies to null keys, which
    sort first. Other columns pass through unchanged, except that existing ``shard`` and ``slot`` columns are
    overwritten. Empty input produces empty output.

    A window would process each shard in a single task. Instead, one shuffle range-partitions the rows across all
    tasks, splitting tied keys too. Each task numbers its own rows, and only the per-partition counts are summed.
    """
    sort_keys = {
        "shard": shard_of(F.col(key), num_shards),
        "key": F.col(key),
        "origin": F.spark_partition_id(),
    }
    sorted_df = pin(
        df.select(
            F.struct("*").alias("row"),
            *[expr.alias(name) for name, expr in sort_keys.items()],
        )
        .orderBy(*sort_keys)
        .select(
            "row",
            "shard",
            F.spark_partition_id().alias("share"),
            row_in_partition().alias("position"),
        )
    )
    partition_stats_df = sorted_df.groupBy("shard", "share").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    last_slot = F.sum("size").over(Window.partitionBy("shard").orderBy("share")) - 1
    offsets_df = partition_stats_df.select(
        "shard", "share", (last_slot - F.col("last")).alias("shift")
    )
    assignment_col = unique_column_name(df, "place")
    return (
        lookup(sorted_df, offsets_df, ["shard", "share"])
        .withColumn(
            assignment_col,
            F.struct("shard", (F.col("position") + F.col("shift")).alias("slot")),
        )
        .select("row.*", assignment_col)
        .withColumns({name: F.col(assignment_col)[name] for name in ("shard", "slot")})
        .drop(assignment_col)
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when shards are added, with their old ``shard`` and new ``grown_shard``.

    About ``1 - num_shards / new_num_shards`` of the rows move, all of them to the new shards.
    """
    assignments = {
        "shard": shard_of(F.col(key), num_shards),
        "grown_shard": shard_of(F.col(key), new_num_shards),
    }
    return df.withColumns(assignments).filter(F.col("shard") != F.col("grown_shard"))
