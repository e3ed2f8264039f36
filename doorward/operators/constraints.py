"""Validate rows against serving table constraints and assign ids and load timestamps to the valid ones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.schemas import TableSpec

# The serving tables store counts as signed 32-bit integers.
MIN_COUNT, MAX_COUNT = -(2**31), 2**31 - 1


def _violation(spec: TableSpec, name: str) -> Column:
    value = F.col(name)
    violation = F.when(value.isNull(), f"{name}:null")
    if name in spec.max_lengths:
        violation = violation.when(
            F.length(value) > spec.max_lengths[name], f"{name}:too_long"
        )
        if not spec.takes_zero_characters:
            violation = violation.when(value.contains("\0"), f"{name}:zero_character")
    if name == "count":
        violation = violation.when(
            ~value.between(MIN_COUNT, MAX_COUNT), f"{name}:out_of_range"
        )
    return violation


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``violations``: a list such as 'ip:null,count:out_of_range', empty for a valid row."""
    violations = [_violation(spec, name) for name in spec.columns]
    return df.withColumn("violations", F.concat_ws(",", *violations))


def filter_valid(df: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        check_constraints(df, spec).filter(F.col("violations") == "").drop("violations")
    )


def row_in_partition() -> Column:
    """Return the row's index within its partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


@dataclass(frozen=True)
class StampedRows:
    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int


def stamp_rows(df: DataFrame, spec: TableSpec, loaded_at: datetime) -> StampedRows:
    """Split rows by the table's constraints, and assign an id and created_at to the valid ones.

    Ids are consecutive from 1. Each partition numbers its own rows from a cumulative offset,
    which avoids a shuffle. ``df`` is read more than once and its partitioning must be stable:
    pin or persist it first. Existing non-null created_at values are preserved.
    """
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", F.lit(None).cast("timestamp"))
    checked_df = check_constraints(df, spec)
    is_valid = F.col("violations") == ""
    partition_counts = (
        checked_df.groupBy(F.spark_partition_id().alias("partition"))
        .agg(
            F.count_if(is_valid).alias("valid"), F.count_if(~is_valid).alias("invalid")
        )
        .collect()
    )
    valid_counts = {row.partition: row.valid for row in partition_counts}
    sizes = [
        valid_counts.get(partition_id, 0)
        for partition_id in range(max(valid_counts, default=0))
    ]
    first_ids = F.expr(
        f"array({', '.join(f'{first_id}L' for first_id in accumulate(sizes, initial=1))})"
    )
    metadata_cols = {
        "id": first_ids[F.spark_partition_id()] + row_in_partition(),
        "created_at": F.coalesce("created_at", F.lit(loaded_at)),
    }
    # Sort so that ids stay deterministic if a partition is recomputed.
    sorted_df = checked_df.filter(is_valid).sortWithinPartitions(
        *spec.columns, "created_at"
    )
    return StampedRows(
        accepted=sorted_df.withColumns(metadata_cols).select(*spec.stored),
        rejected=checked_df.filter(~is_valid),
        accepted_count=sum(valid_counts.values()),
        rejected_count=sum(row.invalid for row in partition_counts),
    )
