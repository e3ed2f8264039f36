"""Order-dependent calculations that stay parallel under key skew.

A window partitioned by address alone would sort all of a gateway's traffic in one task. These
operators split each key's position range into chunks, process each chunk independently, and carry
only per-chunk summaries across chunks. Callers pre-aggregate rows with equal positions, so a chunk's
row count is bounded by its width. Oversized chunks are split into narrower ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    ceil_div,
    floor_div,
    plus_seconds,
)
from doorward.operators.lookup import lookup
from doorward.session import pin

# Default chunk width in microseconds: about 8,000 chunks per key for four weeks of data.
CHUNK_MICROS = 5 * MINUTE * MICROS_PER_SECOND

CHUNK_ROWS_SETTING = "spark.doorward.chunkRows"
DEFAULT_CHUNK_ROWS = 250_000


def with_chunk(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    chunk_width: int = CHUNK_MICROS,
) -> DataFrame:
    """Add ``_chunk``, the start position of the row's chunk within its key.

    A chunk with more than ``spark.doorward.chunkRows`` rows is split into chunks that many positions wide,
    regardless of how its rows are distributed.
    """
    max_rows = int(
        df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    offset = F.pmod(F.col(position_col), F.lit(chunk_width))
    chunked_df = pin(df).withColumn("_chunk", F.col(position_col) - offset)
    if chunk_width <= max_rows:
        return chunked_df
    oversized_df = (
        chunked_df.groupBy("_chunk", *keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_rows)
    )
    if oversized_df.isEmpty():
        return chunked_df
    chunk_start = F.when(F.col("_rows").isNull(), F.col("_chunk")).otherwise(
        F.col(position_col) - offset % max_rows
    )
    return lookup(chunked_df, oversized_df, ["_chunk", *keys], "left").select(
        *df.columns, chunk_start.alias("_chunk")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    chunk_width: int = CHUNK_MICROS,
) -> DataFrame:
    """Add running aggregates over the rows of the same key whose ``position_col`` is strictly smaller.

    ``sums`` and ``maxima`` map each output column to its source column. With no preceding value,
    a sum is 0 and a maximum is null. Positions must be integers; positions and keys must be non-null.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    chunk_keys = ["_chunk", *keys]
    chunked_df = with_chunk(df, keys, position_col, chunk_width).select(
        "*", *[F.col(source).alias(name) for name, source in {**sums, **maxima}.items()]
    )

    # Seed each chunk with a carry-over row, placed just before its start, that aggregates all preceding chunks.
    chunk_start = F.col("_chunk")
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumns(
            {
                name: agg_func(name).over(preceding_chunks)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn(position_col, chunk_start - 1)
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(preceding_rows)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter(F.col(position_col) >= chunk_start)
        .select(
            *df.columns, *[F.zeroifnull(name).alias(name) for name in sums], *maxima
        )
    )


def assign_overlapping_chunks(
    df: DataFrame, position_col: str, lookback: int, chunk_width: int
) -> DataFrame:
    """Add each row's ``chunk``, and replicate the row to any later chunk that starts within ``lookback``.

    A calculation that looks back no further than this can then process each chunk independently.
    """
    chunks = F.sequence(
        floor_div(F.col(position_col), chunk_width),
        floor_div(F.col(position_col) + lookback, chunk_width),
    )
    return df.withColumn("chunk", F.explode(chunks))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk_width: int = CHUNK_MICROS,
) -> DataFrame:
    """Add ``previous``: a struct of ``order_cols`` from the key's previous row, or null for its first row.

    ``order_cols`` define the sort order and must be unique within a key. The first is the integer position.
    """
    chunk_window = Window.partitionBy("_chunk", *keys).orderBy(*order_cols)
    lagged_df = with_chunk(df, keys, order_cols[0], chunk_width).select(
        *df.columns,
        F.lag(F.struct(*order_cols)).over(chunk_window).alias("previous"),
        F.lead(order_cols[0]).over(chunk_window).isNull().alias("_closes_chunk"),
    )
    is_first_in_chunk = F.col("previous").isNull()
    cross_chunk_lag = F.lag(F.struct(*order_cols)).over(
        Window.partitionBy(*keys).orderBy(*order_cols)
    )
    first_rows = (
        lagged_df.filter(is_first_in_chunk | F.col("_closes_chunk"))
        .withColumn("_across", cross_chunk_lag)
        .filter(is_first_in_chunk)
        .select(*df.columns, "_across")
    )
    return lagged_df.filter(~is_first_in_chunk).drop("_closes_chunk").union(first_rows)


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Sessionize intervals by adding ``run_start``. A gap longer than ``gap_seconds`` starts a new run.

    Intervals that start in the same ``gap_seconds`` bucket always share a run. Callers merge
    those first, so that even a hot key contributes only a few rows per bucket.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = max_previous_end.isNull() | (
        F.col(start_col) > plus_seconds(max_previous_end, gap_seconds)
    )
    flagged_df = intervals.withColumn("run_start", F.when(is_new_run, F.col(start_col)))
    return flagged_df.withColumn("run_start", F.max("run_start").over(ordered_window))


def percentile_position(total: Column, percent: int) -> Column:
    """Return the percentile's 1-based nearest rank among ``total`` ascending values."""
    return ceil_div(total * percent, 100)


def with_percentile(
    histogram: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Add the key's ``total`` weight and exact ``percentile`` to rows of (keys, value, weight).

    Each key's histogram is sorted in one task. This suits values with a bounded sum, such as
    gaps in a time span or row counts: n distinct values add up to at least n^2 / 2, so n stays small.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "total": F.sum("weight").over(key_window),
            "_upto": F.sum("weight").over(key_window.orderBy(value_col)),
        }
    )
    reaches_rank = F.col("_upto") >= percentile_position(F.col("total"), percent)
    percentile = F.min(F.when(reaches_rank, F.col(value_col))).over(key_window)
    return cumulative_df.withColumn("percentile", percentile).drop("_upto")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    chunk_width: int,
) -> DataFrame:
    """Compute the ``total`` row count and the named percentiles of an integer ``value_col`` per key.

    Row counts per chunk of values identify the chunks that contain a percentile; only those are sorted.
    """
    chunk_keys = ["_chunk", *keys]
    histogram = df.groupBy(
        *keys, floor_div(F.col(value_col), chunk_width).alias("_chunk"), value_col
    ).agg(F.count("*").alias("weight"))
    key_window = Window.partitionBy(*keys)
    chunk_counts = (
        histogram.groupBy(*chunk_keys)
        .agg(F.sum("weight").alias("_size"))
        .withColumns(
            {
                "total": F.sum("_size").over(key_window),
                "_before": F.sum("_size").over(key_window.orderBy("_chunk"))
                - F.col("_size"),
            }
        )
    )
    local_ranks = {
        name: percentile_position(F.col("total"), percent) - F.col("_before")
        for name, percent in percentiles.items()
    }
    target_chunks = chunk_counts.filter(
        F.exists(F.array(*local_ranks.values()), lambda x: x.between(1, F.col("_size")))
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*chunk_keys).orderBy(value_col)
    )
    return (
        histogram.join(target_chunks, chunk_keys)
        .withColumn("_upto", cumulative_weight)
        .groupBy(*keys, "total")
        .agg(
            *[
                F.min(F.when(F.col("_upto") >= rank, F.col(value_col))).alias(name)
                for name, rank in local_ranks.items()
            ]
        )
    )
